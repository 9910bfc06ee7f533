"""Find similar sets without comparing all pairs.

Implements the prefix and positional filtering of Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection" (WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    shiftright,
    struct,
    xxhash64,
)

from headsign.operators.running import Ordering, number_rows
from headsign.operators.skew import salted_join
from headsign.session import materialize

MAX_UNSALTED_PAIRS = 10_000


def find_similar_sets(
    members: DataFrame, set_column: str, item_column: str, threshold: Fraction
) -> DataFrame:
    """Find all pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    Returns ``set_a`` < ``set_b`` with ``size_a``, ``size_b`` and ``shared``. Each set's items are
    sorted by ascending frequency, and two similar sets must share an item in their prefixes. Only
    prefix items generate candidate pairs, so an item common to all sets generates almost none.
    """
    members = materialize(
        members.select(set_column, item_column).toDF("owner", "item").distinct()
    )
    set_sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    item_counts = members.groupBy("item").agg(F.count("*").alias("holders"))
    shard = shiftright(xxhash64("item"), 56)
    frequency_order = Ordering(["holders", shard, "item"], [[col("holders"), shard]])
    with_counts = members.join(materialize(item_counts), "item").join(
        materialize(set_sizes), "owner"
    )
    ranked_items = materialize(
        number_rows(with_counts, "place", frequency_order, ["owner"]).select(
            "owner", "item", "size", (col("size") - col("place") + 1).alias("remaining")
        )
    )

    def meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
        return count * min_ratio.denominator >= total * min_ratio.numerator

    min_overlap_ratio = threshold / (1 + threshold)
    remaining = col("remaining")
    size = col("size")
    in_small_prefix = meets_ratio(remaining, 2 * min_overlap_ratio, size)
    in_large_prefix = meets_ratio(remaining, threshold, size)
    small_prefixes = ranked_items.filter(in_small_prefix).select(
        "item",
        struct("size", "owner").alias("small"),
        remaining.alias("small_remaining"),
    )
    large_prefixes = ranked_items.filter(in_large_prefix).select(
        "item",
        struct("size", "owner").alias("large"),
        remaining.alias("large_remaining"),
    )
    # Salt items that appear in many prefixes, such as a hub stop shared by short lines.
    pairs_per_item = materialize(
        ranked_items.groupBy("item")
        .agg(
            (
                count_if(in_small_prefix).cast("double") * count_if(in_large_prefix)
            ).alias("pairs")
        )
        .filter(col("pairs") > MAX_UNSALTED_PAIRS)
    )
    combined_size = col("small.size") + col("large.size")
    candidates = (
        salted_join(large_prefixes, small_prefixes, ["item"], pairs_per_item, ["large"])
        .filter(col("small") < col("large"))
        .filter(
            meets_ratio(
                least("small_remaining", "large_remaining"),
                min_overlap_ratio,
                combined_size,
            )
        )
        .select("small", "large")
        .distinct()
    )
    verified = (
        candidates.withColumn("owner", col("small.owner"))
        .join(members, "owner")
        .withColumn("owner", col("large.owner"))
        .join(members, ["owner", "item"], "left_semi")
        .groupBy("small", "large")
        .agg(F.count("*").alias("shared"))
        .filter(meets_ratio(col("shared"), min_overlap_ratio, combined_size))
    )
    set_structs = [
        struct(f"{side}.owner", f"{side}.size") for side in ("small", "large")
    ]
    first = least(*set_structs)
    second = greatest(*set_structs)
    return verified.select(
        first["owner"].alias("set_a"),
        second["owner"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
    )
