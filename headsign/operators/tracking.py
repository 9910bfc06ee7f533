"""Track entities without ids across consecutive steps by nearest-value matching.

The input has one row per key, ``step`` (0, 1, 2, ...) and integer ``value``. Steps are partitioned
into blocks, so a key with a long history is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    getbit,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
)

from headsign.session import materialize

# A block spans 2**3 steps, and a block at the next level spans 2**3 such blocks.
BLOCK_BITS = 3


def match_to_next_step(
    points: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add ``match``, the key's nearest value in the next step, and a ``mutual`` match flag.

    Ties go to the lower value, and ``match`` is null if no value is within ``tolerance``. Adjacent
    steps are merged into one sorted list, which avoids joining each point to all its candidates.
    The result is partitioned by the keys and the added ``block``, ready for :func:`build_chains`.
    """
    value = col("value")
    is_later = col("_is_later")
    is_later_flags = when(col("step") > 0, lit([False, True])).otherwise(lit([False]))
    pair_index = col("step") - is_later.cast("int")
    merged = (
        points.withColumn("_is_later", explode(is_later_flags))
        .withColumns({"_pair": pair_index, "block": shiftright(pair_index, BLOCK_BITS)})
        .repartition(*keys, "block")
        .withColumns(
            {"_earlier": when(~is_later, value), "_later": when(is_later, value)}
        )
    )
    pair_window = Window.partitionBy(*keys, "block", "_pair").orderBy(
        "value", "_is_later"
    )

    def other_step_value(function_name: str) -> Column:
        earlier, later = (
            expr(f"{function_name}({name}) IGNORE NULLS").over(pair_window)
            for name in ("_earlier", "_later")
        )
        return when(is_later, earlier).otherwise(later)

    below, above = col("_below"), col("_above")
    nearest = when(above.isNull() | (value - below <= above - value), below).otherwise(
        above
    )
    # Mutual nearest neighbours are always adjacent in the merged list.
    later_match = when(is_later, array("value", "match"))
    mutual_with_previous, mutual_with_next = (
        offset_fn(later_match).over(pair_window).eqNullSafe(array("match", "value"))
        for offset_fn in (lag, lead)
    )
    return (
        merged.withColumns(
            {"_below": other_step_value("lag"), "_above": other_step_value("lead")}
        )
        .withColumn("match", when(F.abs(nearest - value) <= tolerance, nearest))
        .withColumn("mutual", mutual_with_previous | mutual_with_next)
        .filter(~is_later)
        .select(*points.columns, "match", "mutual", "block")
    )


def build_chains(
    matched: DataFrame, keys: Sequence[str], last_step: int, **aggregates: Column
) -> DataFrame:
    """Link mutual matches into chains, returning one row each with first and last step and value.

    Pass ``n`` merges the segments that meet at the midpoint of each range of ``2**n`` steps, so the
    number of passes is logarithmic in ``last_step``. Passes within a block need no shuffle, and
    only segments that touch a block boundary continue to the next level.

    Each of ``aggregates`` aggregates the column of the same name and must support re-aggregation.
    """
    segments = matched.select(
        *keys,
        col("step").alias("first_step"),
        col("value").alias("first_value"),
        col("step").alias("last_step"),
        col("value").alias("last_value"),
        *aggregates,
        when(col("mutual"), col("match")).alias("_next"),
        "block",
    )
    completed_chains = []
    for bit in range(last_step.bit_length()):
        if bit and bit % BLOCK_BITS == 0:
            materialized = materialize(segments)
            at_boundary = isnotnull("_next") | (col("first_step") % 2**bit == 0)
            completed_chains.append(materialized.filter(~at_boundary))
            boundary_segments = materialized.filter(at_boundary).withColumn(
                "block", shiftright("block", BLOCK_BITS)
            )
            segments = boundary_segments.repartition(*keys, "block")
        segments = _merge_segments(segments, [*keys, "block"], bit, aggregates)
    return reduce(DataFrame.union, completed_chains, segments).drop("_next", "block")


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], bit: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Merge each linked segment whose last step has ``bit`` unset with its successor."""
    merges_with_next = isnotnull("_next") & (getbit("last_step", lit(bit)) == 0)
    merge_keys = [
        when(merges_with_next, col("last_step") + 1).otherwise(col("first_step")),
        when(merges_with_next, col("_next")).otherwise(col("first_value")),
    ]
    merged = segments.groupBy(*keys, *merge_keys).agg(
        F.min("first_step").alias("first_step"),
        min_by("first_value", "first_step").alias("first_value"),
        F.max("last_step").alias("last_step"),
        max_by("last_value", "last_step").alias("last_value"),
        max_by("_next", "last_step").alias("_next"),
        *[agg.alias(name) for name, agg in aggregates.items()],
    )
    return merged.select(segments.columns)
