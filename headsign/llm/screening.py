"""Pre-filter joins with a bounded, single-hash Bloom filter to avoid shuffling unmatched rows.

This helps when the other side is too large to broadcast but matches few rows. The false positive
rate is under 2% for up to four million keys, and about a third at a hundred million. There are no
false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from headsign.llm.text import KEY, join_on_key
from headsign.session import materialize

# The bitset has one 64-bit word per key, capped at 32 MB, and is assembled in pages.
MAX_WORDS = 2**22
PAGE_BITS = 12


def might_be_in(value: Column, stored: DataFrame) -> Column:
    """Test if the integer ``value`` may be in single-column ``stored``, with no false negatives."""
    n_words = min(max(stored.count(), 1), MAX_WORDS)

    def locate_bit(key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key.cast("bigint"))
        bit_mask = call_function(
            "shiftleft", expr("1L"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(n_words)).cast("int"), bit_mask

    def collect_sorted_bits(order_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, "bits")))["bits"]

    zeros_df = stored.sparkSession.range(n_words).selectExpr("id AS word", "0L AS bits")
    bitset_df = (
        zeros_df.union(stored.select(*locate_bit(stored[0])))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(shiftright("word", PAGE_BITS).alias("page"))
        .agg(collect_sorted_bits("word").alias("bits"))
        .agg(flatten(collect_sorted_bits("page")))
    )
    word_index, bit_mask = locate_bit(value)
    return get(bitset_df.scalar(), word_index).bitwiseAND(bit_mask) != 0


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` by document key, shuffling only candidate matches."""
    rejected_keys = materialize(rejected.select(*KEY))
    may_match = might_be_in(col("doc_id"), rejected_keys.select("doc_id"))
    return docs.filter(~may_match).union(
        join_on_key(docs.filter(may_match), rejected_keys, "left_anti")
    )
