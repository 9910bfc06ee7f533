"""A Bloom filter stored as a table, so it is not limited by the memory of a single machine.

Each key sets a few bits of one 64-bit word; see Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters" (WEA 2007). It is built with a bitwise OR aggregation and probed
with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from headsign.functions.keys import fingerprint

# 16 filter bits per key, with 6 bits set per key, give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY_MASK = 6


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys: each non-empty ``word``, its ``bits`` and ``word_count``."""
    distinct_count = df.agg(approx_count_distinct(fingerprint(keys))).first()[0]
    word_count = lit(distinct_count // KEYS_PER_WORD + 1).cast("bigint")
    return (
        _with_word_and_mask(df, keys, word_count)
        .groupBy("word")
        .agg(bit_or("_mask").alias("bits"), word_count.alias("word_count"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in the filter, with rare false positives and no false negatives."""
    word_count = bloom_filter.select("word_count").first()
    if word_count is None:
        return df.withColumn(flag_col, lit(False))
    probes = _with_word_and_mask(df, keys, lit(word_count[0]))
    might_contain = col("bits").bitwiseAND(col("_mask")).eqNullSafe(col("_mask"))
    return probes.join(bloom_filter, "word", "left").select(
        *df.columns, might_contain.alias(flag_col)
    )


def _with_word_and_mask(
    df: DataFrame, keys: Sequence[str], word_count: Column
) -> DataFrame:
    one = lit(1).cast("bigint")
    positions = [
        shiftright("_hash", 6 * index).bitwiseAND(63)
        for index in range(BITS_PER_KEY_MASK)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return df.withColumn("_hash", fingerprint(keys)).withColumns(
        {
            "word": pmod(xxhash64("_hash"), word_count),
            "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        }
    )
