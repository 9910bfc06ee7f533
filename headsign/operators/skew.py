"""Joins on skewed keys, where one key may account for a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from headsign.session import create_literal_df

# Split each hot key into slices of about a quarter of a partition, subject to a minimum size.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Return ``df.join(lookup, keys, how)``, salting hot keys to distribute them across tasks.

    ``key_counts`` contains the join keys and, as its last column, the row count per key. It is read
    twice, so it should be materialized. Inaccurate counts affect only the plan, not the result.
    A hot key's rows are salted by a hash of ``salt_columns``, and its lookup rows are replicated
    for each salt, so ``how`` must not preserve unmatched lookup rows.

    Only the hashes of hot keys are collected and broadcast. Each hot key accounts for more than one
    slice of the total, so there are always fewer hot keys than slices.
    """
    spark = df.sparkSession
    num_slices = SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    count = col(key_counts.columns[-1])
    key_hash = xxhash64(*keys)
    rows_per_slice = greatest(
        key_counts.agg(F.sum(count)).scalar() / num_slices, lit(MIN_SLICE_ROWS)
    )
    salt_counts = key_counts.select(
        key_hash, ceil(count / rows_per_slice).alias("salts")
    )
    hot_key_salts = dict(salt_counts.filter("salts > 1").collect())
    if not hot_key_salts:
        return df.join(lookup, list(keys), how)

    hot_keys = broadcast(
        create_literal_df(spark, hot_key_salts.items(), "_hot_key bigint, _salts int")
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df, replicated_lookup = (
        side.join(hot_keys, key_hash == col("_hot_key"), "left")
        .withColumn("_salt", salt)
        .drop("_hot_key", "_salts")
        for side, salt in (
            (df, pmod(xxhash64(*salt_columns), num_salts).cast("int")),
            (lookup, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
