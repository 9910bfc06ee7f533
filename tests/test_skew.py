"""Salting distributes hot keys across partitions without changing results."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id, when

from headsign.operators.similarity import find_similar_sets
from headsign.operators.skew import salted_join
from tests.compare import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    skewed_df = session.range(9000).withColumn("key", join_key)
    lookup_df = session.range(0, 8000).select(
        id_col.alias("key"), (-id_col).alias("value")
    )
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], skewed_df.groupBy("key").count(), ["id"], how
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts_df = (
        salted_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for _, size in collect_sorted_rows(partition_counts_df)]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_similarity_join_salts_station_shared_by_many_short_lines(spark):
    station_col = explode(array(lit(-1), col("id") % 2)).alias("station")
    line_stations_df = spark.range(220).select(col("id").alias("line"), station_col)
    similar_pairs_df = find_similar_sets(
        line_stations_df, "line", "station", Fraction(1, 2)
    )
    assert "_salt" in get_executed_plan(similar_pairs_df)
    assert similar_pairs_df.count() == 110 * 109
