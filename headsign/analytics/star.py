"""Reports over silver calls joined to the stop and line dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    grouping_id,
    hour,
    to_date,
)

from headsign.model.tables import DEPARTURE, POLL
from headsign.operators.rows import top_n_per_key
from headsign.session import materialize

ROLLUP_LEVELS = ("route_type", "line_ref", "departure_date", "departure_hour")


def join_star(silver_calls: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each fact to the current attributes of its stop and line."""
    return (
        silver_calls.drop(POLL)
        .join(stops.withColumnRenamed(POLL, "stop_seen_at"), "stop_code")
        .join(lines.withColumnRenamed(POLL, "line_seen_at"), "line_ref")
        .select(
            col("id").alias("call_id"),
            DEPARTURE,
            "destination_name",
            "stop_code",
            "stop_name",
            "logical_stop_code",
            "longitude",
            "latitude",
            "stop_seen_at",
            "line_ref",
            "line_name",
            "route_type",
            "route_color",
            "line_seen_at",
        )
    )


def fact_rollup(
    silver_calls: DataFrame, stops: DataFrame, lines: DataFrame
) -> DataFrame:
    """Roll up facts by mode, line, day and hour; ``depth`` is the number of grouped levels.

    Calls are pre-aggregated per stop, so the five grouping sets expand far fewer rows.
    """
    counts_by_stop = silver_calls.groupBy(
        "line_ref",
        "stop_code",
        to_date(DEPARTURE).alias("departure_date"),
        hour(DEPARTURE).alias("departure_hour"),
    ).agg(count("*").alias("facts"), count_if("is_real_time").alias("real_time"))
    return (
        counts_by_stop.join(stops.select("stop_code"), "stop_code")
        .join(lines.select("line_ref", "route_type"), "line_ref")
        .rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
            F.sum("facts").alias("fact_count"),
            countDistinct("stop_code").alias("stop_count"),
            F.sum("real_time").alias("real_time_count"),
        )
        .select("depth", *ROLLUP_LEVELS, "fact_count", "stop_count", "real_time_count")
    )


def busiest_stations(
    silver_calls: DataFrame, stops: DataFrame, lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stations per day by fact count, with their share of the daily total."""
    departure_date = to_date(DEPARTURE).alias("departure_date")
    counts_by_stop = silver_calls.groupBy(
        departure_date, "stop_code", "line_ref"
    ).count()
    counts_by_station = materialize(
        counts_by_stop.join(lines.select("line_ref"), "line_ref")
        .join(stops.select("stop_code", "logical_stop_code"), "stop_code")
        .groupBy("departure_date", "logical_stop_code")
        .agg(
            F.sum("count").alias("fact_count"),
            countDistinct("line_ref").alias("line_count"),
        )
    )
    totals = counts_by_station.groupBy("departure_date").agg(
        F.sum("fact_count").alias("day_count")
    )
    order_by = [desc("fact_count"), "logical_stop_code"]
    return (
        top_n_per_key(counts_by_station, ["departure_date"], order_by, top_n, "place")
        .join(totals, "departure_date")
        .withColumn("share", col("fact_count") / col("day_count"))
        .select(
            "departure_date",
            "place",
            "logical_stop_code",
            "fact_count",
            "line_count",
            "share",
        )
    )
