"""Audit the bronze history against the constraints of silver and gold."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from headsign.functions.missing import all_not_null
from headsign.model import rules
from headsign.model.tables import (
    CALL_KEY,
    POLL,
    ROUTE,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
)
from headsign.operators.batches import latest_batch
from headsign.operators.constraints import (
    ForeignKey,
    flag_foreign_key_matches,
    count_missing_values,
    repeated_keys,
    unmatched,
)
from headsign.session import broadcast_keys_if_small, materialize


def count_missing_required_values(
    calls: DataFrame, lines: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count missing values in each bronze table for the columns that silver requires."""
    tables = [
        ("raw_calls", calls, SILVER_CALLS),
        ("raw_lines", lines, SILVER_LINES),
        ("raw_stops", stops, SILVER_STOPS),
    ]
    counts = [
        count_missing_values(
            df, [column for column in silver_spec.required if column != "id"]
        ).select(lit(table_name).alias("table_name"), "*")
        for table_name, df, silver_spec in tables
    ]
    return reduce(DataFrame.union, counts)


def find_duplicate_keys_per_poll(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Find duplicate line and stop codes per poll. One version means harmless exact duplicates."""

    def find_duplicates(table_name: str, df: DataFrame, key_col: str) -> DataFrame:
        duplicates = repeated_keys(df.drop("id"), [key_col], within=[POLL])
        renamed = duplicates.withColumnRenamed(key_col, "key_value")
        return renamed.select(lit(table_name).alias("table_name"), "*")

    return find_duplicates("raw_lines", lines, "line_ref").union(
        find_duplicates("raw_stops", stops, "stop_code")
    )


def find_orphan_calls(
    silver_calls: DataFrame, stops: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per silver call and stop, line or direction key missing from its dimension.

    Directions come from the latest poll only, matching a single run of the direction job.
    """
    calls = materialize(
        silver_calls.select(col("id").alias("call_id"), "stop_code", *ROUTE, POLL)
    ).withColumn("direction_id", rules.direction_id())
    directions = materialize(
        latest_batch(calls, POLL).select("direction_id").distinct()
    )
    foreign_keys = rules.stop_and_line_parents(stops, lines)
    foreign_keys.append(ForeignKey("direction", "direction_id", directions))
    # Broadcast to avoid skew: a shuffle by line makes one task sort all calls of the busiest line.
    orphans = unmatched(
        calls,
        [replace(fk, keys=broadcast_keys_if_small(fk.keys)) for fk in foreign_keys],
    )
    return orphans.select("call_id", "dimension", "missing_key")


def find_direction_key_collisions(calls: DataFrame) -> DataFrame:
    """Find routes whose direction ids collide because a value contains the separator."""
    routes = (
        calls.filter(all_not_null(ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("row_count"))
    )
    return (
        routes.select(*ROUTE, rules.direction_id().alias("direction_id"), "row_count")
        .withColumn(
            "triple_count", F.count("*").over(Window.partitionBy("direction_id"))
        )
        .filter(col("triple_count") > 1)
    )


def reconcile_layers(calls: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Count, per poll, the bronze calls that became facts and those dropped for each reason."""
    is_checked_out = col("is_check_out").eqNullSafe(True)
    bronze_counts = calls.groupBy(POLL).agg(
        F.count("*").alias("bronze_rows"),
        count_if(is_checked_out).alias("checked_out"),
        count_if(rules.is_clean_call()).alias("clean"),
    )
    first_occurrences = (
        rules.clean_calls(calls).groupBy(*CALL_KEY).agg(F.min(POLL).alias(POLL))
    )
    call_counts = first_occurrences.groupBy(POLL, "stop_code", "line_ref").count()
    has_stop = col("has_stop")
    has_line = col("has_line")
    count = col("count")
    silver_counts = (
        flag_foreign_key_matches(call_counts, rules.stop_and_line_parents(stops, lines))
        .groupBy(POLL)
        .agg(
            F.sum(count).alias("promoted"),
            F.sum(when(~has_stop, count)).alias("unknown_stop"),
            F.sum(when(has_stop & ~has_line, count)).alias("unknown_line"),
            F.sum(when(has_stop & has_line, count)).alias("facts"),
        )
    )
    return (
        bronze_counts.join(silver_counts, POLL, "left")
        .fillna(0)
        .select(
            POLL,
            "bronze_rows",
            (col("bronze_rows") - col("checked_out")).alias("not_checked_out"),
            (col("checked_out") - col("clean")).alias("incomplete"),
            (col("clean") - col("promoted")).alias("repeated"),
            "unknown_stop",
            "unknown_line",
            "facts",
        )
    )
