"""Detect data quality issues in calls that pass every constraint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from headsign.functions.text import normalize_name
from headsign.functions.times import minutes, seconds_between
from headsign.model.rules import (
    MAX_POLL_GAP_MINUTES,
    clean_calls,
    stop_and_line_parents,
)
from headsign.model.tables import ARRIVAL, DEPARTURE, POLL
from headsign.operators.batches import get_next_batch_times
from headsign.operators.constraints import unmatched
from headsign.session import materialize

# A rule matches when the first timestamp precedes the second by more than the given minutes.
TIME_ANOMALY_RULES = {
    "departs_before_arrival": (DEPARTURE, ARRIVAL, 0),
    "long_past": (DEPARTURE, POLL, 15),
    "far_ahead": (POLL, DEPARTURE, 12 * 60),
}


def find_time_anomalies(calls: DataFrame) -> DataFrame:
    """Return one row per call and matching anomaly rule, with the difference in ``seconds``."""
    checks = [
        struct(
            lit(rule_name).alias("problem"),
            when(
                col(end_col) - col(start_col) > minutes(threshold),
                seconds_between(start_col, end_col),
            ).alias("seconds"),
        )
        for rule_name, (start_col, end_col, threshold) in TIME_ANOMALY_RULES.items()
    ]
    return (
        calls.select("id", "line_ref", "stop_code", inline(array(checks)))
        .filter(isnotnull("seconds"))
        .select("id", "problem", "line_ref", "stop_code", "seconds")
    )


def find_line_dropouts(calls: DataFrame) -> DataFrame:
    """Find polls in which a line has fewer than half as many calls as in both adjacent polls."""
    counts = materialize(
        calls.groupBy("line_ref", POLL).agg(count("*").alias("row_count"))
    )
    adjacent_polls = get_next_batch_times(counts, POLL).filter(
        col("next_time") - col(POLL) <= minutes(MAX_POLL_GAP_MINUTES)
    )
    prev_counts = counts.join(adjacent_polls, POLL).select(
        "line_ref", "next_time", "row_count"
    )
    next_counts = counts.withColumnRenamed(POLL, "next_time").join(
        adjacent_polls, "next_time"
    )
    join_keys = ["line_ref", POLL]
    return (
        prev_counts.toDF(*join_keys, "rows_before")
        .join(
            next_counts.select(*join_keys, col("row_count").alias("rows_after")),
            join_keys,
        )
        .join(counts, join_keys, "left")
        .fillna(0, "row_count")
        .filter(2 * col("row_count") < least("rows_before", "rows_after"))
        .select(*join_keys, "row_count", "rows_before", "rows_after")
    )


def find_stop_name_mismatches(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Find timetable stop names that differ from the stop feed, flagging cosmetic differences."""
    name_counts = calls.groupBy("stop_code", "stop_point_name").agg(
        count("*").alias("row_count")
    )
    is_cosmetic = normalize_name("stop_point_name") == normalize_name("stop_name")
    return (
        name_counts.join(stops, "stop_code")
        .filter(col("stop_point_name") != col("stop_name"))
        .select(
            "stop_code",
            "stop_point_name",
            "stop_name",
            when(is_cosmetic, "cosmetic").otherwise("different").alias("kind"),
            "row_count",
        )
    )


def match_unknown_codes(
    calls: DataFrame, stops: DataFrame, lines: DataFrame
) -> DataFrame:
    """Match unknown stop and line codes in the clean calls to known codes by normalized value.

    Joins compare codes exactly, so these calls are excluded from the star schema even though an
    alias would recover them. ``candidates`` counts the known codes that differ only in case,
    whitespace or Unicode form, and ``known_code`` is their minimum, or null if there are none.
    """
    foreign_keys = stop_and_line_parents(stops, lines)
    call_counts = clean_calls(calls).groupBy("stop_code", "line_ref").count()
    unknown_codes = (
        unmatched(call_counts, foreign_keys)
        .groupBy("dimension", col("missing_key").alias("code"))
        .agg(F.sum("count").alias("call_count"))
    )
    dimension_codes = [fk.keys.select(lit(fk.name), fk.column) for fk in foreign_keys]
    known_codes = (
        reduce(DataFrame.union, dimension_codes)
        .toDF("dimension", "code")
        .withColumn("folded", normalize_name("code"))
        .groupBy("dimension", "folded")
        .agg(F.min("code").alias("known_code"), count("*").alias("candidates"))
    )
    return (
        unknown_codes.withColumn("folded", normalize_name("code"))
        .join(known_codes, ["dimension", "folded"], "left")
        .fillna(0, "candidates")
        .select("dimension", "code", "known_code", "candidates", "call_count")
    )
