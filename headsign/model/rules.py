"""Cleaning rules that transform bronze rows into silver rows, dimensions and facts.

Shared by loads, backfills and reports so that they all agree on which rows are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, struct, to_date, when

from headsign.functions.keys import composite_key, hash_key
from headsign.functions.missing import all_not_null
from headsign.functions.text import prefix_color
from headsign.model.tables import (
    ARRIVAL,
    CALL_KEY,
    COLORS,
    DEPARTURE,
    DIM_DIRECTIONS,
    DIM_STOPS,
    FACTS,
    LINE_COLUMNS,
    POLL,
    ROUTE,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
)
from headsign.operators.constraints import ForeignKey, filter_by_foreign_keys
from headsign.operators.nested import conform_schema
from headsign.operators.rows import drop_incomplete, keep_first, keep_last
from headsign.operators.running import Ordering, order_by_id, order_by_time_then
from headsign.session import has_large_row_groups

POLL_ORDER = (POLL, "id")
# The polling interval is about ten minutes; a gap above this limit is a break in the series.
MAX_POLL_GAP_MINUTES = 15


def silver_id_order() -> Ordering:
    """Return the ordering used to assign silver ids: poll time, then bronze ingestion order."""
    return order_by_time_then(POLL, order_by_id("id"))


def is_clean_call() -> Column:
    """Return a predicate for checked-out calls with no nulls in any column except ``via``."""
    return col("is_check_out") & all_not_null([*CALL_KEY, POLL])


def clean_calls(calls: DataFrame) -> DataFrame:
    """Filter to calls that are valid for silver, without deduplicating."""
    return calls.filter(is_clean_call())


def departure_hour() -> list[Column]:
    """Return expressions for a call's departure date and hour."""
    return [to_date(DEPARTURE), hour(DEPARTURE)]


def reorder_for_compression(calls: DataFrame) -> DataFrame:
    """Move the columns that vary along a route to the end.

    Values shared by adjacent rows are then contiguous, which improves shuffle compression.
    """
    varying_cols = ["stop_code", "stop_point_name", DEPARTURE, ARRIVAL, "id"]
    shared_cols = [name for name in calls.columns if name not in varying_cols]
    return calls.select(
        *shared_cols, *[name for name in varying_cols if name in calls.columns]
    )


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Drop exact duplicate calls, treating nulls as equal.

    Repartitions by route and hour first, so no task builds a hash table of everything it scans.
    """
    # Any number of calls may have a null route or time, so salt them with a row hash to avoid skew.
    salt = when(~all_not_null([*ROUTE, DEPARTURE]), F.hash(*calls.columns))
    keyed_calls = reorder_for_compression(calls).withColumn(
        "_alike", F.hash(*ROUTE, *departure_hour(), salt)
    )
    return keyed_calls.repartition("_alike").distinct().select(calls.columns)


def silver_calls(
    calls: DataFrame, by_route: bool = False, by_time: bool = False
) -> DataFrame:
    """Deduplicate valid predictions, keeping the earliest record and its bronze id.

    ``by_route`` clusters calls by line, direction and hour. Use it for output that will be written,
    as it shrinks downstream shuffles and files. ``by_time`` also range-partitions by hour, for
    output written without another shuffle. Input with large row groups is always clustered by
    route, because a task could not sort an entire row group in memory.
    """
    hour_cols = departure_hour()
    should_cluster = by_route or by_time or has_large_row_groups(calls)
    cluster_cols = [*SILVER_CALLS.alike, *hour_cols] if should_cluster else []
    valid_df = reorder_for_compression(clean_calls(calls))
    deduped = keep_first(
        valid_df, CALL_KEY, POLL_ORDER, cluster_cols, hour_cols if by_time else []
    )
    return deduped.select(calls.columns)


def silver_call_keys(calls: DataFrame) -> DataFrame:
    """Return the key columns of :func:`silver_calls`; cheaper for reports that need only keys."""
    return clean_calls(calls).select(*CALL_KEY).distinct()


def complete_lines(lines: DataFrame) -> DataFrame:
    """Drop line rows that are missing a required value. Colours are optional."""
    return drop_incomplete(lines, SILVER_LINES.required)


def with_display_colors(lines: DataFrame) -> DataFrame:
    """Convert both colour columns to the format used in silver and gold."""
    return lines.withColumns({name: prefix_color(name) for name in COLORS})


def current_lines(lines: DataFrame) -> DataFrame:
    """Return the latest complete row for each line, in the line dimension's schema."""
    latest = keep_last(complete_lines(lines), ["line_ref"], POLL_ORDER)
    return with_display_colors(latest).select(*LINE_COLUMNS)


def stop_descriptions(stops: DataFrame) -> DataFrame:
    """Return the latest record per poll and stop, if it is complete.

    Deduplication runs first, so an incomplete last row supersedes a complete earlier one.
    """
    latest = keep_last(stops, [POLL, "stop_code"], ["id"])
    return drop_incomplete(latest, SILVER_STOPS.required).select(*DIM_STOPS.columns)


def current_stops(stops: DataFrame) -> DataFrame:
    """Return the latest description of each stop, in the stop dimension's schema."""
    return keep_last(stop_descriptions(stops), ["stop_code"], [POLL])


def direction_id() -> Column:
    """Build a call's direction key. Hyphens are not escaped, so different routes can collide."""
    return hash_key(composite_key(ROUTE))


def candidate_directions(calls: DataFrame) -> DataFrame:
    """Return the distinct direction rows per poll, including conflicting ones."""
    return (
        calls.withColumn("id", direction_id())
        .select(*DIM_DIRECTIONS.columns)
        .distinct()
    )


def current_directions(calls: DataFrame) -> DataFrame:
    """Return one row per direction, with the attributes from its latest call."""
    attr_cols = [name for name in DIM_DIRECTIONS.columns if name not in POLL_ORDER]
    variants = calls.groupBy("line_ref", *attr_cols).agg(
        F.max(struct(*POLL_ORDER)).alias("call")
    )
    latest = keep_last(variants.withColumn("id", direction_id()), ["id"], ["call"])
    return latest.withColumn(POLL, col("call")[POLL]).select(*DIM_DIRECTIONS.columns)


def stop_and_line_parents(stops: DataFrame, lines: DataFrame) -> list[ForeignKey]:
    """Return the stop and line foreign keys that a call must satisfy to become a fact."""
    return [
        ForeignKey("stop", "stop_code", stops.select("stop_code")),
        ForeignKey("line", "line_ref", lines.select("line_ref")),
    ]


def as_facts(calls: DataFrame) -> DataFrame:
    """Conform silver calls to the fact schema. The fact id is the call id cast to a string."""
    return conform_schema(
        calls.withColumn("direction_id", direction_id()), FACTS.schema
    )


def facts(calls: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one fact per silver call that matches the stop and line dimensions.

    The grain is one row per prediction: a revised time is a new fact, not an update.
    """
    return as_facts(filter_by_foreign_keys(calls, stop_and_line_parents(stops, lines)))
