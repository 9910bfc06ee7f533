"""Streaming views over bronze calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from headsign.functions.missing import all_not_null
from headsign.functions.times import epoch_micros, minutes
from headsign.model.rules import MAX_POLL_GAP_MINUTES, clean_calls
from headsign.model.tables import (
    CALL_COLUMNS,
    CALL_KEY,
    DEPARTURE,
    POLL,
    ROUTE,
    TEXT,
    TIME,
    WHOLE,
    TableSpec,
)
from headsign.operators.rows import keep_first
from headsign.sources.warehouse import Warehouse
from headsign.streaming.sinks import StreamConfig, IncrementalAggregate

ACTIVITY_WINDOW = "30 minutes"
ACTIVITY_SLIDE = "10 minutes"

NEW_CALLS = TableSpec(
    "new_calls",
    "bronze",
    {name: CALL_COLUMNS[name] for name in CALL_KEY},
    key=CALL_KEY,
    dates={"departure_date": DEPARTURE},
    locator="departure_date",
)
NEXT_DEPARTURES = TableSpec(
    "next_departures",
    "gold",
    {
        name: CALL_COLUMNS[name]
        for name in ("stop_code", *ROUTE, DEPARTURE, "is_real_time", POLL)
    },
    key=("stop_code", "line_ref", "direction_ref"),
)
LINE_ACTIVITY = TableSpec(
    "line_activity",
    "gold",
    {
        "window_start": TIME,
        "line_ref": TEXT,
        "call_count": WHOLE,
        "real_time_count": WHOLE,
    },
)
TRACKING_SESSIONS = TableSpec(
    "tracking_sessions",
    "gold",
    {"line_ref": TEXT, "first_poll": TIME, "last_poll": TIME, "call_count": WHOLE},
)


def start_new_calls(
    warehouse: Warehouse, calls: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Append predictions, deduplicated by key. Rows with a null key column are always appended.

    Deduplication runs against the output table, which avoids an unbounded state store.
    """
    return progress.start(
        NEW_CALLS.name, calls.select(*CALL_KEY), warehouse[NEW_CALLS].append_new
    )


def start_next_departures(
    warehouse: Warehouse, calls: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Upsert the next departure from the latest poll for each stop, line and direction."""
    upcoming_calls = clean_calls(calls).filter(col(DEPARTURE) >= col(POLL))
    sort_order = [-epoch_micros(POLL), DEPARTURE, "id"]
    next_departures = keep_first(
        upcoming_calls.select("id", *NEXT_DEPARTURES.columns),
        NEXT_DEPARTURES.key,
        sort_order,
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse[NEXT_DEPARTURES].upsert(batch_df)

    return progress.start(
        NEXT_DEPARTURES.name, next_departures, write_batch, output_mode="update"
    )


def start_line_activity(
    warehouse: Warehouse, calls: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Count each line's clean calls in sliding windows of poll time."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        poll_counts = batch_df.groupBy(POLL, "line_ref").agg(
            count("*").alias("call_count"),
            count_if("is_real_time").alias("real_time_count"),
        )
        window = F.window(POLL, ACTIVITY_WINDOW, ACTIVITY_SLIDE)
        _line_activity_aggregate(warehouse).add(
            poll_counts.withColumn("window_start", window["start"]), batch_label
        )

    valid_calls = clean_calls(calls).select(POLL, "line_ref", "is_real_time")
    return progress.start(LINE_ACTIVITY.name, valid_calls, write_batch)


def line_activity(warehouse: Warehouse) -> DataFrame:
    """Return the current call count and real-time share for each window and line."""
    real_time_share = (col("real_time_count") / col("call_count")).alias(
        "real_time_share"
    )
    return (
        _line_activity_aggregate(warehouse)
        .read()
        .select("window_start", "line_ref", "call_count", real_time_share)
    )


def start_tracking_sessions(
    warehouse: Warehouse, calls: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Sessionize each line's real-time predictions by poll time."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        poll_counts = (
            batch_df.groupBy("line_ref", POLL)
            .count()
            .select("line_ref", POLL, POLL, "count")
        )
        _tracking_sessions_aggregate(warehouse).add(
            poll_counts.toDF(*TRACKING_SESSIONS.columns), batch_label
        )

    real_time_calls = calls.filter(
        col("is_real_time") & all_not_null(["line_ref", POLL])
    )
    return progress.start(
        TRACKING_SESSIONS.name, real_time_calls.select("line_ref", POLL), write_batch
    )


def tracking_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including open ones. A late-arriving poll may merge two sessions."""
    return _tracking_sessions_aggregate(warehouse).read()


def _line_activity_aggregate(warehouse: Warehouse) -> IncrementalAggregate:
    def merge_partials(partials: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("call_count", "real_time_count")]
        return partials.groupBy("window_start", "line_ref").agg(*sums)

    return IncrementalAggregate(warehouse[LINE_ACTIVITY], merge_partials)


def _tracking_sessions_aggregate(warehouse: Warehouse) -> IncrementalAggregate:
    def merge_sessions(sessions: DataFrame) -> DataFrame:
        line_window = Window.partitionBy("line_ref").orderBy("first_poll", "last_poll")
        max_previous_end = F.max("last_poll").over(
            line_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("first_poll") - max_previous_end > minutes(
            MAX_POLL_GAP_MINUTES
        )
        return (
            sessions.withColumn("after_gap", is_new_session)
            .withColumn("session", count_if("after_gap").over(line_window))
            .groupBy("line_ref", "session")
            .agg(
                F.min("first_poll").alias("first_poll"),
                F.max("last_poll").alias("last_poll"),
                F.sum("call_count").alias("call_count"),
            )
            .drop("session")
        )

    return IncrementalAggregate(warehouse[TRACKING_SESSIONS], merge_sessions)
