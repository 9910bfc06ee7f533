"""Streaming updates to the line and stop dimensions that handle out-of-order responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from headsign.functions.missing import all_not_null
from headsign.model import rules
from headsign.model.feeds import LINES, STOPS
from headsign.model.tables import (
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    POLL,
    POLL_DATE,
    SILVER_LINES,
    SILVER_STOPS,
    STOP_COLUMNS,
    WHOLE,
    TableSpec,
)
from headsign.operators.merge import ACTION, KEPT, upsert
from headsign.operators.rows import keep_last
from headsign.plans.backfill import exclude_expired_rows
from headsign.session import materialize, materialize_measured
from headsign.sources.responses import DOCUMENT_ORDER, extract_feed_records
from headsign.sources.warehouse import Warehouse
from headsign.streaming.sinks import StreamConfig

# Each micro-batch's last record per poll and stop, even if incomplete; ``id`` is the response id.
STOP_RECORDS = TableSpec(
    "stop_records", "silver", {"id": WHOLE, **STOP_COLUMNS}, dates={POLL_DATE: POLL}
)


def start_lines_stream(
    warehouse: Warehouse, responses: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Upsert each line's latest complete record into silver and gold, including reverted changes."""
    complete_lines = rules.complete_lines(extract_feed_records(responses, LINES))
    latest_lines = keep_last(complete_lines, ["line_ref"], [POLL, *DOCUMENT_ORDER])

    def write_batch(batch: DataFrame, label: str) -> None:
        lines = rules.with_display_colors(batch)
        silver_lines = warehouse[SILVER_LINES].upsert(lines, unless_older=True).rows
        warehouse[DIM_LINES].upsert(
            exclude_expired_rows(warehouse, DIM_LINES, silver_lines)
        )

    return config.start("lines", latest_lines, write_batch, output_mode="update")


def start_stops_stream(
    warehouse: Warehouse, responses: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Update each stop from the latest poll whose last record for that stop is complete.

    A late-arriving page can end a poll with an incomplete record, invalidating the stored row.
    The stop then falls back to an older poll, which is why every poll's last records are retained.
    If there is none, the stop is deleted, but stays in the dimension if a fact references it.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        last_records = keep_last(batch, [POLL, "stop_code"], DOCUMENT_ORDER)
        load = warehouse[STOP_RECORDS].append(
            last_records.withColumnRenamed("response_id", "id"), label
        )
        start_date = load.rows.agg(F.min(to_date(POLL))).first()[0]
        if start_date is not None:
            _refresh_stops(warehouse, start_date)

    records = extract_feed_records(responses, STOPS).filter(
        all_not_null([POLL, "stop_code"])
    )
    return config.start("stops", records, write_batch)


def _refresh_stops(warehouse: Warehouse, start_date: date) -> None:
    """Recompute the stored stops from the polls on or after ``start_date``.

    Older polls are read only if a stored row was invalidated. Silver is written last, so a replay
    after a failure starts from the same stops and produces the same result.
    """
    history = warehouse[STOP_RECORDS]
    stored = warehouse[SILVER_STOPS].read()
    # A stored row has a null id, so any record for the same poll and stop sorts after it.
    recent = history.read(col(POLL_DATE) >= start_date).unionByName(
        stored, allowMissingColumns=True
    )
    is_invalidated = col(ACTION) == KEPT
    merged, metrics = materialize_measured(
        upsert(stored, rules.current_stops(recent), SILVER_STOPS.key),
        withdrawn=count_if(is_invalidated),
    )
    current = merged.filter(~is_invalidated).drop(ACTION)
    invalidated = merged.filter(is_invalidated)
    if metrics["withdrawn"]:
        older = history.read(col(POLL_DATE) < start_date).join(
            invalidated, "stop_code", "left_semi"
        )
        current = materialize(current.unionByName(rules.current_stops(older)))

    stops_to_delete = invalidated.join(current, "stop_code", "left_anti")
    warehouse[DIM_STOPS].upsert(exclude_expired_rows(warehouse, DIM_STOPS, current))
    if metrics["withdrawn"] and not stops_to_delete.isEmpty():
        referenced_stops = warehouse[FACTS].read().select("stop_code").distinct()
        _delete_stops(
            warehouse,
            DIM_STOPS,
            stops_to_delete.join(referenced_stops, "stop_code", "left_anti"),
        )
        _delete_stops(warehouse, SILVER_STOPS, stops_to_delete)
    warehouse[SILVER_STOPS].upsert(current)


def _delete_stops(warehouse: Warehouse, spec: TableSpec, stops: DataFrame) -> None:
    table = warehouse[spec].exclusive()
    table.replace(table.read().join(stops, "stop_code", "left_anti"))
