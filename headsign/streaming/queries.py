"""Stream a data folder through the monitors and return their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headsign.model.feeds import TIMETABLE
from headsign.sources.folder import DataFolder
from headsign.sources.warehouse import Warehouse
from headsign.streaming import live, monitors
from headsign.streaming.sinks import StreamConfig, await_all


def stream_line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's call count and real-time share in sliding 30-minute poll time windows."""
    warehouse = Warehouse.scratch(spark)
    calls = DataFolder(spark, data_dir).stream_calls()
    await_all(live.start_line_activity(warehouse, calls, StreamConfig.scratch(spark)))
    return live.line_activity(warehouse)


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which each line continuously delivered real-time predictions."""
    warehouse = Warehouse.scratch(spark)
    calls = DataFolder(spark, data_dir).stream_calls()
    await_all(
        live.start_tracking_sessions(warehouse, calls, StreamConfig.scratch(spark))
    )
    return live.tracking_sessions(warehouse)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and duplicate timetable responses and delivered calls by hour received."""
    warehouse = Warehouse.scratch(spark)
    responses = DataFolder(spark, data_dir).landing.stream(TIMETABLE)
    await_all(
        monitors.start_feed_health_stream(
            warehouse, responses, StreamConfig.scratch(spark)
        )
    )
    return monitors.feed_health(warehouse)


def stream_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming timetable stop and line codes missing from the historical dimensions."""
    warehouse = Warehouse.scratch(spark)
    data = DataFolder(spark, data_dir)
    responses = data.landing.stream(TIMETABLE)
    config = StreamConfig.scratch(spark)
    await_all(
        monitors.start_unknown_codes_stream(
            warehouse, responses, config, *data.stops_and_lines()
        )
    )
    return monitors.unknown_codes(warehouse)
