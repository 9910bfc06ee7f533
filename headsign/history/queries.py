"""History queries over the polls, lines and stops in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headsign.history import changes
from headsign.model.feeds import LINES
from headsign.model.tables import POLL
from headsign.operators import batches
from headsign.sources.folder import DataFolder


def rank_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every stored call by poll recency, where 1 is the latest poll."""
    return batches.rank_batches(
        DataFolder(spark, data_dir).calls.select("id", POLL), POLL
    )


def stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stop with its validity period."""
    return changes.stop_history(DataFolder(spark, data_dir).stops)


def line_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a line's name, type, colours or visibility, including reverts."""
    return changes.line_change_log(DataFolder(spark, data_dir).polled_lines())


def stop_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops added, removed or changed between consecutive snapshots."""
    return changes.stop_snapshot_changes(DataFolder(spark, data_dir).stops)


def stale_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines and stops that remain in the dimensions but are no longer in the feeds."""
    data = DataFolder(spark, data_dir)
    return changes.stale_dimension_rows(
        data.received_calls, data.received(LINES), data.stops
    )


def calls_with_stop_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean call to its stop's attributes as of the call's poll time."""
    data = DataFolder(spark, data_dir)
    return changes.calls_with_stop_as_of(data.calls, data.stops)
