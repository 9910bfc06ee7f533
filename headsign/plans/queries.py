"""Run load jobs from a data folder into a scratch warehouse and return the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headsign.model import rules
from headsign.model.feeds import LINES, STOPS, TIMETABLE, Feed
from headsign.model.tables import DIM_LINES
from headsign.operators.merge import ACTION
from headsign.plans import backfill, bronze, repair
from headsign.sources.folder import DataFolder
from headsign.sources.warehouse import Warehouse


def bronze_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed timetable responses into bronze and return the new calls with their ids."""
    return _load_bronze_rows(DataFolder(spark, data_dir), TIMETABLE)


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed line responses into bronze and return the new line versions."""
    return _load_bronze_rows(DataFolder(spark, data_dir), LINES).drop("id")


def bronze_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed stop responses into bronze and return the new stop snapshots."""
    return _load_bronze_rows(DataFolder(spark, data_dir), STOPS).drop("id")


def backfill_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table with all predicted departures that have a known stop and line."""
    return backfill.backfill_star(DataFolder(spark, data_dir).scratch_warehouse()).rows


def backfill_dim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the line dimension to the state that loading each poll in order would produce."""
    warehouse = Warehouse.scratch(spark)
    backfill.replay_line_loads(warehouse, DataFolder(spark, data_dir).lines)
    return warehouse[DIM_LINES].read()


def backfill_dim_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the direction dimension from the latest call for each direction."""
    calls = rules.silver_calls(DataFolder(spark, data_dir).calls)
    return backfill.backfill_directions(Warehouse.scratch(spark), calls).rows.drop(
        ACTION
    )


def checked_direction_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll's direction load is accepted, and the resulting dimension size."""
    calls = rules.silver_calls(DataFolder(spark, data_dir).calls, by_route=True)
    return backfill.replay_direction_loads(Warehouse.scratch(spark), calls)


def compact_bronze_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze calls, adding each prediction's occurrence count and last-seen time."""
    return repair.compact_bronze_calls(
        DataFolder(spark, data_dir).scratch_warehouse()
    ).rows


def _load_bronze_rows(data: DataFolder, feed: Feed) -> DataFrame:
    return bronze.load_feed(
        data.scratch_warehouse(), feed, data.landing.read(feed)
    ).rows
