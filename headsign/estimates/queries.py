"""Sketch and model queries that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headsign.estimates import (
    profiles,
    revision_risk,
    run_times,
    sketches,
    vehicle_runs,
)
from headsign.estimates.sightings import learn_routes
from headsign.model import rules
from headsign.sources.folder import DataFolder
from headsign.sources.warehouse import Warehouse


def approx_distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct prediction counts for capacity planning."""
    warehouse = Warehouse.scratch(spark)
    sketches.store_daily_sketches(warehouse, DataFolder(spark, data_dir).calls)
    return sketches.distinct_calls(warehouse)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 prediction lead time per line."""
    return sketches.lead_time_quantiles(DataFolder(spark, data_dir).received_calls)


def approx_frequent_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top twenty stop codes by call count, to identify hubs and hot keys."""
    return sketches.frequent_stops(DataFolder(spark, data_dir).calls)


def approx_seen_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calls in the latest poll that may have been seen before, using a membership sketch."""
    return sketches.screen_newest_poll(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).calls
    )


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict run times for the latest day's hops with a model trained on earlier days."""
    data = DataFolder(spark, data_dir)
    return run_times.predict_newest_day(data.timetable, data.current_stops())


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each of the last day's calls is revised in the next poll."""
    return revision_risk.predict_last_day(DataFolder(spark, data_dir).received_calls)


def stop_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stops to at most four clusters by hourly service profile, e.g. commuter or night."""
    return profiles.cluster_stops(
        rules.silver_call_keys(DataFolder(spark, data_dir).calls)
    )


def reconstruct_vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct vehicle runs from stored calls, with their delay or cancellation status."""
    data = DataFolder(spark, data_dir)
    return vehicle_runs.reconstruct(
        data.received_calls, learn_routes(data.timetable)
    ).runs()


def line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts, cancellations and the share of runs ending on time per line and day."""
    return vehicle_runs.line_punctuality(reconstruct_vehicle_runs(spark, data_dir))
