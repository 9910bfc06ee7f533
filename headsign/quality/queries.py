"""Run the data quality checks on a data folder."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from headsign.model import rules
from headsign.model.feeds import FEEDS
from headsign.quality import calls, integrity, responses
from headsign.session import run_in_parallel
from headsign.sources.folder import DataFolder
from headsign.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each bronze column that silver requires."""
    data = DataFolder(spark, data_dir)
    return integrity.count_missing_required_values(data.calls, data.lines, data.stops)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line and stop codes within a poll and count their distinct versions."""
    data = DataFolder(spark, data_dir)
    return integrity.find_duplicate_keys_per_poll(data.lines, data.stops)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver calls whose stop, line or direction is missing from its dimension."""
    data = DataFolder(spark, data_dir)
    silver_calls = rules.silver_calls(data.calls.drop("via"), by_route=True)
    return integrity.find_orphan_calls(silver_calls, *data.stops_and_lines())


def check_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed responses that are malformed, lack the record path or have undeclared fields."""
    landing = DataFolder(spark, data_dir).landing
    return responses.quarantine_invalid_responses(
        Warehouse.scratch(spark), landing
    ).drop("body")


def direction_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct routes that share a direction id."""
    return integrity.find_direction_key_collisions(DataFolder(spark, data_dir).calls)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile call counts from bronze to gold for each poll."""
    data = DataFolder(spark, data_dir)
    return integrity.reconcile_layers(data.calls, *data.stops_and_lines())


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in each feed, including when each was first and last seen."""
    landing = DataFolder(spark, data_dir).landing
    profiles = [responses.profile_fields(landing.read(feed), feed) for feed in FEEDS]
    return reduce(DataFrame.union, profiles)


def poll_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit timetable polls in UTC order for outages, landing delays and clock changes."""
    return responses.audit_poll_times(DataFolder(spark, data_dir).timetable)


def call_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that depart before they arrive, or too long before or after their poll time."""
    return calls.find_time_anomalies(DataFolder(spark, data_dir).calls)


def line_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls in which a line's call count drops by more than half and then recovers."""
    return calls.find_line_dropouts(DataFolder(spark, data_dir).received_calls)


def stop_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops whose names differ between the timetable and the stop feed."""
    data = DataFolder(spark, data_dir)
    return calls.find_stop_name_mismatches(data.calls, rules.current_stops(data.stops))


def unknown_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown stop and line codes and match them to known codes by normalized value."""
    data = DataFolder(spark, data_dir)
    return calls.match_unknown_codes(data.calls, *data.stops_and_lines())


def refetched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that were refetched and landed under a new response id."""
    landing = DataFolder(spark, data_dir).landing
    audits = [
        partial(responses.refetched_responses, landing.read(feed), feed)
        for feed in FEEDS
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, *audits))
