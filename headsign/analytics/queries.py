"""Service analytics queries that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headsign.analytics import journeys, predictions, service, star, transfers
from headsign.model import rules
from headsign.sources.folder import DataFolder
from headsign.sources.journeys import read_journey_calls


def flatten_journey_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed responses into one typed row per call, with its journey and position."""
    return read_journey_calls(DataFolder(spark, data_dir).timetable)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize facts with current stop and line attributes for dashboards."""
    data = DataFolder(spark, data_dir)
    return star.join_star(
        rules.silver_calls(data.calls.drop("via")), *data.stops_and_lines()
    )


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up facts by mode, line, day and hour, with subtotals at every level."""
    data = DataFolder(spark, data_dir)
    return star.fact_rollup(rules.silver_call_keys(data.calls), *data.stops_and_lines())


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations per day by number of predicted departures."""
    data = DataFolder(spark, data_dir)
    return star.busiest_stations(
        rules.silver_call_keys(data.calls), *data.stops_and_lines()
    )


def departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next three departures at every known stop, as of the newest poll."""
    data = DataFolder(spark, data_dir)
    return service.departure_board(data.received_calls, rules.current_stops(data.stops))


def final_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last prediction made before each departure."""
    return service.final_departures(DataFolder(spark, data_dir).received_calls)


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching and expected wait times per line, direction and stop."""
    return service.headway_regularity(DataFolder(spark, data_dir).received_calls)


def service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last departure per stop, line and service day."""
    return service.service_span(DataFolder(spark, data_dir).calls)


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted dwell time statistics per stop."""
    return service.dwell_times(
        rules.silver_call_keys(DataFolder(spark, data_dir).calls)
    )


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers between lines within a station."""
    data = DataFolder(spark, data_dir)
    return transfers.transfer_waits(data.received_calls, data.current_stops())


def realtime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of real-time predictions per line, day and lead-time bucket."""
    return predictions.realtime_coverage(DataFolder(spark, data_dir).received_calls)


def prediction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and size of departure revisions between consecutive polls, per line."""
    return predictions.prediction_revisions(DataFolder(spark, data_dir).received_calls)


def prediction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each departure across revisions and compute its total drift."""
    return predictions.prediction_chains(DataFolder(spark, data_dir).received_calls)


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's stop sequence, which the feeds do not provide."""
    return journeys.route_patterns(DataFolder(spark, data_dir).timetable)


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted run time statistics for each pair of consecutive stops."""
    return journeys.segment_run_times(DataFolder(spark, data_dir).timetable)


def line_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running speed per line and hour of day, using straight-line distances."""
    data = DataFolder(spark, data_dir)
    return journeys.line_speeds(data.timetable, data.current_stops())


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted peak number of vehicles in service on each line."""
    return journeys.peak_vehicles(DataFolder(spark, data_dir).timetable)
