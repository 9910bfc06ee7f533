"""Entry points that run the network analyses on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headsign.model import rules
from headsign.network import geography, routing, structure
from headsign.sources.folder import DataFolder


def nearby_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of stops at most 400 metres apart."""
    return geography.nearby_stops(DataFolder(spark, data_dir).current_stops())


def nearest_served_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest served stop for every stop with no calls."""
    data = DataFolder(spark, data_dir)
    return geography.nearest_served_stop(data.calls, data.current_stops())


def walking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into interchange areas connected by walks of at most 200 metres each."""
    return geography.cluster_stops_by_walking_distance(
        DataFolder(spark, data_dir).current_stops()
    )


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stops into stations, each with its name, centroid and lines."""
    data = DataFolder(spark, data_dir)
    return geography.summarize_stations(data.calls, data.current_stops())


def service_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops, lines and predicted departures per geographic grid cell, for coverage maps."""
    data = DataFolder(spark, data_dir)
    stops = rules.current_stops(data.stops)
    return geography.build_service_density_grid(
        rules.silver_call_keys(data.calls), stops
    )


def line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of lines that serve largely the same stations."""
    data = DataFolder(spark, data_dir)
    return structure.line_overlap(data.calls, rules.current_stops(data.stops))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the served stops into connected components."""
    return structure.find_network_components(DataFolder(spark, data_dir).calls)


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stops by PageRank, weighted by vehicle flow."""
    return structure.compute_stop_importance(DataFolder(spark, data_dir).timetable)


def fewest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest rides needed to reach every stop from the busiest one."""
    return routing.compute_fewest_rides(DataFolder(spark, data_dir).calls)


def shortest_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest run time, excluding waits, from the main hub to every reachable stop."""
    return routing.compute_shortest_run_times(DataFolder(spark, data_dir).timetable)


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at each stop from the main hub, using the latest predictions."""
    return routing.compute_earliest_arrivals(DataFolder(spark, data_dir).timetable)
