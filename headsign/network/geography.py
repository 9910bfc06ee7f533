"""Spatial analyses of stops: neighbours, interchange areas, stations and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    floor,
    isnotnull,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from headsign.functions.geo import is_valid_coordinate
from headsign.model.rules import clean_calls
from headsign.operators.skew import salted_join
from headsign.operators.spatial import (
    nearest,
    find_pairs_within_distance,
    cluster_by_proximity,
)
from headsign.session import materialize

GRID_CELLS_PER_DEGREE = 100


def nearby_stops(stops: DataFrame, max_metres: float = 400) -> DataFrame:
    """Return all pairs of stops within walking distance of each other."""
    return find_pairs_within_distance(
        _stops_to_points(stops, "logical_stop_code"), max_metres
    ).select(
        col("a.id").alias("stop_a"),
        col("b.id").alias("stop_b"),
        "metres",
        (col("a.logical_stop_code") == col("b.logical_stop_code")).alias(
            "same_station"
        ),
    )


def nearest_served_stop(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each unserved stop with its nearest served stop, or null if no stop is served."""
    served_ids = materialize(
        clean_calls(calls).select(col("stop_code").alias("id")).distinct()
    )
    points = _stops_to_points(stops, "is_flexhop_stop")
    unserved = points.join(served_ids, "id", "left_anti")
    nearest_served = nearest(unserved, points.join(served_ids, "id", "left_semi"))
    return unserved.join(nearest_served, "id", "left").select(
        col("id").alias("stop_code"),
        "is_flexhop_stop",
        col("nearest").alias("nearest_stop"),
        "metres",
    )


def cluster_stops_by_walking_distance(
    stops: DataFrame, max_metres: float = 200
) -> DataFrame:
    """Cluster stops linked by short walks into interchange areas, labelled by minimum stop code."""
    clustered = cluster_by_proximity(
        _stops_to_points(stops, "logical_stop_code"), max_metres
    )
    cluster_stats = materialize(
        clustered.groupBy("cluster").agg(
            F.min("id").alias("cluster_id"),
            count("*").alias("stop_count"),
            countDistinct("logical_stop_code").alias("station_count"),
        )
    )
    cluster_sizes = cluster_stats.select("cluster", "stop_count")
    return salted_join(
        clustered, cluster_stats, ["cluster"], cluster_sizes, ["id"]
    ).select(col("id").alias("stop_code"), "cluster_id", "stop_count", "station_count")


def get_station_lines(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the distinct (station, line) pairs where the line calls at the station."""
    stop_lines = clean_calls(calls).select("stop_code", "line_ref").distinct()
    return (
        stop_lines.join(stops, "stop_code")
        .select("logical_stop_code", "line_ref")
        .distinct()
    )


def summarize_stations(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each station with its most frequent stop name, centroid and the lines serving it."""
    name_stats = stops.groupBy("logical_stop_code", "stop_name").agg(
        count("*").alias("stops"),
        F.sum("longitude").alias("longitudes"),
        F.sum("latitude").alias("latitudes"),
        bool_or("is_flexhop_stop").alias("on_demand"),
    )
    stations = name_stats.groupBy("logical_stop_code").agg(
        F.min(struct(-col("stops"), "stop_name"))["stop_name"].alias("station_name"),
        F.sum("stops").alias("stop_count"),
        (F.sum("longitudes") / F.sum("stops")).alias("longitude"),
        (F.sum("latitudes") / F.sum("stops")).alias("latitude"),
        bool_or("on_demand").alias("on_demand"),
    )
    lines = (
        get_station_lines(calls, stops)
        .groupBy("logical_stop_code")
        .agg(sort_array(collect_list("line_ref")).alias("line_refs"))
    )
    summary = stations.join(lines, "logical_stop_code", "left")
    return summary.withColumn("line_refs", coalesce("line_refs", array()))


def build_service_density_grid(silver_calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Count stops, calls and lines in each 0.01-degree grid cell that contains a stop."""
    call_counts = silver_calls.groupBy("stop_code", "line_ref").agg(
        count("*").alias("calls")
    )
    cell_cols = [
        floor(col(coordinate) * GRID_CELLS_PER_DEGREE).cast("int").alias(name)
        for name, coordinate in (("cell_x", "longitude"), ("cell_y", "latitude"))
    ]
    return (
        stops.filter(is_valid_coordinate())
        .join(call_counts, "stop_code", "left")
        .groupBy(cell_cols)
        .agg(
            countDistinct("stop_code").alias("stop_count"),
            countDistinct(when(isnotnull("calls"), col("stop_code"))).alias(
                "served_stops"
            ),
            zeroifnull(F.sum("calls")).alias("call_count"),
            countDistinct("line_ref").alias("line_count"),
        )
    )


def _stops_to_points(stops: DataFrame, *extra_cols: str) -> DataFrame:
    valid_stops = stops.filter(is_valid_coordinate())
    return valid_stops.select(
        col("stop_code").alias("id"), "longitude", "latitude", *extra_cols
    )
