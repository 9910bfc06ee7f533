"""Journey-level analytics: stop patterns, run times, speeds and fleet size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    concat,
    count,
    countDistinct,
    get,
    hour,
    isnotnull,
    size,
    struct,
    when,
)

from headsign.functions.geo import great_circle_metres
from headsign.functions.missing import all_not_null
from headsign.model.tables import ARRIVAL, DEPARTURE, POLL, ROUTE
from headsign.operators.percentiles import exact_percentiles
from headsign.operators.rows import keep_first
from headsign.session import materialize
from headsign.sources.journeys import get_plausible_hops, read_journeys

SEGMENT = ("from_stop", "to_stop")
KMH_PER_METRE_PER_SECOND = 3.6


def route_patterns(responses: DataFrame) -> DataFrame:
    """Return the ordered stop sequence for each route.

    Journeys in progress list only their remaining stops, so the longest pattern is selected.
    """
    codes = col("codes")
    deduped_codes = F.filter(
        codes, lambda code, index: ~code.eqNullSafe(get(codes, index - 1))
    )
    patterns = (
        read_journeys(responses, ["stop_code", "destination_name"])
        .withColumn("codes", array_compact("calls.stop_code"))
        .withColumn("destination_name", get(array_compact("calls.destination_name"), 0))
        .filter(all_not_null(ROUTE) & (size(codes) > 0))
        .groupBy(*ROUTE, deduped_codes.alias("stops"))
        .agg(count("*").alias("journeys"))
    )
    best_pattern = F.min(struct(-size("stops"), -col("journeys"), "stops", "journeys"))
    return patterns.groupBy(*ROUTE).agg(
        best_pattern["stops"].alias("stops"),
        F.sum("journeys").alias("journey_count"),
        best_pattern["journeys"].alias("pattern_count"),
    )


def segment_run_times(responses: DataFrame) -> DataFrame:
    """Compute the minimum, median and p90 run time between consecutive stops, in seconds."""
    line_histogram = materialize(
        get_plausible_hops(read_journeys(responses))
        .groupBy(*SEGMENT, "line_ref", "run_seconds")
        .agg(count("*").alias("hops"))
    )
    totals = line_histogram.groupBy(*SEGMENT).agg(
        F.sum("hops").alias("hop_count"),
        countDistinct("line_ref").alias("line_count"),
        F.min("run_seconds").alias("min_seconds"),
    )
    histogram = line_histogram.groupBy(*SEGMENT, "run_seconds").agg(
        F.sum("hops").alias("hops")
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    percentiles = exact_percentiles(
        histogram, SEGMENT, "run_seconds", "hops", quantiles
    )
    return totals.join(percentiles, list(SEGMENT))


def with_segment_distance(
    hops: DataFrame, stops: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``metres``, the great-circle distance between ``from_stop`` and ``to_stop``."""
    coords = stops.select("stop_code", "longitude", "latitude")
    metres = great_circle_metres(
        "from_longitude", "from_latitude", "to_longitude", "to_latitude"
    )
    return (
        hops.join(
            coords.toDF("from_stop", "from_longitude", "from_latitude"),
            "from_stop",
            how,
        )
        .join(coords.toDF("to_stop", "to_longitude", "to_latitude"), "to_stop", how)
        .select(*hops.columns, metres.alias("metres"))
    )


def line_speeds(responses: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute running speed per line and hour of day, using straight-line distances."""
    segments = (
        get_plausible_hops(read_journeys(responses))
        .filter(isnotnull("line_ref"))
        .groupBy("line_ref", hour("departure_time").alias("hour_of_day"), *SEGMENT)
        .agg(count("*").alias("hops"), F.sum("run_seconds").alias("seconds"))
    )
    speed_kmh = KMH_PER_METRE_PER_SECOND * col("total_metres") / col("total_seconds")
    return (
        with_segment_distance(segments, stops)
        .groupBy("line_ref", "hour_of_day")
        .agg(
            F.sum("hops").alias("hop_count"),
            F.sum(col("hops") * col("metres")).alias("total_metres"),
            F.sum("seconds").alias("total_seconds"),
        )
        .withColumn("speed_kmh", speed_kmh)
    )


def peak_vehicles(responses: DataFrame) -> DataFrame:
    """Return each line's peak count of concurrent journeys in any single poll, and its time."""
    times = concat(f"calls.{ARRIVAL}", f"calls.{DEPARTURE}")
    intervals = (
        read_journeys(responses, [ARRIVAL, DEPARTURE])
        .select("line_ref", POLL, "direction_ref", array_min(times), array_max(times))
        .toDF("line_ref", POLL, "direction_ref", "start", "end")
        .filter(all_not_null(["line_ref", POLL]) & (col("start") < col("end")))
        .distinct()
    )
    # Pre-aggregate starts and ends so the running sum scans one row per timestamp, not per journey.
    deltas = (
        intervals.unpivot(["line_ref", POLL], ["start", "end"], "event", "peak_at")
        .groupBy("line_ref", POLL, "peak_at")
        .agg(F.sum(when(col("event") == "start", 1).otherwise(-1)).alias("change"))
    )
    active_count = F.sum("change").over(
        Window.partitionBy("line_ref", POLL).orderBy("peak_at")
    )
    vehicle_counts = deltas.select(
        "line_ref", active_count.alias("vehicles"), POLL, "peak_at"
    )
    return keep_first(vehicle_counts, ["line_ref"], [-col("vehicles"), POLL, "peak_at"])
