"""Passenger-facing service metrics: departures, wait times and dwell times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    sort_array,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from headsign.functions.times import epoch_micros, minutes, seconds_between
from headsign.model.rules import clean_calls
from headsign.model.tables import ARRIVAL, DEPARTURE, POLL, ROUTE
from headsign.operators.batches import get_next_batch_times, latest_batch
from headsign.operators.percentiles import exact_percentiles
from headsign.operators.rows import keep_first, top_n_per_key
from headsign.session import materialize

HEADWAY_HORIZON_MINUTES = 60
BUNCHING_THRESHOLD_SECONDS = 120
SERVICE_DAY_START_MINUTE = 4 * 60


def departure_board(calls: DataFrame, stops: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the next ``top_n`` departures at each known stop, as of the latest poll."""
    departures = (
        latest_batch(clean_calls(calls), POLL, serial="id")
        .filter(col(DEPARTURE) >= col(POLL))
        .groupBy("stop_code", "line_ref", "destination_name", DEPARTURE, POLL)
        .agg(bool_or("is_real_time").alias("is_real_time"))
    )
    order_by = [DEPARTURE, "line_ref", "destination_name"]
    return (
        top_n_per_key(departures, ["stop_code"], order_by, top_n, "slot")
        .join(stops.select("stop_code", "stop_name"), "stop_code")
        .select(
            "stop_code",
            "slot",
            "stop_name",
            "line_ref",
            "destination_name",
            DEPARTURE,
            "is_real_time",
            floor(seconds_between(POLL, DEPARTURE) / 60).alias("minutes_away"),
        )
    )


def final_departures(calls: DataFrame) -> DataFrame:
    """Return the last prediction made before each departure, one row per departure.

    A call is final if it departs between its own poll and the next, as the next can't revise it.
    """
    departure_key = ["stop_code", *ROUTE, DEPARTURE]
    final_calls = (
        clean_calls(calls)
        .filter(col(DEPARTURE) >= col(POLL))
        .join(get_next_batch_times(calls, POLL), POLL)
        .filter(isnull("next_time") | (col(DEPARTURE) < col("next_time")))
        .select("id", *departure_key, "is_real_time", POLL)
    )
    return keep_first(final_calls, departure_key, ["id"])


def headway_regularity(calls: DataFrame) -> DataFrame:
    """Compute headway statistics per line, direction and stop, in seconds.

    Headways are measured per poll over a one-hour horizon. ``expected_wait`` assumes passengers
    arrive at random, so it exceeds half the mean headway whenever headways are uneven.
    """
    group_keys = ["line_ref", "direction_ref", "stop_code"]
    horizon = col(POLL) + minutes(HEADWAY_HORIZON_MINUTES)
    times, headway = col("times"), col("gap")
    headways = transform(
        times, lambda time, i: seconds_between(get(times, i - 1), time)
    )
    return (
        clean_calls(calls)
        .filter(col(DEPARTURE).between(col(POLL), horizon))
        .groupBy(*group_keys, POLL)
        .agg(sort_array(collect_set(DEPARTURE)).alias("times"))
        .select(*group_keys, explode(headways).alias("gap"))
        .filter(headway.isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("gap_count"),
            avg(headway).alias("mean_gap"),
            F.max(headway).alias("max_gap"),
            count_if(headway < BUNCHING_THRESHOLD_SECONDS).alias("bunched_count"),
            (F.sum(headway * headway) / (2 * F.sum(headway))).alias("expected_wait"),
        )
    )


def service_span(calls: DataFrame) -> DataFrame:
    """Return the first and last departure per stop, line and service day."""
    service_date = to_date(col(DEPARTURE) - minutes(SERVICE_DAY_START_MINUTE))
    destination_spans = (
        clean_calls(calls)
        .groupBy(
            "stop_code",
            "line_ref",
            service_date.alias("service_date"),
            "destination_name",
        )
        .agg(F.min(DEPARTURE).alias("first"), F.max(DEPARTURE).alias("last"))
    )
    sort_key = struct(-epoch_micros("last"), "destination_name")
    return destination_spans.groupBy("stop_code", "line_ref", "service_date").agg(
        F.min("first").alias("first_departure"),
        F.max("last").alias("last_departure"),
        F.min(sort_key)["destination_name"].alias("last_destination"),
    )


def dwell_times(silver_calls: DataFrame) -> DataFrame:
    """Compute dwell time statistics per stop, in seconds.

    Negative dwell times are counted separately and excluded from the other statistics.
    """
    histogram = materialize(
        silver_calls.groupBy(
            "stop_code", seconds_between(ARRIVAL, DEPARTURE).alias("dwell")
        ).agg(count("*").alias("calls"))
    )
    valid = col("dwell") >= 0
    valid_count = when(valid, col("calls")).otherwise(0)
    totals = histogram.groupBy("stop_code").agg(
        F.sum(valid_count).alias("call_count"),
        F.sum(col("calls") - valid_count).alias("negative_count"),
        try_divide(F.sum(valid_count * col("dwell")), F.sum(valid_count)).alias(
            "mean_dwell"
        ),
    )
    quantiles = {"median_dwell": 0.5, "p90_dwell": 0.9}
    percentiles = exact_percentiles(
        histogram.filter(valid), ["stop_code"], "dwell", "calls", quantiles
    )
    return totals.join(percentiles, "stop_code", "left")
