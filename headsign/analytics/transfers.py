"""Wait times for transfers between lines within a station.

Each departure covers the interval of arrivals that miss the line's previous departure but can catch
this one. Arrivals are range-joined to these intervals by time bucket, so each matches at most one
departure per line rather than every nearby one. The output is quadratic in a station's line count,
so a hub's lines are hashed into groups and each pair of groups gets its own join key to limit skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from headsign.functions.times import MICROS_PER_SECOND, epoch_micros
from headsign.model.rules import clean_calls
from headsign.model.tables import ARRIVAL, DEPARTURE, POLL
from headsign.session import materialize

MIN_WAIT_MICROS = 120 * MICROS_PER_SECOND
MAX_WAIT_MICROS = 1800 * MICROS_PER_SECOND
TIME_BUCKET_MICROS = 900 * MICROS_PER_SECOND
LINES_PER_GROUP = 128
STATION = "logical_stop_code"


def transfer_waits(
    calls: DataFrame, stops: DataFrame, lines_per_group: int = LINES_PER_GROUP
) -> DataFrame:
    """Compute connection counts and wait times per station and ordered pair of lines."""
    station_calls = clean_calls(calls).join(
        stops.select("stop_code", STATION), "stop_code"
    )
    # Joining and aggregating on numeric surrogate keys is several times faster than on strings.
    services = materialize(
        station_calls.select(STATION, "line_ref")
        .distinct()
        .withColumn("service", monotonically_increasing_id())
    )
    interchanges = (
        services.groupBy(STATION)
        .agg(F.min("service").alias("station"), count("*").alias("lines"))
        .filter(col("lines") > 1)
        .withColumn("groups", ceil(col("lines") / lines_per_group))
    )
    surrogate_keys = materialize(services.join(interchanges, STATION))
    return (
        _connections(station_calls.join(surrogate_keys, [STATION, "line_ref"]))
        .join(services.toDF(STATION, "from_line", "from_service"), "from_service")
        .join(services.drop(STATION).toDF("to_line", "to_service"), "to_service")
        .select(STATION, "from_line", "to_line", "connections", "min_wait", "mean_wait")
    )


def _connections(calls: DataFrame) -> DataFrame:
    """Aggregate connection counts and wait times for each ordered pair of service ids."""
    arrival_time = col("from_time")
    departure_time = col("to_time")
    prev_departure = lag(departure_time).over(
        Window.partitionBy("to_service", POLL).orderBy(departure_time)
    )
    earliest = greatest(
        prev_departure - MIN_WAIT_MICROS + 1, departure_time - MAX_WAIT_MICROS
    )
    buckets = sequence(
        floor(col("earliest") / TIME_BUCKET_MICROS),
        floor(col("latest") / TIME_BUCKET_MICROS),
    )
    arrivals = _events(calls, "from", ARRIVAL).withColumn(
        "slot", floor(arrival_time / TIME_BUCKET_MICROS)
    )
    departures = (
        _events(calls, "to", DEPARTURE)
        .withColumns({"earliest": earliest, "latest": departure_time - MIN_WAIT_MICROS})
        .withColumn("slot", explode(buckets))
    )
    wait_seconds = (departure_time - arrival_time) / MICROS_PER_SECOND
    return (
        _replicate_across_groups(arrivals, "from", "to")
        .join(
            _replicate_across_groups(departures, "to", "from"),
            ["station", "from_group", "to_group", POLL, "slot"],
        )
        .filter(arrival_time.between(col("earliest"), col("latest")))
        .filter(col("from_service") != col("to_service"))
        .groupBy("from_service", "to_service")
        .agg(
            count("*").alias("connections"),
            F.min(wait_seconds).alias("min_wait"),
            avg(wait_seconds).alias("mean_wait"),
        )
    )


def _events(calls: DataFrame, side: str, time_col: str) -> DataFrame:
    """Return the distinct event times per poll, station and line."""
    return calls.select(
        "station",
        "groups",
        POLL,
        col("service").alias(f"{side}_service"),
        epoch_micros(time_col).alias(f"{side}_time"),
    ).distinct()


def _replicate_across_groups(
    events: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each event to its line's group and replicate it for every group on the other side."""
    return (
        events.withColumn(f"{side}_group", pmod(xxhash64(f"{side}_service"), "groups"))
        .withColumn(f"{other_side}_group", explode(sequence(lit(0), col("groups") - 1)))
        .drop("groups")
    )
