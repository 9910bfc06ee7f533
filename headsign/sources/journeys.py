"""Extract timetable journeys, calls and hops in stop sequence, which bronze does not preserve."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    flatten,
    posexplode,
    size,
    struct,
    transform,
)

from headsign.functions.times import MICROS_PER_SECOND, micros_between, parse_wall_time
from headsign.model.feeds import TIMETABLE
from headsign.model.tables import ARRIVAL, CALL_COLUMNS, DEPARTURE, POLL, TIME
from headsign.sources.responses import decode, deduplicate_responses

TIMED_STOP_COLUMNS = ("stop_code", ARRIVAL, DEPARTURE)
MAX_RUN_SECONDS = 3600


def read_journeys(
    responses: DataFrame, call_columns: Sequence[str] = TIMED_STOP_COLUMNS
) -> DataFrame:
    """Return one row per journey, decoding only ``call_columns`` into its ``calls`` array.

    ``journey_no`` is the journey's 1-based position in its response, across deliveries and frames.
    """
    field_paths = {column: path for path, column in TIMETABLE.fields.items()}

    def parse_call(call: Column) -> Column:
        def extract_field(name: str) -> Column:
            raw_value = reduce(getitem, field_paths[name].split("."), call)
            return (
                parse_wall_time(raw_value) if CALL_COLUMNS[name] == TIME else raw_value
            )

        return struct([extract_field(name).alias(name) for name in call_columns])

    def extract_journeys(delivery: Column) -> Column:
        journeys_per_frame = delivery["EstimatedJourneyVersionFrame"][
            "EstimatedVehicleJourney"
        ]
        return transform(
            _flatten_arrays(journeys_per_frame),
            lambda journey: struct(
                delivery["ResponseTimestamp"].alias("polled"),
                journey["LineRef"].alias("line_ref"),
                journey["DirectionRef"].alias("direction_ref"),
                transform(journey["EstimatedCalls"], parse_call).alias("calls"),
            ),
        )

    decoded = decode(
        deduplicate_responses(responses),
        TIMETABLE.schema(TIMETABLE.record_type(call_columns)),
    )
    journeys = _flatten_arrays(
        transform(f"document.{TIMETABLE.outer_list}", extract_journeys)
    )
    return decoded.select(
        "response_id", posexplode(journeys).alias("index", "journey")
    ).select(
        "response_id",
        (col("index") + 1).alias("journey_no"),
        parse_wall_time(col("journey.polled")).alias(POLL),
        "journey.line_ref",
        "journey.direction_ref",
        "journey.calls",
    )


def read_journey_calls(responses: DataFrame) -> DataFrame:
    """Return one row per source call, with its journey and its 1-based ``call_no`` within it."""
    journeys = read_journeys(responses, list(TIMETABLE.fields.values()))
    return (
        journeys.select("*", posexplode("calls").alias("index", "call"))
        .select("*", (col("index") + 1).alias("call_no"), "call.*")
        .select("response_id", "journey_no", "call_no", *CALL_COLUMNS)
    )


def hops(journeys: DataFrame) -> DataFrame:
    """Return each pair of consecutive calls at different stops as ``leaving`` and ``reaching``.

    Pairs are built within each journey's ``calls`` array, which avoids a shuffle and a sort.
    """
    calls = col("calls")
    pairs = arrays_zip(
        calls.alias("leaving"), F.slice(calls, 2, size(calls)).alias("reaching")
    )
    return (
        journeys.select("*", posexplode(pairs).alias("hop_no", "hop"))
        .select("*", "hop.*")
        .withColumn("from_stop", col("leaving.stop_code"))
        .withColumn("to_stop", col("reaching.stop_code"))
        .filter(col("from_stop") != col("to_stop"))
        .drop("calls", "hop")
    )


def get_timed_hops(journeys: DataFrame) -> DataFrame:
    """Return hops with a positive run time, adding their timestamps and ``run_micros``."""
    departure = col(f"leaving.{DEPARTURE}")
    arrival = col(f"reaching.{ARRIVAL}")
    return (
        hops(journeys)
        .filter(arrival > departure)
        .withColumns(
            {
                "departure_time": departure,
                "arrival_time": arrival,
                "run_micros": micros_between(departure, arrival),
            }
        )
        .drop("leaving", "reaching")
    )


def get_plausible_hops(journeys: DataFrame) -> DataFrame:
    """Return timed hops under one hour, adding ``run_seconds``. Longer hops are clock errors."""
    return (
        get_timed_hops(journeys)
        .filter(col("run_micros") < MAX_RUN_SECONDS * MICROS_PER_SECOND)
        .withColumn("run_seconds", col("run_micros") / MICROS_PER_SECOND)
    )


def _flatten_arrays(arrays: Column) -> Column:
    return flatten(array_compact(arrays))
