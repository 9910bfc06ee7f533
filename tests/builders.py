"""Build small test tables and feed responses. All stops, lines and times are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from headsign.model.feeds import FEEDS
from headsign.model.tables import RESPONSES, TableSpec
from headsign.sources.folder import HISTORY_TABLES

Record = dict[str, Any]
FOLDER_TABLES = {**HISTORY_TABLES, **{feed.landing_name: RESPONSES for feed in FEEDS}}
BASE_TIME = datetime(2024, 6, 1, 8)


def at(minutes: float | None) -> datetime | None:
    """Return ``BASE_TIME`` offset by ``minutes``, or None if the offset is None."""
    return None if minutes is None else BASE_TIME + timedelta(minutes=minutes)


def call(
    stop: str | None, departure_minutes: float, poll: float | None = 0, **overrides: Any
) -> Record:
    """Build a clean call record for line A that arrives 30 seconds before it departs."""
    return {
        "stop_code": stop,
        "stop_point_name": stop,
        "destination_name": "Étoile",
        "destination_short_name": "Étoile",
        "via": None,
        "expected_departure_time": at(departure_minutes),
        "expected_arrival_time": at(departure_minutes - 0.5),
        "is_real_time": True,
        "is_check_out": True,
        "line_ref": "A",
        "direction_ref": "0",
        "response_timestamp": at(poll),
    } | overrides


def line(
    ref: str | None, name: str | None, poll: float | None = 0, **overrides: Any
) -> Record:
    return {
        "line_ref": ref,
        "line_name": name,
        "route_type": "tram",
        "route_color": "CC0000",
        "route_text_color": "FFFFFF",
        "line_hidden": False,
        "response_timestamp": at(poll),
    } | overrides


def stop(
    code: str | None, name: str | None, poll: float | None = 0, **overrides: Any
) -> Record:
    return {
        "stop_point_ref": f"SP_{code}",
        "stop_name": name,
        "longitude": 2.5,
        "latitude": 46.5,
        "stop_code": code,
        "logical_stop_code": "1",
        "is_flexhop_stop": False,
        "response_timestamp": at(poll),
    } | overrides


def with_ids(records: Iterable[Record]) -> list[Record]:
    """Assign increasing, non-consecutive ids to records in arrival order."""
    return [
        {"id": 10 * index} | record for index, record in enumerate(records, start=1)
    ]


def make_df(
    spark: SparkSession, spec: TableSpec, records: Iterable[Record]
) -> DataFrame:
    rows = [[record[name] for name in spec.columns] for record in with_ids(records)]
    return spark.createDataFrame(rows, spec.schema)


def responses(bodies: Iterable[str | None], first_id: int = 1) -> list[Record]:
    return [
        {"response_id": response_id, "received_at": at(response_id), "body": body}
        for response_id, body in enumerate(bodies, start=first_id)
    ]


def format_feed_time(timestamp: datetime | str | None) -> str | None:
    return (
        f"{timestamp.isoformat()}+02:00"
        if isinstance(timestamp, datetime)
        else timestamp
    )


def journey_json(calls: Sequence[Record]) -> Record:
    """Build a journey JSON object using the first call's line and direction."""
    return {
        "LineRef": calls[0]["line_ref"],
        "DirectionRef": calls[0]["direction_ref"],
        "EstimatedCalls": [
            {
                "StopPointRef": record["stop_code"],
                "StopPointName": record["stop_point_name"],
                "DestinationName": record["destination_name"],
                "DestinationShortName": record["destination_short_name"],
                "Via": record["via"],
                "ExpectedDepartureTime": format_feed_time(
                    record["expected_departure_time"]
                ),
                "ExpectedArrivalTime": format_feed_time(
                    record["expected_arrival_time"]
                ),
                "Extension": {
                    "IsRealTime": record["is_real_time"],
                    "IsCheckOut": record["is_check_out"],
                },
            }
            for record in calls
        ],
    }


def timetable_body(*journeys: Sequence[Record]) -> str:
    """Build a timetable response body with one delivery, using the first call's poll time."""
    delivery = {
        "ResponseTimestamp": format_feed_time(journeys[0][0]["response_timestamp"]),
        "EstimatedJourneyVersionFrame": [
            {"EstimatedVehicleJourney": [journey_json(calls) for calls in journeys]}
        ],
    }
    return json.dumps({"ServiceDelivery": {"EstimatedTimetableDelivery": [delivery]}})


def lines_body(*lines: Record) -> str:
    entries = [
        {
            "LineRef": record["line_ref"],
            "LineName": record["line_name"],
            "Extension": {
                "RouteType": record["route_type"],
                "RouteColor": record["route_color"],
                "RouteTextColor": record["route_text_color"],
                "LineHidden": record["line_hidden"],
            },
        }
        for record in lines
    ]
    timestamp = format_feed_time(lines[0]["response_timestamp"])
    return json.dumps(
        {"LinesDelivery": {"ResponseTimestamp": timestamp, "AnnotatedLineRef": entries}}
    )


def stops_body(*stops: Record) -> str:
    entries = [
        {
            "StopPointRef": record["stop_point_ref"],
            "StopName": record["stop_name"],
            "Location": {
                "Longitude": record["longitude"],
                "Latitude": record["latitude"],
            },
            "Extension": {
                "StopCode": record["stop_code"],
                "LogicalStopCode": record["logical_stop_code"],
                "IsFlexhopStop": record["is_flexhop_stop"],
            },
        }
        for record in stops
    ]
    timestamp = format_feed_time(stops[0]["response_timestamp"])
    delivery = {"ResponseTimestamp": timestamp, "AnnotatedStopPointRef": entries}
    return json.dumps({"StopPointsDelivery": delivery})


def write_parquet(path: Path, spec: TableSpec, records: Sequence[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(spec.schema)), path
    )


def write_folder(folder: Path, **tables: Sequence[Record]) -> str:
    """Write a data folder. Omitted tables are written empty."""
    for name, spec in FOLDER_TABLES.items():
        write_parquet(folder / f"{name}.parquet", spec, tables.get(name, []))
    return str(folder)
