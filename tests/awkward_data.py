"""Generate a small random data folder with many edge cases.

All data is synthetic, including the deliberately corrupted bodies. Values have low cardinality
and timestamps are coarse-grained, so ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    Record,
    call,
    journey_json,
    line,
    lines_body,
    stop,
    stops_body,
    write_folder,
)

# DST starts in the session time zone on the following day: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 29, 23, 30)
POLL_MINUTES = [0, 10, 25, 35, 45, 55, 70.5, 140, 150, 160, 170, 265, 275, 1500]
POLLS = [START + timedelta(minutes=minutes) for minutes in POLL_MINUTES]
STOP_CODES = ["S", "S ", "s", "É", "É", "", "～", "\U0001f68f", *"ABCDEFGHJKLMNP"]
ROUTES = [
    ("A", "0", "1-X"),
    ("A-0", "1", "X"),
    ("A", "1", "Lac"),
    ("a", "0", "Lac"),
    ("B", "0", ""),
    ("B ", "0", "Port"),
    ("C", "1", "Port"),
    ("D", "0", "Île"),
]
PLACES = [
    (0.0, 46.0),
    (179.999, -12.0),
    (-179.999, -12.0),
    (20.0, 89.9995),
    (-160.0, 89.9995),
]
EDGE_CASE_TIMES = ["--:--", "", "2025-02-30T08:00:00+01:00", "0001-01-01T00:00:00"]
CORRUPT_BODIES = [
    None,
    "",
    "<html>502</html>",
    "[]",
    "null",
    "7",
    '{"a":',
    "{} {}",
    "{},{}",
    "{}]",
]
MISSING_PATH_BODIES = [
    "{}",
    '{"Error": {"Status": 503}}',
    '{"ServiceDelivery": null, "LinesDelivery": {}, "StopPointsDelivery": null}',
    '{"ServiceDelivery": {"EstimatedTimetableDelivery": []}, "linesdelivery": {}}',
]


def write_edge_case_folder(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    stops_by_route = {route: rng.sample(STOP_CODES[:15], 5) for route in ROUTES[:-1]}
    stops_by_route[ROUTES[-1]] = STOP_CODES[15:18]
    line_refs = sorted({route[0] for route in ROUTES})

    def generate_journeys(poll: datetime) -> list[list[Record]]:
        active_routes = [route for route in ROUTES if rng.random() < 0.85]
        return [
            _generate_journey(rng, route, stops_by_route[route], poll)
            for route in active_routes * 3
        ]

    calls = [
        record
        for poll in POLLS
        for journey in generate_journeys(poll)
        for record in journey
    ]
    lines = [
        record
        for poll in POLLS[:8]
        for record in _generate_lines(rng, line_refs[:-2], poll)
    ]
    stops = [
        record
        for poll in POLLS[1:12:2]
        for record in _generate_stops(rng, STOP_CODES[2:], poll)
    ]
    for record in rng.sample(stops, 8):
        record["latitude"] = math.nan
    response_polls = [poll for poll in POLLS[6:] for _ in range(2)]
    return write_folder(
        folder,
        raw_calls=_to_bronze_rows(rng, calls),
        raw_lines=_to_bronze_rows(rng, lines),
        raw_stops=_to_bronze_rows(rng, stops),
        timetable_responses=_to_landed_responses(
            rng,
            [
                _generate_timetable_body(rng, generate_journeys(p), p)
                for p in response_polls
            ],
        ),
        line_responses=_to_landed_responses(
            rng,
            [lines_body(*_generate_lines(rng, line_refs, p)) for p in response_polls],
        ),
        stop_responses=_to_landed_responses(
            rng,
            [stops_body(*_generate_stops(rng, STOP_CODES, p)) for p in response_polls],
        ),
    )


def _inject_missing_values(
    rng: random.Random, record: Record, null_rate: float
) -> Record:
    """Set random fields to null, except the poll time, where a null would halt the silver jobs."""
    null_fields = [
        name
        for name in record
        if name != "response_timestamp" and rng.random() < null_rate
    ]
    return record | dict.fromkeys(null_fields)


def _generate_journey(
    rng: random.Random,
    route: tuple[str, str, str],
    stop_codes: list[str],
    poll: datetime,
) -> list[Record]:
    lead_minutes = rng.choice(
        [-20, -15, 0, 2, 5, 10, 10, 20, 20, 25, 30, 30, 45, 60, 720]
    )
    arrival_time = poll.replace(second=0) + timedelta(minutes=lead_minutes)
    calls = []
    for code in stop_codes[rng.randrange(3) :]:
        dwell_time = timedelta(seconds=rng.choice([0, 0, 0, 0, 0, 60, 60, 0.25, -60]))
        record = call(code, 0) | {
            "stop_point_name": rng.choice(
                [f"Gare {code}"] * 12 + [f" GARE  {code}", "Halte"]
            ),
            "line_ref": route[0],
            "direction_ref": route[1],
            "destination_name": route[2],
            "via": "Centre" if rng.random() < 0.004 else None,
            "is_real_time": rng.random() < 0.8,
            "is_check_out": rng.random() < 0.95,
            "expected_arrival_time": arrival_time,
            "expected_departure_time": arrival_time + dwell_time,
            "response_timestamp": poll,
        }
        calls += [_inject_missing_values(rng, record, 0.01)] * rng.choice([1] * 9 + [2])
        arrival_time += timedelta(minutes=rng.choice([0, 2, 2, 2, 2, 2, 3, 5, 60]))
    return calls


def _generate_lines(
    rng: random.Random, line_refs: list[str], poll: datetime
) -> list[Record]:
    sampled_refs = rng.sample(line_refs, len(line_refs) - 1) + rng.sample(
        line_refs, rng.choice([0, 0, 1])
    )
    return [
        _inject_missing_values(
            rng, line(ref, rng.choice(["Nord", "Nord", "Sud"])), 0.04
        )
        | {"route_color": rng.choice(["CC0000", "CC0000", "#CC0000", "None", None])}
        | {"response_timestamp": poll}
        for ref in sampled_refs
    ]


def _generate_stops(
    rng: random.Random, stop_codes: list[str], poll: datetime
) -> list[Record]:
    records = []
    for code in rng.sample(stop_codes, len(stop_codes) - 3) + rng.sample(stop_codes, 4):
        index = STOP_CODES.index(code)
        longitude, latitude = PLACES[index % len(PLACES)] if index != 9 else (3.0, 95.0)
        record = stop(code, rng.choice([f"Gare {code}"] * 6 + [""])) | {
            "longitude": longitude,
            "latitude": latitude - 0.0013 * (index // 6),
            "logical_stop_code": str(index // 2),
            "is_flexhop_stop": index % 7 == 0,
            "response_timestamp": poll,
        }
        records.append(_inject_missing_values(rng, record, 0.03))
    return records


def _generate_timetable_body(
    rng: random.Random, journeys: list[list[Record]], poll: datetime
) -> str:
    entries = [journey_json(calls) for calls in journeys]
    for journey in entries:
        if journey["DirectionRef"] and rng.random() < 0.5:
            journey["DirectionRef"] = int(journey["DirectionRef"])
        first_call = journey["EstimatedCalls"][0]
        first_call.pop(rng.choice(["Via", "Via", "Via", "Via", "Via", "Extension"]))
        if rng.random() < 0.02:
            undeclared_fields = [
                {"via": None},
                {"Location": {"X": 1}},
                {"Extension": {"Load": 3}},
            ]
            first_call |= rng.choice(undeclared_fields)
        if rng.random() < 0.1:
            first_call["ExpectedDepartureTime"] = rng.choice(EDGE_CASE_TIMES)
    entries.insert(2, {"LineRef": "A", "EstimatedCalls": rng.choice([None, []])})
    timestamp = f"{poll.isoformat()}.0000009{rng.choice(['+02:00', '+01:00', '-03:30', 'Z', ''])}"
    frames = [
        {"EstimatedVehicleJourney": chunk}
        for chunk in (entries[:4], None, entries[4:-2])
    ]
    deliveries = [
        {"ResponseTimestamp": timestamp, "EstimatedJourneyVersionFrame": frames},
        {"ResponseTimestamp": timestamp},
        {"EstimatedJourneyVersionFrame": [{"EstimatedVehicleJourney": entries[-2:]}]},
    ]
    document = {"ServiceDelivery": {"EstimatedTimetableDelivery": deliveries}}
    return json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _to_bronze_rows(rng: random.Random, records: list[Record]) -> list[Record]:
    """Assign ids in a simulated arrival order with some late rows, then shuffle the rows."""
    arrival_positions = [
        index + rng.choice([0] * 9 + [len(records) // 5])
        for index in range(len(records))
    ]
    ordered_records = [
        record
        for _, record in sorted(
            zip(arrival_positions, records), key=lambda pair: pair[0]
        )
    ]
    bronze_rows = [
        {"id": index**4 - 5} | record for index, record in enumerate(ordered_records)
    ]
    return rng.sample(bronze_rows, len(bronze_rows))


def _to_landed_responses(rng: random.Random, bodies: list[str]) -> list[Record]:
    """Build response records, adding invalid bodies, refetched bodies and duplicate responses."""
    truncated_body = bodies[0][: len(bodies[0]) // 2]
    all_bodies = [
        *bodies,
        bodies[1],
        truncated_body,
        bodies[2] + "junk",
        *CORRUPT_BODIES,
        *MISSING_PATH_BODIES,
    ]
    responses = [
        {
            "response_id": index**7,
            "received_at": START + timedelta(minutes=9 * index),
            "body": body,
        }
        for index, body in enumerate(rng.sample(all_bodies, len(all_bodies)))
    ]
    return responses + rng.choices(responses, k=8)
