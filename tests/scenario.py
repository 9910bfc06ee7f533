"""Three synthetic polls with hand-computed expected results for every table."""

from __future__ import annotations

from pathlib import Path

from tests.builders import (
    Record,
    call,
    line,
    lines_body,
    responses,
    stop,
    stops_body,
    timetable_body,
    write_folder,
)

POLL_MINUTES = (0, 5, 10)
LINE_B_TO_LAC = {
    "line_ref": "B",
    "direction_ref": "1",
    "destination_name": "Lac",
    "destination_short_name": "Lac",
}


def build_line_records(poll_minute: int) -> list[Record]:
    """Build a poll's lines. Line A is renamed, then reverted; hidden line N has a null colour."""
    return [
        line("A", "Parc - Musée" if poll_minute == 5 else "Parc - Gare", poll_minute),
        line("B", "Port - Lac", poll_minute, route_color="0000CC"),
        line("N", "Nuit", poll_minute, route_color=None, line_hidden=True),
    ]


def build_stop_records(poll_minute: int) -> list[Record]:
    """Build a poll's stops. Poll 0 has two duplicate keys; later polls rename one stop and omit two."""
    if poll_minute:
        return [
            stop("GARE", "Gare Centrale", poll_minute),
            stop("PARC", "Parc", poll_minute),
        ]
    return [
        stop("GARE", "Gare"),
        stop("PARC", "Vieux Parc"),
        stop("PARC", "Parc"),
        stop("LAC", "Lac"),
        stop("LAC", "Lac", latitude=None),
        stop("PORT", "Port"),
    ]


def build_call_records(poll_minute: int) -> list[Record]:
    """Build a poll's calls: duplicate, revised and incomplete ones, and some ineligible as facts."""
    unchanged = call("GARE", 10, poll_minute)
    revised = call("PARC", 15, poll_minute)
    incomplete = call("GARE", 18, poll_minute, **LINE_B_TO_LAC, stop_point_name=None)
    if poll_minute:
        return (
            [unchanged, incomplete, revised]
            if poll_minute == 5
            else [unchanged, revised]
        )
    return [
        unchanged,
        unchanged | {"via": "Centre"},
        call("PARC", 14),
        call("LAC", 12, **LINE_B_TO_LAC),
        call("GARE", 20, line_ref="Z", destination_name="Dépôt"),
        call("PORT", 16, **LINE_B_TO_LAC, is_check_out=False),
        incomplete,
    ]


def land(folder: Path, *poll_minutes: int) -> str:
    """Write the raw responses for the given polls to a landing folder."""
    timetables = [
        timetable_body(*[[record] for record in build_call_records(poll)])
        for poll in poll_minutes
    ]
    return write_folder(
        folder,
        timetable_responses=responses(timetables),
        line_responses=responses(
            [lines_body(*build_line_records(poll)) for poll in poll_minutes]
        ),
        stop_responses=responses(
            [stops_body(*build_stop_records(poll)) for poll in poll_minutes]
        ),
    )
