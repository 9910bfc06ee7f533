"""Check that jobs can safely run in any order against the same warehouse."""

from __future__ import annotations

from pathlib import Path

import pytest

from headsign.analytics import queries as reports
from headsign.cli import main
from headsign.history.queries import line_change_log
from headsign.model.feeds import FEEDS
from headsign.model.tables import (
    BRONZE_CALLS,
    BRONZE_LINES,
    DIM_DIRECTIONS,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    POLL,
    RESPONSES,
    SILVER_CALLS,
    archive_of,
)
from headsign.operators.constraints import ConstraintViolationError
from headsign.sources.warehouse import Warehouse
from tests.builders import (
    at,
    call,
    make_df,
    line,
    lines_body,
    responses,
    stop,
    stops_body,
    timetable_body,
    write_parquet,
)
from tests.compare import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


class CliWorkspace:
    """A directory containing a warehouse and landing zone for running CLI commands."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.warehouse = Warehouse.under(spark, str(folder))
        self.landed = 0

    def land(self, calls, stops, line_name="Parc"):
        self.landed += 1
        lines = lines_body(line("A", line_name, calls[0][POLL].minute))
        for feed, body in zip(
            FEEDS, (timetable_body(calls), lines, stops_body(*stops))
        ):
            path = (
                self.folder / f"{feed.landing_name}.parquet" / f"{self.landed}.parquet"
            )
            write_parquet(path, RESPONSES, responses([body], first_id=self.landed))

    def run(self, command, *options):
        landing_args = (
            []
            if command in ("backfill", "compact")
            else ["--landing", str(self.folder)]
        )
        assert (
            main([command, "--warehouse", str(self.folder), *landing_args, *options])
            == 0
        )

    def rows(self, spec, *columns):
        return collect_sorted_rows(self.warehouse[spec].read(), *columns)


@pytest.fixture
def site(spark, tmp_path):
    return CliWorkspace(spark, tmp_path)


def test_each_poll_is_ingested_exactly_once(site):
    for poll in (0, 10, 20):
        calls = [call("GARE", poll + 5, poll), call(None, 50, poll)]
        site.land(calls, [stop("GARE", "Gare", poll)])
    for command in ("cycle", "repair"):
        site.run(command)
        assert site.rows(BRONZE_CALLS, POLL) == [
            (at(poll),) for poll in (0, 0, 10, 10, 20, 20)
        ]
    assert site.rows(SILVER_CALLS, "id", POLL) == [(1, at(20)), (2, at(0)), (3, at(10))]
    assert site.rows(FACTS, "id") == [("1",), ("2",), ("3",)]


def test_ids_foreign_keys_and_directions_stay_valid_across_jobs(site):
    seen_facts, previous_direction_polls = set(), {}

    def run_and_validate(*command):
        site.run(*command)
        facts = site.rows(FACTS)
        direction_polls = dict(site.rows(DIM_DIRECTIONS, "id", POLL))
        assert seen_facts <= set(facts) and len({fact[0] for fact in facts}) == len(
            facts
        )
        assert all(
            direction_polls[key] >= poll_time
            for key, poll_time in previous_direction_polls.items()
        )
        assert {fact[1:2] for fact in facts} <= set(site.rows(DIM_STOPS, "stop_code"))
        assert {fact[2:3] for fact in facts} <= set(site.rows(DIM_LINES, "line_ref"))
        assert {fact[3] for fact in facts} <= set(direction_polls)
        seen_facts.update(facts)
        previous_direction_polls.update(direction_polls)

    known_stops = [stop("GARE", "Gare", 20), stop("PARC", "Parc", 20)]
    site.land([call(code, 25, 20) for code in ("GARE", "PARC", "NEW")], known_stops)
    run_and_validate("cycle")
    # Late-arriving data: a timetable poll, and a page that invalidates a stop referenced by a fact.
    site.land([call("GARE", 5, 0, via="Centre")], [stop("PARC", None, 20)])
    run_and_validate("stream", "--progress", str(site.folder / "progress"))
    site.land([call("GARE", 15, 10)], [stop("NEW", "Neuf", 30)])
    for command in (["repair"], ["backfill"], ["backfill", "--daily"]):
        run_and_validate(*command)
    assert [(*fact[:2], fact[4]) for fact in sorted(seen_facts)] == [
        ("1", "GARE", at(25)),
        ("2", "PARC", at(25)),
        ("3", "NEW", at(25)),
        ("4", "GARE", at(5)),
        ("5", "GARE", at(15)),
    ]


def test_expired_rows_are_archived_and_not_reloaded(site):
    codes = ("GARE", "GONE", "USED")
    calls = [call("GARE", 5), call("GONE", 6), call("USED", MINUTES_PER_DAY + 7)]
    site.land(calls, [stop(code, code) for code in codes])
    site.land(
        [call("GARE", MINUTES_PER_DAY + 8, MINUTES_PER_DAY)],
        [stop("GARE", "Gare", MINUTES_PER_DAY)],
    )
    site.run("repair")
    stops_table = site.warehouse[DIM_STOPS]
    with pytest.raises(ConstraintViolationError, match=r"key used by facts \(1\)"):
        stops_table.replace(stops_table.read().filter("stop_code != 'GONE'"))

    expire_args = ["expire", "--keep-from", str(at(MINUTES_PER_DAY).date())]
    site.run(*expire_args)
    files = sorted(site.folder.rglob("*"))
    site.run(*expire_args)
    assert sorted(site.folder.rglob("*")) == files
    site.run("repair")
    assert site.rows(FACTS, "id", "stop_code") == [("3", "USED"), ("4", "GARE")]
    assert site.rows(archive_of(FACTS), "id", "stop_code") == [
        ("1", "GARE"),
        ("2", "GONE"),
    ]
    assert site.rows(DIM_STOPS, "stop_code") == [("GARE",), ("USED",)]
    assert site.rows(archive_of(DIM_STOPS), "stop_code") == [("GONE",)]


def test_warehouse_departure_board_includes_call_repeated_across_polls(
    spark, site, tmp_path
):
    site.land([call("GARE", 15, 0)], [stop("GARE", "Gare")])
    site.land([call("GARE", 15, 10), call("GARE", 40, 10)], [stop("GARE", "Gare", 10)])
    site.run("cycle", "--job", "bronze_timetable", "--job", "bronze_stops")
    assert collect_sorted_rows(
        reports.departure_board(spark, str(tmp_path)), "minutes_away"
    ) == [(5,), (30,)]

    Warehouse.under(spark, str(tmp_path / "bare")).create_tables()
    with pytest.raises(ValueError, match="every poll's records"):
        reports.departure_board(spark, str(tmp_path / "bare"))


def test_warehouse_line_change_log_includes_reverts(spark, site, tmp_path):
    site.warehouse[BRONZE_LINES].append(
        make_df(spark, BRONZE_LINES, [line("A", "Pont", -10)])
    )
    for poll, name in [(0, "Parc"), (10, "Port"), (20, "Parc")]:
        site.land([call("GARE", 30, poll)], [stop("GARE", "Gare", poll)], name)
    site.run("cycle", "--job", "bronze_lines")
    changes = collect_sorted_rows(
        line_change_log(spark, str(tmp_path)), "changed_at", "new_value"
    )
    assert changes == [(at(0), "Parc"), (at(10), "Port"), (at(20), "Parc")]
