"""Tests for the ten load jobs, run incrementally for each poll."""

from __future__ import annotations

import pytest

from headsign.model.feeds import LINES, TIMETABLE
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
    SILVER_LINES,
)
from headsign.operators.constraints import ConstraintViolationError
from headsign.plans import backfill, bronze, silver
from headsign.plans.cycle import JOBS, run_cycle
from headsign.sources.landing import LandingZone
from headsign.sources.warehouse import Warehouse
from tests import scenario
from tests.builders import at, call, make_df, line, responses, stop
from tests.compare import collect_sorted_rows

ETOILE_JOURNEY_ID = "e3add5de3239ea6eda731f9123e19980"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Run one cycle per poll and return the warehouse and its table sizes after each cycle."""
    warehouse, sizes = Warehouse.scratch(spark), []
    for poll in scenario.POLL_MINUTES:
        landing = LandingZone(
            spark, scenario.land(tmp_path_factory.mktemp("poll"), poll)
        )
        assert not any(result.violations for result in run_cycle(warehouse, landing))
        sizes.append(dict(collect_sorted_rows(warehouse.table_sizes())))
    return warehouse, sizes


def test_table_sizes_after_each_poll(loaded):
    _, sizes = loaded
    assert {name: [row_counts[name] for row_counts in sizes] for name in sizes[0]} == {
        "bronze_calls": [6, 8, 8],
        "bronze_lines": [3, 5, 6],
        "bronze_stops": [6, 8, 10],
        "silver_calls": [4, 5, 5],
        "silver_lines": [3, 3, 3],
        "silver_stops": [3, 3, 3],
        "dim_lines": [3, 3, 3],
        "dim_stops": [3, 3, 3],
        "dim_directions": [3, 3, 3],
        "facts": [2, 3, 3],
    }


def test_dim_lines_ignores_revert_to_previous_name(loaded):
    assert collect_sorted_rows(
        loaded[0][DIM_LINES].read(), "line_ref", "line_name", "route_color", POLL
    ) == [
        ("A", "Parc - Musée", "#CC0000", at(5)),
        ("B", "Port - Lac", "#0000CC", at(0)),
        ("N", "Nuit", "#None", at(10)),
    ]


def test_dim_stops_upserts_latest_record_without_deletes(loaded):
    assert collect_sorted_rows(
        loaded[0][DIM_STOPS].read(), "stop_code", "stop_name", POLL
    ) == [
        ("GARE", "Gare Centrale", at(10)),
        ("PARC", "Parc", at(10)),
        ("PORT", "Port", at(0)),
    ]


def test_revised_prediction_creates_new_fact(loaded):
    assert collect_sorted_rows(loaded[0][FACTS].read()) == [
        ("1", "GARE", "A", ETOILE_JOURNEY_ID, at(10), at(9.5)),
        ("2", "PARC", "A", ETOILE_JOURNEY_ID, at(14), at(13.5)),
        ("5", "PARC", "A", ETOILE_JOURNEY_ID, at(15), at(14.5)),
    ]


def test_silver_and_gold_jobs_are_idempotent(spark, loaded):
    warehouse, _ = loaded
    specs = (SILVER_CALLS, DIM_LINES, DIM_STOPS, DIM_DIRECTIONS, FACTS)
    before = [collect_sorted_rows(warehouse[spec].read()) for spec in specs]
    downstream_jobs = [job for job in JOBS if not job.startswith("bronze")]
    run_cycle(warehouse, LandingZone(spark, "not read"), downstream_jobs)
    assert [collect_sorted_rows(warehouse[spec].read()) for spec in specs] == before


def test_backfills_match_incremental_loads(spark, loaded, warehouse, tmp_path):
    landing = LandingZone(spark, scenario.land(tmp_path, *scenario.POLL_MINUTES))
    bronze_jobs = [job for job in JOBS if job.startswith("bronze")]
    run_cycle(warehouse, landing, bronze_jobs, newest_poll_only=False)
    for _ in range(2):
        backfill.backfill_star(warehouse)
        for spec in (SILVER_CALLS, DIM_LINES, DIM_STOPS, DIM_DIRECTIONS, FACTS):
            assert collect_sorted_rows(warehouse[spec].read()) == collect_sorted_rows(
                loaded[0][spec].read()
            )

    lines = [
        record
        for poll in scenario.POLL_MINUTES
        for record in scenario.build_line_records(poll)
    ]
    backfill.replay_line_loads(warehouse, make_df(spark, BRONZE_LINES, lines))
    assert collect_sorted_rows(warehouse[DIM_LINES].read()) == collect_sorted_rows(
        loaded[0][DIM_LINES].read()
    )


def test_promotes_only_latest_poll_unless_blocked_by_null_poll_time(
    spark, warehouse, caplog
):
    calls = [
        call("SKIPPED", 10),
        call("NEWEST", 12, poll=5),
        call("UNTIMED", 14, poll=None),
    ]
    warehouse[BRONZE_CALLS].append(make_df(spark, BRONZE_CALLS, calls))
    assert silver.promote_calls(warehouse).changed == 0
    assert "count as the newest batch" in caplog.text
    promoted = silver.promote_calls(warehouse, null_is_newest=False)
    assert collect_sorted_rows(promoted.rows, "id", "stop_code") == [(1, "NEWEST")]


def test_rejects_poll_with_conflicting_line_versions(spark, warehouse):
    lines = [line("A", "Parc"), line("A", "Port"), line("B", "Lac"), line("B", "Lac")]
    lines_df = make_df(spark, BRONZE_LINES, lines)
    warehouse[BRONZE_LINES].append(lines_df)
    with pytest.raises(ConstraintViolationError, match=r"repeated key line_ref \(1\)"):
        silver.promote_lines(warehouse)
    assert warehouse[SILVER_LINES].read().isEmpty()

    assert collect_sorted_rows(backfill.replay_line_loads(warehouse, lines_df)) == [
        (at(0), 3, 1, False, 0)
    ]
    conflicts_df = warehouse[backfill.get_conflicts_spec(DIM_LINES)].read()
    assert collect_sorted_rows(conflicts_df, "line_name") == [("Parc",), ("Port",)]


def test_direction_load_rejection_cascades_to_facts(spark, warehouse):
    warehouse[DIM_LINES].upsert(make_df(spark, DIM_LINES, [line("A", "Parc")]))
    warehouse[DIM_STOPS].upsert(make_df(spark, DIM_STOPS, [stop("GARE", "Gare")]))
    calls = [call("GARE", 10), call("PARC", 14, via="Centre")]
    warehouse[SILVER_CALLS].append(make_df(spark, SILVER_CALLS, calls))
    jobs = ["gold_fact", "gold_dim_directions"]
    results = run_cycle(warehouse, LandingZone(spark, "not read"), jobs)
    assert [(result.job, result.violations) for result in results] == [
        ("gold_dim_directions", {"repeated key id": 1}),
        ("gold_fact", {"unknown direction": 1}),
    ]
    assert warehouse[FACTS].read().isEmpty()


@pytest.mark.parametrize("feed", [TIMETABLE, LINES], ids=lambda feed: feed.name)
def test_invalid_responses_are_quarantined_once_and_not_loaded(spark, warehouse, feed):
    # Both response bodies are synthetic.
    responses_df = make_df(
        spark, RESPONSES, responses(["<html>502</html>", '{"Error": "quota"}'])
    )
    for _ in range(2):
        assert bronze.load_feed(warehouse, feed, responses_df).changed == 0
    assert warehouse[feed.bronze].exists()
    assert warehouse[feed.bronze].load_count() == 0
    assert collect_sorted_rows(
        warehouse[feed.quarantine].read(), "body", "problem"
    ) == [
        ("<html>502</html>", "malformed"),
        ('{"Error": "quota"}', "missing_path"),
    ]


def test_rejects_unknown_job(spark, warehouse):
    with pytest.raises(ValueError, match="platinum"):
        run_cycle(warehouse, LandingZone(spark, "not read"), ["platinum"])
