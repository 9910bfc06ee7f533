"""Test resuming interrupted loads and recovering records that the regular jobs skip."""

from __future__ import annotations

from itertools import islice

import pytest
from pyspark.sql.functions import col

from headsign.model.tables import (
    BRONZE_CALLS,
    DIM_STOPS,
    FACTS,
    POLL_DATE,
    SILVER_CALLS,
)
from headsign.plans import backfill, daily, gold, repair, silver
from headsign.sources.folder import DataFolder
from tests.builders import (
    at,
    call,
    line,
    lines_body,
    responses,
    stop,
    stops_body,
    with_ids,
    write_folder,
)
from tests.compare import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def open_history(spark, folder, calls, **landing_tables):
    """Create a data folder and a warehouse seeded with line A and stop GARE."""
    seed_tables = {
        "raw_lines": with_ids([line("A", "Parc")]),
        "raw_stops": with_ids([stop("GARE", "Gare")]),
    }
    data = DataFolder(
        spark,
        write_folder(
            folder, raw_calls=with_ids(calls), **seed_tables, **landing_tables
        ),
    )
    warehouse = data.scratch_warehouse()
    backfill.backfill_stops_and_lines(warehouse)
    return data, warehouse


@pytest.mark.parametrize(
    ("writes_before_failure", "days_per_pass"), [(1, 7), (4, 1), (5, 2)]
)
def test_daily_load_resumes_after_any_write(
    spark, tmp_path, writes_before_failure, days_per_pass
):
    calls = [
        call("GARE", MINUTES_PER_DAY + 5),
        call("ELSEWHERE", 9),
        call("GARE", MINUTES_PER_DAY + 5, poll=MINUTES_PER_DAY),
        call("GARE", 2 * MINUTES_PER_DAY + 7, poll=2 * MINUTES_PER_DAY),
        call("GARE", 8),
    ]
    _, warehouse = open_history(spark, tmp_path, calls)
    writes = list(
        islice(daily.write_days(warehouse, days_per_pass), writes_before_failure)
    )
    writes += daily.load_history(warehouse, days_per_pass)

    days = [at(day * MINUTES_PER_DAY).date() for day in range(3)]
    expected_writes = [
        (day, table) for day in days for table in ("silver_calls", "facts")
    ]
    assert [write[:2] for write in writes] == expected_writes
    assert collect_sorted_rows(daily.compute_daily_totals(warehouse)) == [
        (days[0], 3, 1, 3, 2),
        (days[2], 1, 4, 4, 1),
    ]
    assert daily.load_history(warehouse) == []


def test_late_calls_are_loaded_into_silver_and_facts_exactly_once(spark, tmp_path):
    calls = [
        call("GARE", 30, poll=10),
        call("GARE", 30, poll=0),
        call("GARE", 20, poll=5, destination_name="Lac"),
        call("GARE", 20, poll=0, destination_name="Lac"),
        call("GARE", 25, poll=0, is_check_out=False),
    ]
    data, warehouse = open_history(spark, tmp_path, calls)
    for job in (silver.promote_calls, gold.publish_directions, gold.publish_facts):
        job(warehouse)

    assert collect_sorted_rows(
        repair.promote_late_calls(warehouse), "id", "behind_seconds"
    ) == [(40, 600.0)]
    assert repair.promote_late_calls(warehouse).isEmpty()
    silver_rows = collect_sorted_rows(
        warehouse[SILVER_CALLS].read(), "id", "destination_name"
    )
    assert silver_rows == [(1, "Étoile"), (2, "Lac")]
    recovered_df = repair.recover_orphan_calls(warehouse, data.landing)
    assert collect_sorted_rows(recovered_df, "call_id", "was_missing") == [(2, None)]


def test_orphan_calls_are_recovered_from_late_arriving_dimensions(spark, tmp_path):
    calls = [
        call(code, 10, line_ref=ref)
        for ref in "AZ"
        for code in ("GARE", "NEW", "VAGUE")
    ]
    stops = [stop("GARE", "Renamed", 9), stop("NEW", "Neuf", 9), stop("VAGUE", None, 9)]
    data, warehouse = open_history(
        spark,
        tmp_path,
        calls,
        line_responses=responses(
            [lines_body(line("Z", "Navette", 9, route_color=None))]
        ),
        stop_responses=responses([stops_body(*stops)]),
    )
    facts_before = collect_sorted_rows(backfill.backfill_star(warehouse).rows)

    recovered_df = repair.recover_orphan_calls(warehouse, data.landing)
    assert collect_sorted_rows(recovered_df, "call_id", "was_missing") == [
        (2, "stop"),
        (4, "line"),
        (5, "both"),
    ]
    assert collect_sorted_rows(warehouse[DIM_STOPS].read(), "stop_name") == [
        ("Gare",),
        ("Neuf",),
    ]
    assert repair.recover_orphan_calls(warehouse, data.landing).isEmpty()
    facts_after = collect_sorted_rows(warehouse[FACTS].read())
    assert (len(facts_after), facts_after[:1]) == (4, facts_before)


def test_compaction_deduplicates_incomplete_calls_without_modifying_bronze(
    spark, tmp_path
):
    calls = [call(None, 10, poll) for poll in (None, 5, 0)] + [
        call("GARE", MINUTES_PER_DAY + 9, MINUTES_PER_DAY)
    ]
    _, warehouse = open_history(spark, tmp_path, calls)
    repair.compact_bronze_calls(warehouse)
    first_day_df = warehouse[repair.COMPACTED_CALLS].read(
        col(POLL_DATE) == at(0).date()
    )
    assert collect_sorted_rows(first_day_df, "id", "times_seen", "last_seen") == [
        (30, 3, at(5))
    ]
    assert warehouse[BRONZE_CALLS].read().count() == 4
