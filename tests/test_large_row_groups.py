"""Tasks that scan large row groups stream calls to the shuffle without buffering them."""

from __future__ import annotations

from itertools import takewhile

import pytest
from pyspark.sql import DataFrameWriter

from headsign import session
from headsign.catalog import all_queries
from headsign.model.tables import BRONZE_CALLS
from headsign.plain_sql import get_query_sql
from headsign.plans import backfill, gold
from headsign.sources.folder import DataFolder
from tests.builders import call, with_ids, write_parquet
from tests.compare import (
    assert_same_table,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def plans(monkeypatch):
    """Treat every row group as large and capture the executed plan of each Parquet write."""
    monkeypatch.setattr(session, "MAX_GROUP_ROWS", 1, raising=False)
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        captured_plans.append(get_executed_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return captured_plans


def assert_no_sort_or_aggregate_before_shuffle(plans):
    """Assert that no sort or aggregate runs between a call history scan and its shuffle."""
    steps_above_scans = [
        plan.splitlines()[:index]
        for plan in plans
        for index, step in enumerate(plan.splitlines())
        if "FileScan" in step and "stop_point_name" in step and "load#" not in step
    ]
    assert steps_above_scans
    for steps in steps_above_scans:
        scan_stage_steps = takewhile(
            lambda step: "Exchange" not in step, reversed(steps)
        )
        assert not [
            step for step in scan_stage_steps if "Sort" in step or "Aggregate" in step
        ]


def assert_query_has_no_sort_or_aggregate_before_shuffle(
    spark, folder, plans, query_name
):
    query = all_queries()[query_name]
    result_df = query(spark, folder)
    assert_same_table(result_df, run_sql(folder, get_query_sql(query)))
    assert_no_sort_or_aggregate_before_shuffle([*plans, get_executed_plan(result_df)])


def test_exact_duplicates_are_dropped_after_shuffle(spark, folders, plans):
    assert_query_has_no_sort_or_aggregate_before_shuffle(
        spark, folders["awkward"], plans, "distinct_rows"
    )


@pytest.mark.parametrize(("rows", "large"), [(0, False), (3, False), (4, True)])
def test_large_row_groups_are_detected_by_row_count(
    spark, tmp_path, monkeypatch, rows, large
):
    monkeypatch.setattr(session, "MAX_GROUP_ROWS", 3)
    folder = tmp_path / "100% of the history"
    write_parquet(
        folder / "raw_calls.parquet", BRONZE_CALLS, with_ids([call("GARE", 10)] * rows)
    )
    assert session.has_large_row_groups(DataFolder(spark, str(folder)).calls) == large


@pytest.mark.parametrize("name", ["assign_ids", "backfill_dim_directions", "join_star"])
def test_first_occurrences_are_selected_after_shuffle(spark, folders, plans, name):
    assert_query_has_no_sort_or_aggregate_before_shuffle(
        spark, folders["awkward"], plans, name
    )


def test_foreign_key_check_does_not_buffer_row_groups(spark, folders, plans):
    assert_query_has_no_sort_or_aggregate_before_shuffle(
        spark, folders["awkward"], plans, "check_foreign_keys"
    )


def test_direction_load_replay_does_not_buffer_row_groups(spark, folders, plans):
    assert_query_has_no_sort_or_aggregate_before_shuffle(
        spark, folders["awkward"], plans, "checked_direction_loads"
    )


def test_direction_loads_also_repartition_small_row_groups_by_route(
    spark, folders, plans, monkeypatch
):
    monkeypatch.setattr(session, "MAX_GROUP_ROWS", 2**20)
    all_queries()["checked_direction_loads"](spark, folders["awkward"])
    assert "Exchange hashpartitioning(_alike" in plans[0]


def test_realtime_coverage_does_not_buffer_row_groups(spark, folders, plans):
    assert_query_has_no_sort_or_aggregate_before_shuffle(
        spark, folders["awkward"], plans, "realtime_coverage"
    )


def test_fact_load_does_not_sort_row_groups(spark, folders, plans, monkeypatch):
    def load_latest_facts():
        warehouse = DataFolder(spark, folders["awkward"]).scratch_warehouse()
        backfill.backfill_silver_and_dimensions(warehouse)
        return collect_sorted_rows(gold.publish_facts(warehouse).rows)

    facts = load_latest_facts()
    assert_no_sort_or_aggregate_before_shuffle(plans)
    monkeypatch.undo()
    assert facts and facts == load_latest_facts()
