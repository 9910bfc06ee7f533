"""Dimension lookups avoid shuffling calls and facts, even for a large transit network."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from headsign import session
from headsign.model.tables import BRONZE_CALLS, DIM_LINES, DIM_STOPS
from headsign.operators import constraints
from headsign.plain_sql import get_query_sql
from headsign.plans import backfill, gold
from headsign.quality.queries import check_foreign_keys
from headsign.sources.warehouse import Warehouse
from tests.builders import call, make_df, line, stop
from tests.compare import (
    assert_same_table,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def large_network(spark):
    """Return a session in which every dimension exceeds the auto-broadcast threshold."""
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    return low_threshold_session


def test_append_missing_facts_uses_broadcast_joins_on_dimension_keys(
    large_network, monkeypatch
):
    spark = large_network
    warehouse = Warehouse.scratch(large_network)
    warehouse[DIM_STOPS].upsert(make_df(spark, DIM_STOPS, [stop("GARE", "Gare")]))
    warehouse[DIM_LINES].upsert(make_df(spark, DIM_LINES, [line("A", "Parc")]))
    calls = [call("PARC", 10), call("GARE", 11), call("LAC", 12), call("PARC", 13)]
    backfill.backfill_silver_calls(warehouse, make_df(spark, BRONZE_CALLS, calls))
    gold.append_missing_facts(warehouse)
    warehouse[DIM_STOPS].upsert(make_df(spark, DIM_STOPS, [stop("PARC", "Parc")]))
    plan_steps = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        plan_steps.extend(get_executed_plan(writer._df).splitlines())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert collect_sorted_rows(gold.append_missing_facts(warehouse).rows, "id") == [
        ("1",),
        ("4",),
    ]
    joins = [
        step
        for step in plan_steps
        if "Join [stop_code" in step or "Join [line_ref" in step
    ]
    assert joins and all("BroadcastHashJoin" in step for step in joins)


@pytest.mark.parametrize("fits", [True, False])
def test_foreign_key_check_shuffles_only_if_parent_keys_exceed_broadcast_limit(
    large_network, monkeypatch, fits
):
    if not fits:
        monkeypatch.setattr(session, "MAX_KEY_SET_BYTES", 0)
    plans = []
    original_unmatched = constraints.unmatched

    def spy_unmatched(df, parents):
        plans.append(get_executed_plan(original_unmatched(df, parents)))
        return original_unmatched(df, parents)

    monkeypatch.setattr(constraints, "unmatched", spy_unmatched)
    stop_codes = ["GARE", "GARE", "LAC", "LAC", "PORT", None]
    calls_df = make_df(
        large_network, BRONZE_CALLS, [call(code, 10) for code in stop_codes]
    )
    stops_df = make_df(large_network, DIM_STOPS, [stop("GARE", "Gare")]).select(
        "stop_code"
    )
    foreign_keys = [constraints.ForeignKey("stop", "stop_code", stops_df)]
    assert constraints.violations(calls_df, parents=foreign_keys) == {"unknown stop": 2}
    assert ("Exchange hashpartitioning" in plans[0]) != fits


def test_keys_are_not_broadcast_when_broadcasting_is_disabled(large_network):
    large_network.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not session.can_broadcast_keys(
        large_network.sql("SELECT 'GARE' AS stop_code")
    )


def test_orphan_calls_are_found_without_hash_partitioning(large_network, folders):
    orphans_df = check_foreign_keys(large_network, folders["awkward"])
    assert_same_table(
        orphans_df, run_sql(folders["awkward"], get_query_sql(check_foreign_keys))
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(orphans_df)
