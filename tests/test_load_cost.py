"""Large loads minimize shuffles without changing the rows they write."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, xxhash64

from headsign.model import rules
from headsign.model.tables import (
    BRONZE_CALLS,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    POLL,
    SILVER_CALLS,
)
from headsign.operators import constraints
from headsign.operators.constraints import (
    repeated_keys,
    find_duplicate_candidates,
    violations,
)
from headsign.plans import backfill, gold
from headsign.sources import tables
from headsign.sources.warehouse import Warehouse
from tests.builders import at, call, make_df, line, stop
from tests.compare import get_executed_plan, collect_sorted_rows


def test_deduplication_against_existing_calls_uses_one_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    bronze = warehouse[BRONZE_CALLS]
    bronze.append(make_df(spark, BRONZE_CALLS, [call("GARE", 10, 20), call(None, 12)]))
    calls = [
        call("GARE", 10),
        call("PARC", 14, 9),
        call("PARC", 14),
        *[call(None, 12)] * 2,
    ]
    new_rows_df = bronze.unseen(make_df(spark, BRONZE_CALLS, calls), rules.POLL_ORDER)
    assert collect_sorted_rows(new_rows_df, "id") == [(30,), (40,), (50,)]
    assert get_executed_plan(new_rows_df).count("Exchange hashpartitioning") == 1


def test_batch_over_broadcast_key_limit_still_prunes_existing_calls(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 2)
    bronze = warehouse[BRONZE_CALLS]
    existing_calls = [
        call("GARE", 10),
        call("LAC", 200),
        call("PORT", 10, line_ref="B"),
    ]
    bronze.append(make_df(spark, BRONZE_CALLS, existing_calls))
    batch_df = make_df(
        spark, BRONZE_CALLS, [call("GARE", minute) for minute in (10, 20, 30)]
    )
    assert collect_sorted_rows(
        bronze._possible_matches(bronze._newest().parts, batch_df), "id"
    ) == [(10,)]
    assert collect_sorted_rows(bronze.unseen(batch_df), "id") == [(20,), (30,)]


def test_numbered_calls_and_facts_are_written_without_repartitioning(
    spark, warehouse, monkeypatch
):
    warehouse[DIM_STOPS].upsert(make_df(spark, DIM_STOPS, [stop("GARE", "Gare")]))
    warehouse[DIM_LINES].upsert(make_df(spark, DIM_LINES, [line("A", "Parc")]))
    monkeypatch.setattr(
        type(spark.range(0)), "hint", lambda _, name, *args: pytest.fail(name)
    )
    for minute in (10, 20):
        calls_df = make_df(
            spark, BRONZE_CALLS, [call("PARC", minute), call("GARE", minute + 1)]
        )
        backfill.backfill_silver_calls(warehouse, calls_df)
        append_result = gold.append_missing_facts(warehouse)
        warehouse[DIM_STOPS].upsert(make_df(spark, DIM_STOPS, [stop("PARC", "Parc")]))
    assert collect_sorted_rows(append_result.rows, "id") == [("1",), ("3",), ("4",)]


def test_facts_are_shuffled_only_if_ids_are_duplicated(spark, warehouse):
    table = warehouse[replace(FACTS, foreign_keys=())]
    facts_df = rules.as_facts(
        make_df(spark, SILVER_CALLS, [call("GARE", 10), call("PARC", 14)])
    )
    assert "Exchange" not in get_executed_plan(table.unseen(facts_df))
    assert collect_sorted_rows(
        table.unseen(facts_df.union(facts_df))
    ) == collect_sorted_rows(facts_df)


@pytest.mark.parametrize(
    ("ids", "suspects", "repeats"),
    [
        (
            ["-1", "0", "31", "32", "63", "64", str(-(2**63)), "a", "a ", None, None],
            False,
            0,
        ),
        (["1", "01", "1 "], True, 0),
        (["63", "63", "62", "62", "-5", "-5", "a", "a", "7"], True, 4),
    ],
)
def test_duplicate_id_prefilter_has_no_false_negatives(spark, ids, suspects, repeats):
    df = spark.createDataFrame([(value,) for value in ids], "id string")
    assert find_duplicate_candidates(df, ["id"]).isEmpty() != suspects
    assert violations(df, unique=["id"]) == (
        {"repeated key id": repeats} if repeats else {}
    )


def test_partitioning_by_route_does_not_change_silver_calls(spark):
    calls = [
        call(code, minute, poll)
        for code in "AB"
        for minute in (59, 60)
        for poll in (9, 0, 0)
    ]
    bronze_df = make_df(
        spark, BRONZE_CALLS, [*calls, call(None, 5), call("A", 5, None)]
    )
    by_route_df = rules.silver_calls(bronze_df, by_route=True)
    assert collect_sorted_rows(by_route_df) == collect_sorted_rows(
        rules.silver_calls(bronze_df)
    )


def test_directions_are_not_shuffled_per_poll(spark):
    calls = [call("GARE", 30, 10), call("PARC", 30, 10, via="Lac"), call("LAC", 30, 0)]
    directions_df = rules.current_directions(make_df(spark, SILVER_CALLS, calls))
    assert collect_sorted_rows(directions_df, "via", POLL) == [("Lac", at(10))]
    shuffles = [
        step
        for step in get_executed_plan(directions_df).splitlines()
        if "Exchange" in step
    ]
    assert shuffles and not any(POLL in step for step in shuffles)


def test_calls_partitioned_by_time_are_written_with_one_shuffle(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        type(spark.range(0)), "hint", lambda _, name, *args: pytest.fail(name)
    )
    calls = [call("GARE", 60 * hour, poll) for hour in range(96) for poll in (9, 0)]
    bronze_df = make_df(
        session, BRONZE_CALLS, [*calls, call(None, 5), call("GARE", 5, None)]
    )
    silver_df = rules.silver_calls(bronze_df, by_time=True)
    written_df = (
        Warehouse.scratch(session)[SILVER_CALLS].replace(silver_df, by_time=True).rows
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        rules.silver_calls(bronze_df)
    )
    assert get_executed_plan(silver_df).count("Exchange") == 1
    # Five dates across eight tasks: one file per date, plus at most one per task boundary.
    assert len(written_df.inputFiles()) <= 5 + 7


def test_silver_calls_are_written_with_zstd_compression(spark, warehouse):
    calls_df = make_df(spark, BRONZE_CALLS, [call("GARE", 10), call("PARC", 14)])
    (path,) = backfill.backfill_silver_calls(warehouse, calls_df).rows.inputFiles()
    row_group = pq.read_metadata(path.removeprefix("file://")).row_group(0)
    assert (row_group.num_rows, row_group.column(0).compression) == (2, "ZSTD")


@pytest.mark.parametrize(("second", "broken"), [(1, {"repeated key a, b": 1}), (2, {})])
def test_full_keys_are_compared_only_when_fingerprints_match(
    spark, monkeypatch, second, broken
):
    compared_keys = []

    def spy_repeated_keys(df, keys):
        compared_keys.extend(collect_sorted_rows(df))
        return repeated_keys(df, keys)

    monkeypatch.setattr(constraints, "repeated_keys", spy_repeated_keys)
    monkeypatch.setattr(
        constraints, "fingerprint", lambda keys, seed=0: xxhash64(keys[0])
    )
    keys = [("x", 1), ("x", second), ("y", 1), (None, 1), (None, 1)]
    assert (
        violations(spark.createDataFrame(keys, "a string, b int"), unique=["a", "b"])
        == broken
    )
    assert compared_keys == keys[:2]


def test_route_columns_come_first_in_row_numbering_shuffle(
    spark, warehouse, monkeypatch
):
    column_orders = []
    original_number_rows = backfill.number_rows

    def spy_number_rows(df, *args, **kwargs):
        column_orders.append(df.columns)
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(backfill, "number_rows", spy_number_rows)
    monkeypatch.setattr(tables, "number_rows", spy_number_rows)
    for code in ("GARE", "PARC"):
        backfill.backfill_silver_calls(
            warehouse, make_df(spark, BRONZE_CALLS, [call(code, 10)])
        )
    silver_df = make_df(spark, SILVER_CALLS, [call("GARE", 10), call("PARC", 10)])
    expected_df = silver_df.withColumn("id", expr("id div 10"))
    assert collect_sorted_rows(warehouse[SILVER_CALLS].read()) == collect_sorted_rows(
        expected_df
    )
    assert [
        columns.index("line_ref") < columns.index("stop_code")
        for columns in column_orders
    ] == [True] * 2
