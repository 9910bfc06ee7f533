"""Check that compaction shuffles calls with a route once and still deduplicates those without."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from headsign.model.tables import BRONZE_CALLS
from headsign.plans import repair
from tests.builders import at, call, make_df
from tests.compare import get_executed_plan, collect_sorted_rows


def test_compaction_deduplicates_and_writes_with_one_shuffle(
    spark, warehouse, monkeypatch
):
    variants = [
        {},
        {"line_ref": None},
        {"expected_departure_time": None},
        {"stop_code": None},
    ]
    calls = [
        call("GARE", 10, poll, **overrides)
        for overrides in variants
        for poll in (None, 9, 0)
    ]
    warehouse[BRONZE_CALLS].append(make_df(spark, BRONZE_CALLS, calls))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def write_and_capture_plan(writer, *args, **kwargs):
        original_parquet(writer, *args, **kwargs)
        plans.append(get_executed_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    compacted_df = repair.compact_bronze_calls(warehouse).rows
    expected = [(first_id, 3, at(9)) for first_id in (30, 60, 90, 120)]
    assert (
        sorted(collect_sorted_rows(compacted_df, "id", "times_seen", "last_seen"))
        == expected
    )
    routed_calls_plan = plans[0].partition("FileScan")[0]
    assert routed_calls_plan.count("Exchange") == 1
