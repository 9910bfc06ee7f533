"""Test the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import desc

from headsign.catalog import all_queries
from headsign.model import rules
from headsign.model.feeds import TIMETABLE
from headsign.model.tables import POLL
from headsign.operators.batches import latest_batch
from headsign.operators.running import number_rows
from headsign.plain_sql import get_query_sql
from headsign.session import materialize
from headsign.sources.folder import DataFolder
from headsign.sources.journeys import get_plausible_hops, read_journeys
from headsign.sources.responses import (
    decode,
    extract_feed_records,
    deduplicate_responses,
)
from tests.compare import (
    assert_same_table,
    get_executed_plan,
    get_pushed_filters,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def data(spark, folders):
    return DataFolder(spark, folders["sample"])


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(data):
    plan = rules.silver_call_keys(data.calls)._jdf.queryExecution().sparkPlan()
    scan = plan.collectLeaves().head()
    assert "EqualTo(is_check_out,true)" in scan.metadata().apply("PushedFilters")
    assert "via" not in scan.metadata().apply("ReadSchema")


def test_latest_batch_pushes_down_id_filter_on_unpartitioned_history(data):
    first_id = data.calls.orderBy(desc(POLL), "id").first().id
    latest_df = latest_batch(data.calls, POLL, serial="id")
    assert f"GreaterThanOrEqual(id,{first_id})" in get_pushed_filters(latest_df)


def test_deduplication_partially_aggregates_before_single_shuffle(data):
    plan = get_executed_plan(rules.silver_calls(data.calls))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_min_by")


def test_filters_do_not_duplicate_json_parsing(data):
    def count_json_parses(df):
        return len(re.findall("from_json|JsonToStructs", get_executed_plan(df)))

    baseline_count = count_json_parses(
        decode(data.timetable, TIMETABLE.schema()).select("document._misshapen")
    )
    records_df = rules.clean_calls(extract_feed_records(data.timetable, TIMETABLE))
    for decoded_df in (records_df, get_plausible_hops(read_journeys(data.timetable))):
        assert count_json_parses(decoded_df) == baseline_count


def test_only_duplicate_response_bodies_are_shuffled(spark, data):
    responses_df = data.timetable.union(data.timetable.limit(2))
    multi_file_df = materialize(
        responses_df.repartition(2 * spark.sparkContext.defaultParallelism)
    )
    deduplicated_df = deduplicate_responses(multi_file_df)
    plan = get_executed_plan(deduplicated_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        data.timetable.distinct()
    )


def test_row_numbering_scans_once_and_shuffles_only_totals_to_single_partition(data):
    plan = get_executed_plan(
        number_rows(rules.silver_calls(data.calls), "n", rules.silver_id_order())
    )
    plan_steps = [step for step in plan.splitlines() if "Stage" not in step]
    (exchange_index,) = [
        index for index, step in enumerate(plan_steps) if "SinglePartition" in step
    ]
    assert "HashAggregate(keys=[_block0_0" in plan_steps[exchange_index + 1]
    assert plan.count("FileScan") == 1


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "join_star",
        "rank_batches",
        "calls_with_stop_as_of",
        "final_departures",
        "transfer_waits",
        "nearby_stops",
        "nearest_served_stop",
        "line_overlap",
        "prediction_chains",
    ],
)
def test_queries_use_shuffle_joins_when_broadcasting_is_disabled(spark, folders, name):
    query = all_queries()[name]
    result_df = query(spark, folders["awkward"])
    assert not re.search(
        "Broadcast|Cartesian|EvalPython|SinglePartition", get_executed_plan(result_df)
    )
    assert_same_table(result_df, run_sql(folders["awkward"], get_query_sql(query)))
