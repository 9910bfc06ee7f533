"""Check that every exact query matches its reference SQL."""

from __future__ import annotations

import pytest

from headsign.analytics.transfers import transfer_waits
from headsign.catalog import all_queries
from headsign.plain_sql import get_query_sql
from headsign.sources.folder import DataFolder
from tests.compare import assert_matches_sql, assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folders, name):
    row_counts = assert_matches_sql(spark, QUERIES_WITH_SQL[name], folders)
    assert row_counts[
        "awkward"
    ], "the awkward data must give every query something to find"


def test_splitting_hub_lines_into_groups_preserves_transfer_waits(spark, folders):
    data = DataFolder(spark, folders["awkward"])
    waits_df = transfer_waits(data.calls, data.current_stops(), lines_per_group=1)
    assert_same_table(
        waits_df, run_sql(data.path, get_query_sql(QUERIES_WITH_SQL["transfer_waits"]))
    )
