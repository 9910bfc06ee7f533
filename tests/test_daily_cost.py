"""Check that the daily load writes prepared calls without repartitioning."""

from __future__ import annotations

import pytest

from headsign.model.tables import BRONZE_CALLS
from headsign.plans import daily
from tests.builders import at, call, make_df
from tests.compare import collect_sorted_rows


def test_daily_load_writes_without_repartitioning(spark, warehouse, monkeypatch):
    warehouse[BRONZE_CALLS].append(
        make_df(spark, BRONZE_CALLS, [call("GARE", 10), call("PARC", 14)])
    )
    monkeypatch.setattr(
        type(spark.range(0)), "hint", lambda _, name, *args: pytest.fail(name)
    )
    daily.load_history(warehouse)
    assert collect_sorted_rows(daily.compute_daily_totals(warehouse)) == [
        (at(0).date(), 2, 1, 2, 0)
    ]
