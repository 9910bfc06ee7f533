"""Expired facts are written directly to the archive, without a staging copy."""

from __future__ import annotations

from pathlib import Path

from headsign.model.tables import BRONZE_CALLS, DIM_LINES, DIM_STOPS, FACTS, archive_of
from headsign.plans import backfill, retention
from headsign.session import new_scratch_path
from tests.builders import at, call, make_df, line, stop
from tests.compare import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def test_expired_facts_are_archived_without_staging(spark, warehouse):
    warehouse[DIM_STOPS].upsert(make_df(spark, DIM_STOPS, [stop("GARE", "Gare")]))
    warehouse[DIM_LINES].upsert(make_df(spark, DIM_LINES, [line("A", "Parc")]))
    calls_df = make_df(
        spark, BRONZE_CALLS, [call("GARE", 10), call("GARE", MINUTES_PER_DAY)]
    )
    backfill.backfill_star(warehouse, calls_df)
    scratch_dir = Path(new_scratch_path(spark, "stage")).parent
    staging_dirs_before = set(scratch_dir.glob("stage-*"))

    assert retention.expire_facts(warehouse, at(MINUTES_PER_DAY).date()) == 1
    assert collect_sorted_rows(warehouse[archive_of(FACTS)].read(), "id") == [("1",)]
    assert collect_sorted_rows(warehouse[FACTS].read(), "id") == [("2",)]
    assert set(scratch_dir.glob("stage-*")) == staging_dirs_before
