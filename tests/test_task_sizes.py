"""Test that task count, not task size, grows with the input regardless of session config."""

from __future__ import annotations

import pytest

from headsign import session
from headsign.model.tables import BRONZE_CALLS, RESPONSES
from headsign.sources.folder import DataFolder
from tests.builders import call, responses, timetable_body, with_ids, write_parquet

SCANS = {
    "history": lambda data: data.calls,
    "responses": lambda data: data.timetable,
    "table": lambda data: data.scratch_warehouse()[BRONZE_CALLS].read(),
}


@pytest.fixture
def data(spark, tmp_path):
    calls = [call(f"STOP{i}", i) for i in range(2000)]
    for name in ("raw_calls", "raw_lines", "raw_stops"):
        write_parquet(tmp_path / f"{name}.parquet", BRONZE_CALLS, with_ids(calls))
    bodies = [timetable_body([record]) for record in calls]
    write_parquet(
        tmp_path / "timetable_responses.parquet", RESPONSES, responses(bodies)
    )
    return DataFolder(spark.newSession(), str(tmp_path))


@pytest.mark.parametrize("name", SCANS)
def test_partition_count_scales_with_input_size(data, monkeypatch, name):
    monkeypatch.setattr(session, "TASK_BYTES", 2048)
    data.spark.conf.set("spark.sql.files.minPartitionNum", 1)
    data.spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", 1)
    data.spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 256)
    df = SCANS[name](data)
    assert df.rdd.getNumPartitions() > 16
    assert df.distinct().rdd.getNumPartitions() > 16


def test_tuning_skips_small_scans_and_preserves_stricter_settings(data, monkeypatch):
    data.spark.conf.set(session.ADVISORY_PARTITION_BYTES_CONF, "1k")
    data.spark.conf.set("spark.sql.shuffle.partitions", 5000)
    conf_before = data.spark.conf.getAll
    SCANS["history"](data)
    assert data.spark.conf.getAll == conf_before

    monkeypatch.setattr(session, "TASK_BYTES", 2048)
    SCANS["history"](data)
    assert data.spark.conf.getAll == conf_before | {
        session.MAX_PARTITION_BYTES_CONF: "2048",
        session.OPEN_COST_BYTES_CONF: "64",
    }
