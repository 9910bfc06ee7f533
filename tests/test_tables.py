"""Test that table loads are validated, atomic and idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from headsign.files import Folder
from headsign.model import rules
from headsign.model.tables import (
    BRONZE_CALLS,
    DIM_LINES,
    FACTS,
    POLL_DATE,
    SILVER_CALLS,
)
from headsign.operators.constraints import ConstraintViolationError
from headsign.operators.nested import conform_schema
from headsign.sources import tables
from headsign.sources.versions import TablePart, TableVersion
from headsign.streaming.live import NEW_CALLS
from tests.builders import at, call, make_df, line, with_ids, write_parquet
from tests.compare import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def list_table_files(table):
    return sorted(Path(table.path).rglob("*"))


@pytest.fixture
def lines(spark, warehouse):
    table = warehouse[DIM_LINES]
    table.upsert(make_df(spark, DIM_LINES, [line("A", "Parc")]))
    return table


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    table = warehouse[BRONZE_CALLS]
    assert not table.exists()
    assert table.create().exists()
    assert table.read().schema.simpleString() == BRONZE_CALLS.schema.simpleString()
    assert (table.read().count(), table.latest_batch().count(), table.last_id()) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("offered", "violations"),
    [
        (
            [line("B", "Lac"), line("A", "Port"), line("A", "Gare")],
            {"repeated key line_ref": 1},
        ),
        ([line("B", "Lac"), line("A", None)], {"missing line_name": 1}),
        ([line(None, "Lac")], {"missing line_ref": 1}),
    ],
)
def test_constraint_violation_rejects_entire_load(spark, lines, offered, violations):
    files_before = list_table_files(lines)
    with pytest.raises(ConstraintViolationError) as exc_info:
        lines.upsert(make_df(spark, DIM_LINES, offered))
    assert exc_info.value.violations == violations
    assert collect_sorted_rows(lines.read(), "line_ref", "line_name") == [("A", "Parc")]
    assert list_table_files(lines) == files_before


def test_empty_upsert_and_repeated_create_are_noops(spark, lines):
    result = lines.create().upsert(make_df(spark, DIM_LINES, []))
    assert (result.changed, lines.load_count()) == (0, 1)
    assert collect_sorted_rows(result.rows, "line_ref", "action") == [("A", "kept")]


def test_failed_write_is_not_visible_to_readers(spark, lines):
    source_df = make_df(spark, DIM_LINES, [line(ref, "Lac") for ref in "BCDEF"])
    failing_expr = when(col("line_ref") == "F", raise_error(lit("lost"))).otherwise(
        "Lac"
    )
    with pytest.raises(SparkRuntimeException):
        lines.append(source_df.withColumn("line_name", failing_expr), "retry me")
    assert lines.read().count() == 1
    assert lines.append(source_df, "retry me").changed == 5
    assert lines.read().count() == 6


def test_failed_audit_preserves_existing_data(spark, lines):
    with pytest.raises(ConstraintViolationError, match="too few"):
        lines.replace(
            make_df(spark, DIM_LINES, []), audit=lambda staged_df: {"too few": 1}
        )
    assert lines.read().count() == 1


def test_replace_is_not_committed_after_concurrent_write(spark, lines):
    def write_concurrently(staged_df):
        lines.upsert(make_df(spark, DIM_LINES, [line("B", "Lac")]))
        return {}

    with pytest.raises(RuntimeError, match="meanwhile"):
        lines.replace(lines.read(), audit=write_concurrently)
    assert collect_sorted_rows(lines.read(), "line_ref") == [("A",), ("B",)]


def test_labeled_append_is_idempotent_after_compaction(spark, lines):
    label = "a+b/c d"
    source_df = make_df(spark, DIM_LINES, [line("B", "Lac")])
    assert lines.append(source_df, label).changed == 1
    lines.compact()
    retry = lines.append(source_df, label)
    assert (retry.changed, collect_sorted_rows(retry.rows, "line_ref")) == (0, [("B",)])
    assert (lines.read().count(), lines.load_count(), lines.labels()) == (2, 1, {label})


@pytest.mark.parametrize("broadcast_limit", [0, tables.MAX_BROADCAST_KEYS])
def test_id_sequence_and_deduplication_include_adopted_files(
    spark, warehouse, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_limit)
    history_path = tmp_path / "history.parquet"
    write_parquet(
        history_path, BRONZE_CALLS, with_ids([call("GARE", 10), call("PARC", 14)])
    )
    bronze = warehouse[BRONZE_CALLS].adopt(str(history_path))
    polls = [
        [call("LAC", MINUTES_PER_DAY, poll=5), call("GARE", 10, poll=5)],
        [
            call("PORT", MINUTES_PER_DAY + 9, poll=MINUTES_PER_DAY),
            call("LAC", MINUTES_PER_DAY, poll=MINUTES_PER_DAY),
        ],
    ]
    for poll in polls:
        new_df = bronze.unseen(make_df(spark, BRONZE_CALLS, poll), rules.POLL_ORDER)
        bronze.append_numbered(new_df, rules.silver_id_order())
    expected = [(10, "GARE"), (20, "PARC"), (21, "LAC"), (22, "PORT")]
    assert collect_sorted_rows(bronze.read(), "id", "stop_code") == expected
    with pytest.raises(ValueError, match="has content"):
        bronze.adopt(str(history_path))


def test_sentinel_timestamp_does_not_widen_key_lookup_scan(spark, warehouse):
    sentinel_call = call("GARE", 0, expected_departure_time=datetime(1, 1, 1))
    bronze = warehouse[BRONZE_CALLS]
    for record in (sentinel_call, call("PARC", 10), call("LAC", 9 * MINUTES_PER_DAY)):
        bronze.append(make_df(spark, BRONZE_CALLS, [record]))
    batch_df = make_df(
        spark,
        BRONZE_CALLS,
        [
            sentinel_call,
            call("LAC", 9 * MINUTES_PER_DAY),
            call("PORT", 9 * MINUTES_PER_DAY),
        ],
    )
    new_df = bronze.unseen(batch_df)
    assert collect_sorted_rows(new_df, "stop_code") == [("PORT",)]
    partitions = [Path(file).parts[-3] for file in new_df.inputFiles()]
    assert sorted(partitions) == [
        "departure_date=0001-01-01",
        "departure_date=2024-06-10",
    ]


def test_latest_batch_prunes_older_date_partitions(spark, warehouse):
    bronze = warehouse[BRONZE_CALLS]
    polls = {"OLD": 0, "NEWEST": 2 * MINUTES_PER_DAY, "LATE": MINUTES_PER_DAY}
    for code, poll in polls.items():
        bronze.append(make_df(spark, BRONZE_CALLS, [call(code, poll + 5, poll)]))
    # Corrupt the oldest partition so that the test fails if it is read.
    (oldest_file,) = Path(bronze.path).rglob(f"{POLL_DATE}={at(0).date()}/*.parquet")
    oldest_file.write_bytes(b"not Parquet")
    assert collect_sorted_rows(bronze.latest_batch(), "stop_code") == [("NEWEST",)]


def test_append_from_stale_snapshot_raises_concurrent_write_error(spark, warehouse):
    batch_df = make_df(spark, SILVER_CALLS, [call("GARE", 10), call("PARC", 14)])
    stale_writer = warehouse[SILVER_CALLS]
    retrying_writer = warehouse[SILVER_CALLS]
    order = rules.silver_id_order()
    stale_df = stale_writer.unseen(batch_df)
    retry_df = retrying_writer.unseen(batch_df)
    warehouse[SILVER_CALLS].append_numbered(
        batch_df.filter("stop_code = 'PARC'"), order
    )

    files_before = list_table_files(stale_writer)
    with pytest.raises(tables.ConcurrentWriteError):
        stale_writer.append_numbered(stale_df, order)
    assert list_table_files(stale_writer) == files_before
    assert retrying_writer.deliver(retry_df, order).changed == 1
    assert collect_sorted_rows(stale_writer.read(), "id", "stop_code") == [
        (1, "PARC"),
        (2, "GARE"),
    ]


def test_version_is_committed_once_and_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    log_dir = Folder(spark, str(tmp_path))
    version = TableVersion()
    for load_id in range(10):
        assert TableVersion.newest(log_dir) == version
        conflicting_version = version.after(TablePart("rival"), [])
        version = version.after(
            TablePart(f"load={load_id}"), version.parts, f"stream#{load_id}"
        )
        assert version.publish(log_dir) and not conflicting_version.publish(log_dir)
    assert version.labels == {"stream#9": "load=9"}


@pytest.mark.parametrize(
    "spec",
    [BRONZE_CALLS, SILVER_CALLS, replace(FACTS, foreign_keys=()), NEW_CALLS],
    ids=lambda spec: spec.name,
)
def test_files_scanned_per_poll_do_not_grow_with_history(spark, warehouse, spec):
    def make_batch(*days):
        calls = [
            call(
                "GARE",
                day * MINUTES_PER_DAY + 9,
                day * MINUTES_PER_DAY,
                id=99_990 + day,
            )
            for day in days
        ]
        df = make_df(spark, BRONZE_CALLS, calls).withColumn(
            "direction_id", rules.direction_id()
        )
        return conform_schema(df, spec.schema)

    def count_scanned_files(last_day):
        new_df = warehouse[spec].unseen(make_batch(last_day, last_day + 1))
        assert new_df.count() == 1
        return len(new_df.inputFiles())

    for days in ([0, 1], [2], range(3, 29), [29]):
        warehouse[spec].append(make_batch(*days))
        assert len(days) > 1 or count_scanned_files(days[0]) == 1
    warehouse[spec].compact()
    assert count_scanned_files(29) == 1


def test_compacted_facts_are_pruned_by_id_block(spark, warehouse):
    facts = warehouse[replace(FACTS, foreign_keys=(), block_bits=2)]
    calls_df = make_df(
        spark, SILVER_CALLS, [call("GARE", n, id=n) for n in range(90, 120)]
    )
    facts.append(rules.as_facts(calls_df.filter("id < 119")))
    facts.compact()
    assert (
        len(
            facts.unseen(
                rules.as_facts(calls_df.filter("id IN (99, 100)"))
            ).inputFiles()
        )
        == 2
    )
    assert not facts.unseen(rules.as_facts(calls_df.filter("id = 119"))).inputFiles()
