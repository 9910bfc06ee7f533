"""Test that streaming output is unaffected by batching, input order, restarts and replays."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from headsign.model.feeds import FEEDS, LINES, STOPS, TIMETABLE
from headsign.model.tables import (
    BRONZE_CALLS,
    CALL_KEY,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    RESPONSES,
    SILVER_CALLS,
    SILVER_STOPS,
)
from headsign.plain_sql import get_query_sql
from headsign.sources.folder import DataFolder
from headsign.sources.landing import LandingZone
from headsign.sources.tables import Table
from headsign.streaming import dimensions, live, monitors, queries, sinks
from headsign.streaming.layers import stream_star
from headsign.streaming.sinks import StreamConfig, await_all
from tests import scenario
from tests.builders import (
    FOLDER_TABLES,
    call,
    make_df,
    lines_body,
    responses,
    stop,
    stops_body,
    with_ids,
    write_folder,
    write_parquet,
)
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    query_sql_rows,
)

NUM_CHUNKS = 3


@pytest.fixture
def awkward(folders):
    return folders["awkward"]


@pytest.fixture
def land_in_pieces(spark, awkward, tmp_path):
    """Write a table's shuffled rows in chunks, yielding the data folder after each chunk."""

    def write_chunks(table: str):
        records = pq.read_table(f"{awkward}/{table}.parquet").to_pylist()
        random.Random(12).shuffle(records)
        for chunk in range(NUM_CHUNKS):
            path = tmp_path / f"{table}.parquet" / f"{chunk}.parquet"
            write_parquet(path, FOLDER_TABLES[table], records[chunk::NUM_CHUNKS])
            yield DataFolder(spark, str(tmp_path))

    return write_chunks


@pytest.fixture
def progress(spark, monkeypatch):
    """Return a new stream config, with stored aggregates merged as early as possible."""
    monkeypatch.setattr(sinks, "MAX_UNMERGED_LOADS", 1)
    return StreamConfig.scratch(spark)


def test_live_views_match_reference_sql(awkward, warehouse, progress, land_in_pieces):
    start_fns = [
        live.start_new_calls,
        live.start_next_departures,
        live.start_line_activity,
        live.start_tracking_sessions,
    ]
    for data in land_in_pieces("raw_calls"):
        await_all(
            *[start(warehouse, data.stream_calls(), progress) for start in start_fns]
        )

    keys = query_sql_rows(awkward, f"SELECT {', '.join(CALL_KEY)} FROM raw_calls")
    expected_keys = [
        *{key for key in keys if None not in key},
        *[k for k in keys if None in k],
    ]
    assert_same_rows(
        collect_sorted_rows(warehouse[live.NEW_CALLS].read()), expected_keys
    )

    columns = ", ".join(live.NEXT_DEPARTURES.columns)
    ordered_rows = query_sql_rows(
        awkward,
        f"""SELECT {columns} FROM clean_calls WHERE expected_departure_time >= response_timestamp
        ORDER BY response_timestamp, expected_departure_time DESC, id DESC""",
    )
    expected_departures = list({row[:3]: row for row in ordered_rows}.values())
    assert_same_rows(
        collect_sorted_rows(warehouse[live.NEXT_DEPARTURES].read()), expected_departures
    )

    for view, query in (
        (live.line_activity, queries.stream_line_activity),
        (live.tracking_sessions, queries.stream_tracking_sessions),
    ):
        assert_same_table(view(warehouse), run_sql(awkward, get_query_sql(query)))


def test_monitors_count_each_response_once_across_batches(
    spark, awkward, warehouse, progress, land_in_pieces
):
    dimension_dfs = DataFolder(spark, awkward).stops_and_lines()
    for data in land_in_pieces("timetable_responses"):
        responses_df = data.landing.stream(TIMETABLE)
        await_all(
            monitors.start_feed_health_stream(warehouse, responses_df, progress),
            monitors.start_unknown_codes_stream(
                warehouse, responses_df, progress, *dimension_dfs
            ),
        )
    for view, query in (
        (monitors.feed_health, queries.stream_feed_health),
        (monitors.unknown_codes, queries.stream_unknown_references),
    ):
        assert_same_table(view(warehouse), run_sql(awkward, get_query_sql(query)))
    assert_same_rows(
        collect_sorted_rows(
            warehouse[monitors.MALFORMED_RESPONSES].read(), "response_id"
        ),
        query_sql_rows(
            awkward,
            "SELECT response_id FROM documents WHERE feed = 'timetable' AND document IS NULL",
        ),
    )


def test_star_schema_loads_incrementally_with_stable_ids_across_restarts(
    awkward, warehouse, progress, land_in_pieces
):
    for feed in (LINES, STOPS):
        list(land_in_pieces(feed.landing_name))
    facts = set()
    for data in land_in_pieces(TIMETABLE.landing_name):
        stream_star(warehouse, data.landing, progress, files_per_batch=1)
        previous_facts, facts = facts, set(collect_sorted_rows(warehouse[FACTS].read()))
        assert previous_facts < facts

    expected_sql = """
        SELECT stop_code, line_ref,
          md5(line_ref || '-' || direction_ref || '-' || destination_name),
          expected_departure_time, expected_arrival_time
        FROM (SELECT DISTINCT * EXCLUDE (response_id, journey_no, call_no, via, response_timestamp)
          FROM landed_clean_calls)
          SEMI JOIN landed_current_stops USING (stop_code)
          SEMI JOIN landed_current_lines USING (line_ref)"""
    assert_same_rows(
        collect_sorted_rows(warehouse[FACTS].read().drop("id")),
        query_sql_rows(awkward, expected_sql),
    )
    assert len({fact[0] for fact in facts}) == len(facts)
    for spec, view_name in (
        (DIM_LINES, "landed_current_lines"),
        (DIM_STOPS, "landed_current_stops"),
    ):
        assert_same_rows(
            collect_sorted_rows(warehouse[spec].read()),
            query_sql_rows(awkward, f"FROM {view_name}"),
        )
    assert all(warehouse[feed.quarantine].read().count() for feed in FEEDS)


def test_partially_written_batch_is_replayed_without_duplicates(
    spark, warehouse, progress, tmp_path, monkeypatch
):
    landing = LandingZone(spark, scenario.land(tmp_path, *scenario.POLL_MINUTES))
    original_append = Table.append

    def failing_append(table, *args):
        if table.spec is FACTS:
            raise OSError("storage went away")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", failing_append)
        stream_star(warehouse, landing, progress)
    assert (
        warehouse[SILVER_CALLS].read().count(),
        warehouse[FACTS].read().count(),
    ) == (5, 0)

    stream_star(warehouse, landing, progress)
    assert [
        warehouse[spec].read().count() for spec in (BRONZE_CALLS, SILVER_CALLS)
    ] == [8, 5]
    assert collect_sorted_rows(warehouse[FACTS].read(), "id") == [
        ("1",),
        ("2",),
        ("5",),
    ]


def test_running_streams_ingest_newly_landed_poll(spark, warehouse, progress, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))

    def land_poll(poll):
        staging = LandingZone(spark, scenario.land(tmp_path / f"poll{poll}", poll))
        for feed in FEEDS:
            (body,) = pq.read_table(staging.path(feed))["body"].to_pylist()
            temp_file = Path(landing.path(feed), f"_{poll}")
            write_parquet(temp_file, RESPONSES, responses([body], first_id=poll))
            temp_file.rename(temp_file.with_name(f"{poll}.parquet"))

    def wait_for_facts(count):
        deadline = time.monotonic() + 180
        while warehouse[FACTS].read().count() < count:
            assert not future.done(), future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.5)

    land_poll(0)
    stream_config = StreamConfig(progress.folder, "1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_star, warehouse, landing, stream_config)
        try:
            wait_for_facts(2)
            land_poll(5)
            wait_for_facts(3)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert collect_sorted_rows(warehouse[FACTS].read(), "id") == [
        ("1",),
        ("2",),
        ("5",),
    ]
    assert ("Gare Centrale",) in collect_sorted_rows(
        warehouse[DIM_STOPS].read(), "stop_name"
    )


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, warehouse, tmp_path
):
    for code in ("GARE", "PARC"):
        folder = write_folder(tmp_path / code, raw_calls=with_ids([call(code, 10)]))
        calls_df = DataFolder(spark, folder).stream_calls()
        await_all(
            live.start_new_calls(warehouse, calls_df, StreamConfig.scratch(spark))
        )
    assert collect_sorted_rows(warehouse[live.NEW_CALLS].read(), "stop_code") == [
        ("GARE",),
        ("PARC",),
    ]


def test_late_incomplete_record_retracts_update_from_same_poll(
    spark, warehouse, progress, tmp_path
):
    next_week = 7 * 24 * 60
    batches = [
        ([stop("A", "Old")], [("A", "Old")]),
        ([stop(code, "New", next_week) for code in "AB"], [("A", "New"), ("B", "New")]),
        ([stop("A", "Older", -5)], [("A", "New"), ("B", "New")]),
        ([stop(code, None, next_week) for code in "AB"], [("A", "Old")]),
    ]
    landing = LandingZone(spark, str(tmp_path))
    for batch_id, (records, expected) in enumerate(batches):
        response_rows = responses([stops_body(*records)], first_id=batch_id)
        write_parquet(
            Path(landing.path(STOPS), f"{batch_id}.parquet"), RESPONSES, response_rows
        )
        await_all(
            dimensions.start_stops_stream(warehouse, landing.stream(STOPS), progress)
        )
        assert (
            collect_sorted_rows(warehouse[DIM_STOPS].read(), "stop_code", "stop_name")
            == expected
        )


def test_stops_stream_does_not_overwrite_newer_existing_rows(
    spark, warehouse, progress, tmp_path
):
    existing_df = make_df(
        spark, DIM_STOPS, [stop("A", "Loaded", 30), stop("B", "Loaded", 30)]
    )
    for spec in (SILVER_STOPS, DIM_STOPS):
        warehouse[spec].upsert(existing_df)
    late_responses = responses(
        [stops_body(stop("A", "Streamed", 10), stop("C", "Streamed", 10))]
    )
    landing = LandingZone(spark, write_folder(tmp_path, stop_responses=late_responses))
    await_all(dimensions.start_stops_stream(warehouse, landing.stream(STOPS), progress))
    names = collect_sorted_rows(warehouse[DIM_STOPS].read(), "stop_code", "stop_name")
    assert names == [("A", "Loaded"), ("B", "Loaded"), ("C", "Streamed")]


def test_json_stream_handles_line_reverting_to_original_name(
    spark, warehouse, progress, tmp_path
):
    landing = LandingZone(spark, str(tmp_path), "json")
    folder = Path(landing.path(LINES))
    folder.mkdir()
    for poll in scenario.POLL_MINUTES:
        (folder / f"{poll}.json").write_text(
            lines_body(*scenario.build_line_records(poll))
        )
    await_all(
        dimensions.start_lines_stream(
            warehouse, landing.stream(LINES, files_per_batch=1), progress
        )
    )
    names = collect_sorted_rows(warehouse[DIM_LINES].read(), "line_ref", "line_name")
    assert names == [("A", "Parc - Gare"), ("B", "Port - Lac"), ("N", "Nuit")]
