"""Test flattening, row filtering, deduplication, batches, merges and constraints."""

from __future__ import annotations

import math

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from headsign.functions.times import minutes
from headsign.operators import batches, constraints, merge, nested, rows
from tests.builders import at
from tests.compare import collect_sorted_rows


def test_exploded_records_inherit_fields_from_parent_structs_and_arrays(spark):
    trip_schema = "struct<line: string, at: array<struct<s: string>>>"
    schema = f"n int, doc struct<day: string, trips: array<{trip_schema}>>"
    trips = [("A", [("x",), None]), ("B", []), ("C", None), ("D", [("y",)])]
    documents_df = spark.createDataFrame([(1, ("Mon", trips)), (2, None)], schema)
    record_path = ["doc", "trips", "at"]
    meta_paths = [["doc", "day"], ["doc", "trips", "line"]]

    records_df = nested.explode_records(documents_df, record_path, meta_paths)
    assert records_df.columns == ["n", "day", "line", "position", "s"]
    assert collect_sorted_rows(records_df) == [
        (1, "Mon", "A", [0, 0], "x"),
        (1, "Mon", "A", [0, 1], None),
        (1, "Mon", "D", [3, 0], "y"),
    ]
    empty_parents_df = nested.explode_records(
        documents_df, record_path, meta_paths, keep_empty=True
    ).filter("position IS NULL")
    assert collect_sorted_rows(empty_parents_df, "n", "line") == [
        (1, "B"),
        (1, "C"),
        (2, None),
    ]


def test_flattened_columns_conform_to_schema_by_name(spark):
    schema = "id int, a struct<b: struct<c: double>, d: string>"
    records_df = spark.createDataFrame([(7, ((1.5,), "x"))], schema)
    flattened_df = nested.flatten_structs(records_df)
    assert flattened_df.columns == ["id", "a.b.c", "a.d"]
    target_schema = (
        StructType().add("a.d", "string").add("id", "string").add("absent", "boolean")
    )
    assert collect_sorted_rows(nested.conform_schema(flattened_df, target_schema)) == [
        ("x", "7", None)
    ]


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    values = [(1, "", 1.0), (2, "a", math.nan), (3, None, 1.0)]
    df = spark.createDataFrame(values, "id int, name string, x double")
    assert collect_sorted_rows(rows.drop_incomplete(df), "id") == [(1,)]
    assert collect_sorted_rows(rows.drop_incomplete(df, ["name"]), "id") == [(1,), (2,)]
    assert collect_sorted_rows(rows.drop_incomplete(df, optional=["name"]), "id") == [
        (1,),
        (3,),
    ]


def test_deduplication_keeps_one_intact_row_per_key(spark):
    values = [("a", 1, "first"), ("a", 2, None), (None, 3, "x"), (None, 4, "y")]
    df = spark.createDataFrame(values, "k string, n int, v string")
    assert collect_sorted_rows(rows.keep_first(df, ["k"], ["n"])) == [
        (None, 3, "x"),
        ("a", 1, "first"),
    ]
    assert collect_sorted_rows(rows.keep_last(df, ["k"], ["n"])) == [
        (None, 4, "y"),
        ("a", 2, None),
    ]


def test_null_timestamp_is_latest_batch_by_default(spark):
    values = [(1, at(5)), (2, at(0)), (3, at(5)), (4, None)]
    df = spark.createDataFrame(values, "id int, t timestamp_ntz")
    assert collect_sorted_rows(batches.latest_batch(df, "t"), "id") == [(4,)]
    assert collect_sorted_rows(
        batches.latest_batch(df, "t", null_is_newest=False), "id"
    ) == [(1,), (3,)]
    ranked_df = batches.rank_batches(df, "t")
    assert collect_sorted_rows(ranked_df, "id", "batch_rank") == [
        (1, 2),
        (2, 3),
        (3, 2),
        (4, 1),
    ]


def test_batch_sessions_span_day_boundaries(spark):
    session_minutes = [15 * step for step in range(300)]
    times = [
        (at(minute),)
        for minute in (*session_minutes, *session_minutes, 4501, 4510, None)
    ]
    sessions_df = batches.sessionize_batches(
        spark.createDataFrame(times, "t timestamp_ntz"), "t", minutes(15)
    )
    expected = [(0, step) for step in range(300)] + [(300, 0), (300, 1)]
    assert collect_sorted_rows(sessions_df, "series", "step") == expected


def test_keys_containing_nulls_are_distinct_by_default(spark):
    schema = "a string, b string, n int"
    existing_df = spark.createDataFrame([("x", "x", 0), ("x", None, 0)], schema)
    batch_rows = [("x", "x", 1), ("x", None, 2), ("y", "y", 4), ("y", "y", 3)]
    batch_rows += [(None, "z", 5), (None, "z", 6)]
    batch_df = spark.createDataFrame(batch_rows, schema)

    def get_new_row_ids(**kwargs):
        new_rows_df = merge.find_new_rows(
            existing_df, batch_df, ["a", "b"], ["n"], **kwargs
        )
        return [row_id for (row_id,) in collect_sorted_rows(new_rows_df, "n")]

    assert get_new_row_ids() == [2, 3, 5, 6]
    assert get_new_row_ids(nulls_distinct=False) == [3, 5]


def test_upsert_overwrites_with_null_and_deletes_nothing(spark):
    existing_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3)], "k string, v int"
    )
    batch_df = spark.createDataFrame(
        [("a", None), ("b", 2), ("d", 4)], "k string, v int"
    )
    assert collect_sorted_rows(merge.upsert(existing_df, batch_df, ["k"])) == [
        ("a", None, "updated"),
        ("b", 2, "updated"),
        ("c", 3, "kept"),
        ("d", 4, "inserted"),
    ]


def test_all_constraint_violations_are_reported_together(spark):
    values = [(1, "a"), (1, "b"), (2, None), (None, "z"), (None, "z")]
    df = spark.createDataFrame(values, "id int, stop string")
    stop_codes_df = spark.createDataFrame([("a",), ("b",)], "code string")
    stop_fk = constraints.ForeignKey("stop", "stop", stop_codes_df)
    assert constraints.violations(df, ["id", "stop"], ["id"], [stop_fk]) == {
        "missing id": 2,
        "missing stop": 1,
        "repeated key id": 1,
        "unknown stop": 1,
    }
    assert (
        constraints.violations(df.filter(col("stop") == "a"), ["id"], ["id"], [stop_fk])
        == {}
    )
