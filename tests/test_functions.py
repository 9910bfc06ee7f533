from __future__ import annotations

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from headsign.functions import geo, keys, text, times


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_direction_key_is_md5_of_unescaped_parts(spark):
    rows = [
        ("A", "0", "Étoile"),
        ("A-0", "1", "X"),
        ("A", "0", "1-X"),
        ("A", None, "X"),
    ]
    key = keys.hash_key(keys.composite_key(["a", "b", "c"]))
    accented, first, second, incomplete = evaluate(
        spark, "a string, b string, c string", rows, key
    )
    assert accented == hashlib.md5("A-0-Étoile".encode()).hexdigest()
    assert first == second
    assert incomplete is None


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("x", None)]
    fingerprints = evaluate(
        spark, "a string, b string", rows, keys.fingerprint(["a", "b"])
    )
    assert len(set(fingerprints)) == 3
    assert fingerprints[0] == fingerprints[3]


def test_colors_are_always_prefixed(spark):
    rows = [("CC0000",), ("#CC0000",), ("",), (None,)]
    prefixed = ["#CC0000", "##CC0000", "#"]
    assert evaluate(spark, "c string", rows, text.prefix_color("c")) == [
        *prefixed,
        "#None",
    ]
    assert evaluate(spark, "c string", rows, text.prefix_color("c", None)) == [
        *prefixed,
        None,
    ]


def test_normalize_name_preserves_accents_and_tabs(spark):
    rows = [("  ÉCOLE   du Lac ",), ("Ecole",), ("a\tb",), (None,)]
    normalized = evaluate(spark, "name string", rows, text.normalize_name("name"))
    assert normalized == ["école du lac", "ecole", "a\tb", None]


def test_parses_feed_timestamps_as_wall_clock_and_utc(spark):
    eight_am = datetime(2024, 6, 1, 8)
    cases = {
        "2024-06-01T08:00:00.1234567+02:00": (
            eight_am.replace(microsecond=123456),
            eight_am.replace(hour=6, microsecond=123456),
        ),
        "2024-06-01T08:00:00-03:30": (eight_am, eight_am.replace(hour=11, minute=30)),
        "2024-06-01T08:00:00-00:30": (eight_am, eight_am.replace(minute=30)),
        "2024-06-01T08:00:00Z": (eight_am, eight_am),
        "2024-06-01T08:00:00": (eight_am, eight_am),
    } | dict.fromkeys(
        ["--:--", "", "2024", "now", "2024-02-30T08:00:00Z", None], (None, None)
    )
    sent_col = col("sent")
    expression = struct(times.parse_wall_time(sent_col), times.parse_utc_time(sent_col))
    parsed = evaluate(spark, "sent string", [(value,) for value in cases], expression)
    assert [tuple(pair) for pair in parsed] == list(cases.values())


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    before_gap = datetime(2025, 3, 30, 1, 30)
    in_gap = datetime(2025, 3, 30, 2, 30, 0, 500_000)
    expression = struct(
        times.seconds_between("a", "b"),
        times.start_of_hour("b"),
        times.from_epoch_micros(times.epoch_micros("b")),
    )
    (result,) = evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", [(before_gap, in_gap)], expression
    )
    assert tuple(result) == (3600.5, datetime(2025, 3, 30, 2), in_gap)


def test_great_circle_distances(spark):
    rows = [(0.0, 0.0, 180.0, 0.0), (179.5, 0.0, -179.5, 0.0), (7.0, 48.0, 7.0, 48.0)]
    schema = "a double, b double, c double, d double"
    metres = geo.great_circle_metres(*"abcd")
    half_circumference = math.pi * geo.EARTH_RADIUS_METRES
    assert evaluate(spark, schema, rows, metres) == pytest.approx(
        [half_circumference, half_circumference / 180, 0]
    )
    assert evaluate(spark, schema, [(0.0, 0.0, None, 0.0)], metres) == [None]
