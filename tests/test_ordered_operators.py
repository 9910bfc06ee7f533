"""Compare running aggregates, as-of joins, percentiles and tracking with brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from headsign.operators import running
from headsign.operators.asof import join_as_of
from headsign.operators.percentiles import exact_percentiles
from headsign.operators.tracking import build_chains, match_to_next_step
from tests.builders import at
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def arrivals():
    """Return rows with dense, sparse, negative and extreme ids, about a third in one poll."""
    rng = random.Random(3)
    ids = {*range(65_500, 65_600), *[rng.getrandbits(64) - 2**63 for _ in range(200)]}
    poll_times = [at(0), at(0), at(10), at(5000), at(-40_000_000), None]
    return [(row_id, rng.choice(poll_times)) for row_id in ids | {-(2**63), 2**63 - 1}]


@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_are_numbered_by_poll_and_id_without_gaps(spark, arrivals, partitions):
    df = spark.createDataFrame(arrivals, "id long, t timestamp_ntz").repartition(
        partitions
    )
    order = running.order_by_time_then("t", running.order_by_id("id"))
    sorted_rows = sorted(
        arrivals, key=lambda row: (row[1] is None, row[1] or at(0), row[0])
    )
    expected = [
        (row_number, row[0]) for row_number, row in enumerate(sorted_rows, start=41)
    ]
    assert (
        collect_sorted_rows(running.number_rows(df, "n", order, after=40), "n", "id")
        == expected
    )


def test_running_min_and_max_ignore_nulls_and_exclude_current_row(spark, arrivals):
    df = spark.createDataFrame(arrivals, "id long, t timestamp_ntz")
    aggregates = {
        "high": running.max_before(col("t")),
        "low": running.min_before(col("t")),
    }
    expected = []
    for row_id, _ in sorted(arrivals):
        prior_times = [
            time for other_id, time in arrivals if other_id < row_id and time
        ]
        expected.append(
            (row_id, max(prior_times, default=None), min(prior_times, default=None))
        )
    result_df = running.with_running_aggregates(
        df, running.order_by_id("id"), **aggregates
    )
    assert collect_sorted_rows(result_df, "id", "high", "low") == expected


def test_as_of_join_never_matches_future_versions(spark):
    rng = random.Random(4)
    timestamps = [at(minute) for minute in range(0, 20_000, 1000)]
    versions = [
        (key, time, rng.random())
        for key in "ab"
        for time in rng.sample(timestamps[2:], 4)
    ]
    events = [
        (n, rng.choice([*"aaabc", None]), rng.choice([*timestamps, None]))
        for n in range(200)
    ]
    expected = []
    for row_id, key, time in events:
        candidates = [
            (t, value) for k, t, value in versions if k == key and time and t <= time
        ]
        expected.append((row_id, *max(candidates, default=(None, None))))
    joined_df = join_as_of(
        spark.createDataFrame(events, "n int, k string, t timestamp_ntz"),
        spark.createDataFrame(
            [*versions, ("a", None, 9.0)], "k string, since timestamp_ntz, v double"
        ),
        ["k"],
        "t",
        "since",
    )
    assert collect_sorted_rows(joined_df, "n", "since", "v") == expected


def test_percentiles_interpolate_like_numpy(spark):
    rng = random.Random(5)
    hot_key_values = [rng.randrange(-9, 40) / 4 for _ in range(500)]
    groups = {"one": [4.0], "two": [-1.5, 2.0], "hot": hot_key_values}
    counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    histogram_df = spark.createDataFrame(counts, "k string, v double, n long")
    assert_same_rows(
        collect_sorted_rows(
            exact_percentiles(histogram_df, ["k"], "v", "n", quantiles)
        ),
        [
            (key, *np.quantile(values, list(quantiles.values())))
            for key, values in groups.items()
        ],
    )


def test_chains_link_mutual_nearest_matches_across_many_steps(spark):
    rng = random.Random(6)
    last_step = 70
    tolerance = 3
    points = {("steady", step, 100 + step) for step in range(last_step + 1)}
    points |= {
        (key, rng.randint(0, last_step), rng.randrange(20)) for key in "ab" * 300
    }

    def find_nearest(key, step, value):
        candidates = [
            v
            for k, s, v in points
            if (k, s) == (key, step) and abs(v - value) <= tolerance
        ]
        return min(candidates, key=lambda v: (abs(v - value), v), default=None)

    links = {}
    for key, step, value in points:
        match = find_nearest(key, step + 1, value)
        if match is not None and find_nearest(key, step, match) == value:
            links[key, step, value] = (key, step + 1, match)
    expected_chains = []
    for head in points - set(links.values()):
        tail = head
        while tail in links:
            tail = links[tail]
        expected_chains.append((*head, *tail[1:]))

    df = spark.createDataFrame(sorted(points), "k string, step long, value long")
    matched_df = match_to_next_step(df, ["k"], tolerance)
    assert collect_sorted_rows(matched_df.drop("block")) == [
        (k, s, v, find_nearest(k, s + 1, v), (k, s, v) in links)
        for k, s, v in sorted(points)
    ]
    assert collect_sorted_rows(build_chains(matched_df, ["k"], last_step)) == sorted(
        expected_chains
    )
    assert ("steady", 0, 100, last_step, 100 + last_step) in expected_chains
