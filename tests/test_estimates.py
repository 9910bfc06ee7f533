"""Validate sketches against exact results and evaluate models on holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    lit,
    make_dt_interval,
    when,
)

from headsign.catalog import all_queries
from headsign.estimates import profiles, queries, revision_risk, sketches
from headsign.estimates.run_times import RunTimeModel
from headsign.model.tables import CALL_KEY, DEPARTURE, DIM_STOPS, POLL
from headsign.operators.membership import build_bloom_filter, probe_bloom_filter
from headsign.sources.folder import DataFolder
from tests.builders import at, make_df, stop
from tests.compare import assert_same_rows, collect_sorted_rows, query_sql_rows

CALL_KEY_SQL = ", ".join(CALL_KEY)
SAMPLE_DATASETS = ("sample", "larger_sample")


@pytest.fixture(params=[*SAMPLE_DATASETS, "awkward"])
def name(request):
    return request.param


@pytest.fixture
def folder(folders, name):
    return folders[name]


def test_distinct_calls_are_within_five_percent(spark, folder):
    calls = query_sql_rows(
        folder,
        f"SELECT {POLL}::DATE, {CALL_KEY_SQL} FROM raw_calls WHERE {POLL} IS NOT NULL",
    )
    estimates = collect_sorted_rows(queries.approx_distinct_calls(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        Counter(row[0] for row in calls).items()
    )
    for day, _, approx_daily, approx_cumulative in estimates:
        exact_daily = len({row[1:] for row in calls if row[0] == day})
        exact_cumulative = len({row[1:] for row in calls if row[0] <= day})
        assert (approx_daily, approx_cumulative) == pytest.approx(
            (exact_daily, exact_cumulative), rel=0.05, abs=2
        )


def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, folder):
    lead_times = dict(
        query_sql_rows(
            folder,
            f"""SELECT line_ref, list(floor(epoch({DEPARTURE} - {POLL})))
            FROM clean_calls GROUP BY 1""",
        )
    )
    estimates = collect_sorted_rows(queries.approx_lead_time_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        ref: len(samples) for ref, samples in lead_times.items()
    }
    for ref, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in lead_times[ref]
            assert (
                sum(lead < value for lead in lead_times[ref])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(lead <= value for lead in lead_times[ref])
                >= (quantile - 0.005) * count - 1
            )


def test_frequent_stops_match_exact_top_counts(spark, folder):
    counts = Counter(
        code for (code,) in query_sql_rows(folder, "SELECT stop_code FROM raw_calls")
    )
    del counts[None]
    top_stops = collect_sorted_rows(queries.approx_frequent_stops(spark, folder))
    assert [row[0] for row in top_stops] == list(range(1, min(20, len(counts)) + 1))
    assert top_stops == sorted(top_stops, key=lambda row: (-row[2], row[1]))
    expected = [(count, count) for _, count in counts.most_common(20)]
    assert [(counts[code], estimate) for _, code, estimate in top_stops] == expected


def test_frequent_stops_returns_full_top_k_on_sketch_overflow(spark):
    code = when(col("id") % 3 == 0, "HUB").otherwise(expr("string(id div 6)"))
    calls_df = spark.range(30_000).select(code.alias("stop_code"))
    top_stops = collect_sorted_rows(sketches.frequent_stops(calls_df, tracked=100))
    assert len({row[1] for row in top_stops}) == 20
    assert top_stops[0][1] == "HUB"
    assert [row[2] for row in top_stops] == [10_000] + [4] * 19


def test_bands_widen_for_long_lead_times(spark):
    minutes = explode(lit([0, 5, 69, 70, 139, 140, 280, 1440])).alias("minutes")
    lead_times_df = spark.range(1).select(minutes)
    bands = collect_sorted_rows(
        lead_times_df.select(revision_risk.lead_band(col("minutes") * 60))
    )
    assert [band for (band,) in bands] == [0, 1, 13, 14, 14, 15, 16, 18]


def test_kmeans_runs_until_convergence(spark):
    points_df = spark.range(60, numPartitions=1).select(
        array(F.pow("id", 2)).alias("point")
    )
    features_df = points_df.select(array_to_vector("point").alias("features"))
    low_limit_model, high_limit_model = (
        profiles.fit_until_settled(features_df, 3, 0, limit) for limit in (1, 400)
    )
    assert low_limit_model.summary.numIter == high_limit_model.summary.numIter > 1


def test_approx_seen_calls_has_no_false_negatives(spark, folder):
    complete_calls = query_sql_rows(
        folder,
        f"SELECT id, {POLL}, {CALL_KEY_SQL} FROM raw_calls WHERE COLUMNS(* EXCLUDE via) IS NOT NULL",
    )
    latest_poll = max(row[1] for row in complete_calls)
    previous_keys = {row[2:] for row in complete_calls if row[1] < latest_poll}
    seen_by_id = {
        row[0]: row[2:] in previous_keys
        for row in complete_calls
        if row[1] == latest_poll
    }
    flags = collect_sorted_rows(
        queries.approx_seen_calls(spark, folder), "id", "maybe_seen"
    )
    assert [call_id for call_id, _ in flags] == sorted(seen_by_id)
    assert all(flag for call_id, flag in flags if seen_by_id[call_id])
    false_positive_flags = [flag for call_id, flag in flags if not seen_by_id[call_id]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_uses_two_bytes_per_key_with_under_one_percent_false_positives(
    spark,
):
    bloom_filter_df = build_bloom_filter(spark.range(100_000), ["id"])
    probed_df = probe_bloom_filter(spark.range(200_000), ["id"], bloom_filter_df, "hit")
    hit_rates_df = probed_df.groupBy(col("id") < 100_000).agg(
        avg(col("hit").cast("int"))
    )
    assert collect_sorted_rows(hit_rates_df) == [
        (False, pytest.approx(0.005, abs=0.004)),
        (True, 1.0),
    ]
    assert 8 * bloom_filter_df.count() < 2.3 * 100_000


def test_run_time_model_beats_median_baseline_on_holdout_day(spark, folder, name):
    examples = query_sql_rows(
        folder,
        f"""SELECT DISTINCT line_ref, from_stop, to_stop, departure_time, run_seconds,
          departure_time >= (SELECT max({POLL})::DATE FROM landed_calls)
        FROM hops WHERE line_ref IS NOT NULL AND run_seconds > 0 AND run_seconds < 3600""",
    )
    scored = collect_sorted_rows(queries.run_time_model(spark, folder))
    assert_same_rows(
        [row[:5] for row in scored], [row[:5] for row in examples if row[5]]
    )
    assert all(0 < row[5] < math.inf for row in scored)
    if name in SAMPLE_DATASETS:
        actual, predicted = np.array([row[4:] for row in scored]).T
        median = np.median([row[4] for row in examples if not row[5]])
        assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - median).mean()


def test_run_time_model_falls_back_for_unseen_lines_segments_and_stops(spark):
    latitudes = {"A": 0.0, "B": 0.01, "C": 0.05, "D": 0.07}
    stops_df = make_df(
        spark, DIM_STOPS, [stop(c, c, latitude=value) for c, value in latitudes.items()]
    )
    schema = "line_ref string, from_stop string, to_stop string, departure_time timestamp_ntz"
    train_hops = [("1", "A", "B", at(0), 100.0), ("1", "B", "C", at(0), 400.0)]
    model = RunTimeModel.fit(
        spark.createDataFrame(train_hops, f"{schema}, run_seconds double"), stops_df
    )
    test_hops = [
        ("1", "A", "B"),
        ("2", "C", "B"),
        ("3", "C", "D"),
        ("4", "C", "NOWHERE"),
    ]
    test_df = spark.createDataFrame([(*hop, at(600)) for hop in test_hops], schema)
    predicted = [
        row[-1] for row in collect_sorted_rows(model.predict(test_df, stops_df))
    ]
    assert predicted == pytest.approx([100, 400, 200, 100], rel=0.01)


def test_revision_risk_beats_base_rate_on_holdout_day(spark, folder, name):
    examples = query_sql_rows(
        folder,
        f"""SELECT id, NOT EXISTS (
            FROM predictions p
            WHERE p.poll = next_poll AND p.departure = {DEPARTURE} AND p.stop_code = c.stop_code
              AND p.line_ref = c.line_ref AND p.direction_ref = c.direction_ref
              AND p.destination_name = c.destination_name),
          {POLL}::DATE = max({POLL}::DATE) OVER ()
        FROM clean_calls c JOIN close_polls ON poll = {POLL} WHERE next_poll <= {DEPARTURE}""",
    )
    scored = collect_sorted_rows(queries.revision_risk_model(spark, folder))
    assert [row[:2] for row in scored] == sorted(row[:2] for row in examples if row[2])
    assert all(0 <= row[2] <= 1 for row in scored)
    if name in SAMPLE_DATASETS:
        _, revised, probability = np.array(scored).T
        base_rate = np.mean([row[1] for row in examples if not row[2]])
        assert np.mean((revised - probability) ** 2) <= 0.9 * np.mean(
            (revised - base_rate) ** 2
        )


def test_revision_risk_has_no_leakage_from_later_polls(spark, folders):
    calls_df = DataFolder(spark, folders["sample"]).calls
    is_latest_poll = col(POLL) == calls_df.agg(F.max(POLL)).scalar()
    delay = make_dt_interval(secs=is_latest_poll.cast("int"))
    delayed_df = calls_df.withColumn(DEPARTURE, col(DEPARTURE) + delay)
    before, after = (
        collect_sorted_rows(revision_risk.predict_last_day(df))
        for df in (calls_df, delayed_df)
    )
    assert [row[1] for row in before] != [row[1] for row in after]
    assert [row[::2] for row in before] == [row[::2] for row in after]


def test_stop_clusters_converge_with_low_inertia(spark, folder, name):
    counts = defaultdict(lambda: np.zeros(24))
    for code, hour in query_sql_rows(
        folder, f"SELECT stop_code, hour({DEPARTURE}) FROM silver_calls"
    ):
        counts[code][hour] += 1
    codes, call_counts, labels, distances = zip(
        *collect_sorted_rows(queries.stop_profile_clusters(spark, folder))
    )
    assert dict(zip(codes, call_counts)) == {
        code: hourly_counts.sum() for code, hourly_counts in counts.items()
    }
    assert set(labels) <= {0, 1, 2, 3}

    profiles = np.array([counts[code] / counts[code].sum() for code in codes])
    centroids = {
        label: profiles[np.array(labels) == label].mean(axis=0) for label in set(labels)
    }
    assigned_distances = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert distances == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.95
    if name in SAMPLE_DATASETS:
        assert (assigned_distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_empty_input_returns_no_estimates(spark, folders):
    for query in all_queries().values():
        if query.__module__ == queries.__name__:
            assert query(spark, folders["empty"]).isEmpty()
