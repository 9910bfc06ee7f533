"""Test reconstruction of vehicle runs from calls without journey identifiers."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, to_date

from headsign.estimates import queries, sightings, vehicle_runs
from headsign.model.tables import BRONZE_CALLS, RESPONSES
from headsign.session import materialize
from headsign.sources.folder import DataFolder
from headsign.sources.journeys import read_journey_calls
from tests.builders import at, call, make_df, responses, timetable_body
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    query_sql_rows,
)

MINUTES_FROM_START = {"GARE": 0, "PARC": 8, "LAC": 15, "PORT": 25}
# A slower branch that shares all but one stop with the branch above.
DETOUR_MINUTES_FROM_START = {"GARE": 0, "PARC": 8, "MUSÉE": 19, "PORT": 34}


def build_upcoming_calls(
    start_minute, poll, stop_offsets=MINUTES_FROM_START, **overrides
):
    """Build the calls remaining at poll time for a vehicle departing at `start_minute`."""
    times = {code: start_minute + minutes for code, minutes in stop_offsets.items()}
    return [
        call(code, time, poll, **overrides)
        for code, time in times.items()
        if time >= poll
    ]


def learn_routes_from_branches(spark, *branches):
    body = timetable_body(
        *[build_upcoming_calls(500, 490, stop_offsets) for stop_offsets in branches]
    )
    return sightings.learn_routes(make_df(spark, RESPONSES, responses([body])))


def compute_bcubed_scores(labels):
    """Return B-cubed precision and recall for (true, predicted) cluster label pairs."""
    overlaps = Counter(labels)
    true_sizes, predicted_sizes = (Counter(pair[i] for pair in labels) for i in (0, 1))
    precision = sum(overlaps[pair] / predicted_sizes[pair[1]] for pair in labels) / len(
        labels
    )
    return precision, sum(
        overlaps[pair] / true_sizes[pair[0]] for pair in labels
    ) / len(labels)


def test_detects_delays_and_cancellations(spark):
    completed = build_upcoming_calls(-14, 0, is_real_time=False) + build_upcoming_calls(
        -10, 10
    )
    delayed = (
        build_upcoming_calls(8, 0, is_real_time=False)
        + build_upcoming_calls(9, 10)
        + build_upcoming_calls(11, 30)
    )
    cancelled = build_upcoming_calls(28, 0, is_real_time=False) + build_upcoming_calls(
        28, 10, is_real_time=False
    )
    # The line is missing from the poll at minute 20, which must not end its runs.
    edge_cases = [
        call("GARE", 25, 20, line_ref="Z"),
        call(None, 5),
        call("GARE", 5, None),
        *delayed,
    ]
    outliers = [call("LAC", 200, 10)]
    calls_df = make_df(
        spark, BRONZE_CALLS, completed + delayed + cancelled + edge_cases + outliers
    )

    runs_df = materialize(
        vehicle_runs.reconstruct(
            calls_df, learn_routes_from_branches(spark, MINUTES_FROM_START)
        ).runs()
    )
    columns = [
        "first_expected_end",
        "polls",
        "stop_count",
        "late_seconds",
        "seen_as_planned",
    ]
    assert collect_sorted_rows(runs_df, *columns, "call_count", "status") == [
        (None, None, None, None, None, 1, "unplaced"),
        (None, None, None, None, None, 2, "unplaced"),
        (at(10.5), 2, 2, 240.0, True, 3, "completed"),
        (at(32.5), 3, 4, 180.0, True, 16, "open"),
        (at(52.5), 2, 4, 0.0, True, 8, "cancelled"),
        (at(209.5), 1, 1, 0.0, False, 1, "stray"),
    ]
    punctuality_df = vehicle_runs.line_punctuality(runs_df)
    assert collect_sorted_rows(punctuality_df) == [
        ("A", at(0).date(), 3, 1, 1, 1, 1, 0.0, 240.0)
    ]


def test_assign_sightings_shuffles_calls_once(spark, monkeypatch):
    routes = learn_routes_from_branches(spark, MINUTES_FROM_START)
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(sightings, "materialize", materialize_spy)
    calls_df = make_df(
        spark,
        BRONZE_CALLS,
        build_upcoming_calls(1, 0)
        + build_upcoming_calls(2, 0)
        + build_upcoming_calls(9, 0),
    )
    visits_df = sightings.assign_sightings(calls_df, routes)
    assert collect_sorted_rows(visits_df.groupBy("value").count(), "count") == [
        (4,),
        (4,),
        (4,),
    ]
    grouping_plan = next(plan for plan in plans if "bunch" in plan)
    assert "is_real_time" in grouping_plan
    assert grouping_plan.count("Exchange hashpartitioning") == 1


def test_assign_sightings_shuffles_calls_twice_without_broadcast(spark, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    routes = learn_routes_from_branches(session, MINUTES_FROM_START)

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(sightings, "materialize", materialize_spy)
    calls_df = make_df(
        session,
        BRONZE_CALLS,
        build_upcoming_calls(1, 0) * 2 + build_upcoming_calls(9, 0),
    )
    visits_df = sightings.assign_sightings(calls_df, routes)
    assert collect_sorted_rows(
        visits_df.groupBy("value").agg(F.sum("calls").alias("n")), "n"
    ) == [(4,), (8,)]
    grouping_plan = next(plan for plan in plans if "bunch" in plan)
    # Expect one shuffle for the branches and two for the calls.
    assert grouping_plan.count("Exchange hashpartitioning") == 3


def test_tracks_runs_across_polls_on_overlapping_branches(spark):
    rng, calls = random.Random(0), []
    for run in range(40):
        start_minute = 7 * run
        stop_offsets = DETOUR_MINUTES_FROM_START if run % 2 else MINUTES_FROM_START
        for poll in range(max(start_minute // 10 * 10 - 30, 0), 320, 10):
            start_minute += rng.uniform(-0.2, 0.6)
            calls += build_upcoming_calls(
                start_minute, poll, stop_offsets, via=f"run {run}"
            )
    routes = learn_routes_from_branches(
        spark, MINUTES_FROM_START, DETOUR_MINUTES_FROM_START
    )
    reconstruction = vehicle_runs.reconstruct(
        make_df(spark, BRONZE_CALLS, calls), routes
    )
    labels = collect_sorted_rows(reconstruction.memberships(), "via", "run_id")
    assert len(labels) == len(calls) and all(run_id for _, run_id in labels)
    assert min(compute_bcubed_scores(labels)) >= 0.95


def test_sightings_match_ground_truth_on_held_out_day(spark, folders):
    responses_df = DataFolder(spark, folders["larger_sample"]).timetable.dropDuplicates(
        ["body"]
    )
    is_last_day = (
        to_date("received_at")
        == responses_df.agg(F.max(to_date("received_at"))).first()[0]
    )
    routes = sightings.learn_routes(responses_df.filter(~is_last_day))
    ground_truth_df = read_journey_calls(responses_df.filter(is_last_day)).withColumn(
        "time", sightings.time_at_stop()
    )

    predicted_df = sightings.assign_sightings(
        ground_truth_df.drop("response_id", "journey_no", "call_no"), routes
    )
    joined_df = ground_truth_df.join(
        predicted_df.filter(isnotnull("value")), list(sightings.VISIT)
    )
    rows = collect_sorted_rows(
        joined_df, "response_id", "journey_no", *sightings.SIGHTING
    )
    assert len(rows) >= 0.95 * ground_truth_df.count()
    precision, recall = compute_bcubed_scores([(row[:2], row[2:]) for row in rows])
    assert precision >= 0.95
    assert recall >= 0.9


def test_runs_account_for_all_input_calls(spark, folders):
    runs_df = materialize(queries.reconstruct_vehicle_runs(spark, folders["sample"]))
    expected_counts = query_sql_rows(
        folders["sample"], "SELECT line_ref, count(*) FROM raw_calls GROUP BY 1"
    )
    assert_same_rows(
        collect_sorted_rows(runs_df.groupBy("line_ref").sum("call_count")),
        expected_counts,
    )
    run_ids = collect_sorted_rows(runs_df.filter("status != 'unplaced'"), "run_id")
    assert len(run_ids) == len(set(run_ids) - {(None,)})

    daily_stats = queries.line_punctuality(spark, folders["sample"]).collect()
    assert all(
        row.runs == row.completed + row.cancelled + row.open for row in daily_stats
    )
    assert all(row.measured <= row.completed for row in daily_stats)
