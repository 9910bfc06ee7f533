"""Infer which calls in a poll belong to the same vehicle, since bronze stores no journey ID.

Complete journeys give the remaining travel time from each stop to the end of its route. Adding that
to a call's time estimates the vehicle's finish time, which is nearly the same for all of its calls.
Each poll's calls are clustered by finish time into *sightings*, one per vehicle.

Several branches may lead to the same destination. Calls at stops that identify a branch are
clustered first. Each call at a shared stop is then matched to the vehicle, on any branch, with the
nearest expected time at that stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_element_at,
    when,
)

from headsign.functions.missing import all_not_null
from headsign.functions.times import MICROS_PER_SECOND, epoch_micros, micros_between
from headsign.model.tables import ARRIVAL, DEPARTURE, POLL, ROUTE
from headsign.operators.batches import get_next_batch_times
from headsign.operators.tracking import match_to_next_step
from headsign.session import materialize
from headsign.sources.journeys import read_journeys

# Calls with a larger gap between their finish times belong to different vehicles.
SAME_VEHICLE_SECONDS = 150
# Maximum change in a run's finish time between consecutive polls.
MAX_DRIFT_SECONDS = 600
# A stop identifies a branch if more than this share of its journeys take that branch.
DOMINANT_BRANCH_SHARE = 0.7
BRANCH = (*ROUTE, "branch")
# Grouping key that deduplicates calls into visits.
VISIT = (*ROUTE, "stop_code", POLL, "time")
# Key of one vehicle in one poll. ``value`` is its finish time in epoch microseconds.
SIGHTING = (*BRANCH, POLL, "value")


def learn_routes(responses: DataFrame) -> DataFrame:
    """Compute the ``journeys`` count and median ``micros_to_go`` per route, ``branch`` and stop.

    A branch is identified by its last stop before the destination, or "" if it has only one stop.
    """
    stop_codes = array_compact("calls.stop_code")
    calls = read_journeys(
        responses, ["stop_code", "destination_name", ARRIVAL, DEPARTURE]
    ).select(
        "line_ref",
        "direction_ref",
        coalesce(try_element_at(stop_codes, lit(-2)), lit("")).alias("branch"),
        try_element_at("calls", lit(-1)).alias("last"),
        inline("calls"),
    )
    remaining_micros = micros_between(
        time_at_stop(), coalesce(f"last.{ARRIVAL}", f"last.{DEPARTURE}")
    )
    return materialize(
        calls.filter(all_not_null([*ROUTE, "stop_code"]) & (remaining_micros >= 0))
        .groupBy(*BRANCH, "stop_code")
        .agg(
            count("*").alias("journeys"),
            percentile_approx(remaining_micros, 0.5).alias("micros_to_go"),
        )
    )


def assign_sightings(calls: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each ``VISIT`` with its ``calls`` count and its vehicle's ``branch`` and ``value``.

    The last two are null if the visit has no time or poll, or ``routes`` lacks its route or stop.
    """
    # The aggregation and the finish time clustering share one shuffle by route and poll. Join first,
    # because the join would discard that partitioning once the lookup is too large to broadcast.
    visit_counts = (
        calls.select(
            *ROUTE, "stop_code", POLL, time_at_stop().alias("time"), "is_real_time"
        )
        .join(_most_common_branches(routes), [*ROUTE, "stop_code"], "left")
        .repartition(*ROUTE, POLL)
        .groupBy(*VISIT, "branch", "micros_to_go", "telling")
        .agg(bool_or("is_real_time").alias("tracked"), count("*").alias("calls"))
    )
    is_assignable = all_not_null([POLL, "time", "branch"])
    clustered = _group_by_finish_time(
        visit_counts.withColumn("told", is_assignable & col("telling")), "told"
    )
    finish_time = when(col("told"), col("value")).alias("value")
    visits = materialize(clustered.select(*visit_counts.columns, finish_time))
    branch_visits = visits.filter(is_assignable & col("telling"))

    shared_visits = visits.filter(is_assignable & ~col("telling")).drop("value")
    candidates = materialize(
        branch_visits.select(*SIGHTING)
        .distinct()
        .join(
            routes.join(shared_visits, [*ROUTE, "stop_code"], "left_semi"), list(BRANCH)
        )
    )
    nearest = _with_nearest_sighting(shared_visits, candidates, SAME_VEHICLE_SECONDS)
    matched = nearest.filter(isnotnull("due")).withColumns(
        {name: col("due")[name] for name in ("branch", "value")}
    )

    # If a vehicle has only shared stops left, carry its branch forward from the previous poll.
    prev_candidates = candidates.join(
        get_next_batch_times(visits, POLL), POLL
    ).withColumn(POLL, col("next_time"))
    unmatched = _with_nearest_sighting(
        nearest.filter(isnull("due")).drop("due"), prev_candidates, MAX_DRIFT_SECONDS
    )
    unmatched = unmatched.withColumns(
        {name: coalesce(col("due")[name], name) for name in ("branch", "micros_to_go")}
    )

    unplaced = visits.filter(~is_assignable).withColumns(
        {"branch": lit(None), "value": lit(None)}
    )
    columns = [*VISIT, "tracked", "calls", "branch", "value"]
    branch_visits, matched, unmatched, unplaced = (
        df.select(columns)
        for df in (branch_visits, matched, _group_by_finish_time(unmatched), unplaced)
    )
    return branch_visits.union(materialize(matched.union(unmatched).union(unplaced)))


def time_at_stop() -> Column:
    return coalesce(ARRIVAL, DEPARTURE)


def _most_common_branches(routes: DataFrame) -> DataFrame:
    """Return the most common branch per route and stop, flagged ``telling`` if it is dominant."""
    sort_key = struct(col("branch") != "", "journeys", "branch", "micros_to_go")
    stop_stats = routes.groupBy(*ROUTE, "stop_code").agg(
        F.max(sort_key).alias("usual"), F.sum("journeys").alias("journeys")
    )
    is_dominant = (
        col("usual.journeys") > DOMINANT_BRANCH_SHARE * col("journeys")
    ).alias("telling")
    top_branches = stop_stats.select(
        *ROUTE, "stop_code", "usual.branch", "usual.micros_to_go", is_dominant
    )
    return materialize(top_branches)


def _group_by_finish_time(visits: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each visit's vehicle finish time as ``value``, per branch, poll and ``partition_cols``.

    Bunched vehicles fall into one cluster. They stay in order and the last has passed the fewest
    stops, so a cluster is split by ranking each stop's visits from latest to earliest.
    """
    max_gap_micros = SAME_VEHICLE_SECONDS * MICROS_PER_SECOND
    finish_time = epoch_micros("time") + col("micros_to_go")
    # Every window's partition key includes the branch and poll, so they share one shuffle.
    finish_window = Window.partitionBy(*BRANCH, POLL, *partition_cols).orderBy("finish")
    cluster_keys = [*BRANCH, POLL, *partition_cols, "bunch"]
    stop_window = Window.partitionBy(*cluster_keys, "stop_code").orderBy(desc("finish"))
    # Use the call nearest the destination, as it depends least on the learned travel times.
    vehicle_window = Window.partitionBy(*cluster_keys, "place").orderBy(
        "micros_to_go", "finish"
    )
    return (
        visits.withColumn("finish", finish_time)
        .withColumn(
            "after_gap",
            col("finish") - lag("finish").over(finish_window) > max_gap_micros,
        )
        .withColumn("bunch", count_if("after_gap").over(finish_window))
        .withColumn("place", row_number().over(stop_window))
        .withColumn("value", first("finish").over(vehicle_window))
    )


def _with_nearest_sighting(
    visits: DataFrame, candidates: DataFrame, seconds: int
) -> DataFrame:
    """Add ``due``, the sighting nearest in time at each visit's stop, if within ``seconds``."""
    join_keys = [*ROUTE, "stop_code", POLL]
    expected_times = (
        candidates.filter(isnotnull(POLL))
        .groupBy(*join_keys, (col("value") - col("micros_to_go")).alias("match"))
        .agg(F.max(struct("journeys", "branch", "value", "micros_to_go")).alias("due"))
    )
    visit_points = visits.withColumns({"step": lit(0), "value": epoch_micros("time")})
    candidate_points = expected_times.select(
        *join_keys, lit(1).alias("step"), col("match").alias("value")
    )
    points = visit_points.unionByName(candidate_points, allowMissingColumns=True)
    nearest = match_to_next_step(points, join_keys, seconds * MICROS_PER_SECOND).filter(
        "step = 0"
    )
    joined = nearest.join(expected_times, [*join_keys, "match"], "left")
    return materialize(joined.select(*visits.columns, "due"))
