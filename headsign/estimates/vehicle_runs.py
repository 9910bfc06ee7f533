"""Reconstruct vehicle runs from calls by linking sightings across consecutive polls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    md5,
    min_by,
    row_number,
    size,
    struct,
    to_date,
    to_json,
    when,
)

from headsign.analytics.predictions import poll_series
from headsign.estimates.sightings import (
    BRANCH,
    MAX_DRIFT_SECONDS,
    SIGHTING,
    VISIT,
    assign_sightings,
    time_at_stop,
)
from headsign.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    seconds,
)
from headsign.model.tables import POLL, ROUTE
from headsign.operators.tracking import build_chains, match_to_next_step
from headsign.session import run_in_parallel, materialize

# A run that drops out of the feed this close to its expected end counts as having finished early.
EARLY_FINISH_SECONDS = 120
# Maximum delay against the scheduled end for a run to count as on time.
ON_TIME_SECONDS = 180
COMPLETED = "completed"
CANCELLED = "cancelled"
OPEN = "open"
STRAY = "stray"
UNPLACED = "unplaced"


@dataclass(frozen=True)
class Reconstruction:
    """The input ``calls``, their ``visits`` with assigned sightings, and the sighting ``chains``."""

    calls: DataFrame
    visits: DataFrame
    chains: DataFrame

    def runs(self) -> DataFrame:
        """Return one row per run, with its ``run_id``, ``call_count``, delay and ``status``.

        ``late_seconds`` is the change in expected end time from the first prediction to the last.
        ``seen_as_planned`` means the vehicle was initially untracked, so its first prediction was
        the scheduled time. A run is "completed" if it was due to end by the route's next poll,
        "cancelled" if it was not but is missing from that poll, and "open" if the poll series
        ended first. A run that disappears after one stop in one poll is "stray", as it is more
        likely a bad timestamp than a real vehicle.

        Calls not assigned to any run are counted in one extra "unplaced" row per route, so
        ``call_count`` sums to the total number of calls.
        """
        is_singleton = (col("stop_count") == 1) & (
            col("first_step") == col("last_step")
        )
        has_ended = col("last_call") <= col("next_poll") + seconds(EARLY_FINISH_SECONDS)
        status = (
            when(isnull("next_poll"), OPEN)
            .when(has_ended, COMPLETED)
            .when(is_singleton, STRAY)
        )
        delay_micros = col("last_value") - col("first_value")
        runs = self.chains.select(
            "run_id",
            *BRANCH,
            "first_poll",
            "last_poll",
            (col("last_step") - col("first_step") + 1).alias("polls"),
            "stop_count",
            "call_count",
            from_epoch_micros("first_value").alias("first_expected_end"),
            from_epoch_micros("last_value").alias("last_expected_end"),
            (delay_micros / MICROS_PER_SECOND).alias("late_seconds"),
            col("tracked").eqNullSafe(False).alias("seen_as_planned"),
            status.otherwise(CANCELLED).alias("status"),
        )
        unplaced = (
            self.visits.filter(isnull("value"))
            .groupBy(*ROUTE)
            .agg(F.sum("calls").alias("call_count"), lit(UNPLACED).alias("status"))
        )
        return runs.unionByName(unplaced, allowMissingColumns=True)

    def memberships(self) -> DataFrame:
        """Return every call with its ``run_id``, which is null for unplaced calls."""
        run_sightings = self.chains.select("run_id", *BRANCH, inline("sightings"))
        run_visits = self.visits.join(run_sightings, list(SIGHTING)).select(
            *VISIT, "run_id"
        )
        timed_calls = self.calls.withColumn("time", time_at_stop())
        return timed_calls.join(run_visits, list(VISIT), "left").select(
            *self.calls.columns, "run_id"
        )


def reconstruct(calls: DataFrame, routes: DataFrame) -> Reconstruction:
    """Track each vehicle across polls by matching sightings on the nearest finish time."""
    (polls, last_step), visits = run_in_parallel(
        calls.sparkSession,
        lambda: poll_series(calls),
        lambda: assign_sightings(calls, routes),
    )
    sightings = materialize(
        visits.filter(isnotnull("value"))
        .groupBy(*SIGHTING)
        .agg(
            F.max("time").alias("last_call"),
            # A vehicle has few stops, and a distinct count would shuffle every visit twice.
            size(collect_set("stop_code")).cast("bigint").alias("stop_count"),
            F.sum("calls").alias("call_count"),
            bool_or("tracked").alias("tracked"),
        )
    )
    # Number only the polls that contain the route, so a feed gap doesn't mark all its runs cancelled.
    series_window = Window.partitionBy(*ROUTE, "series").orderBy(POLL)
    route_polls = (
        sightings.select(*ROUTE, POLL)
        .distinct()
        .join(polls, POLL)
        .withColumn("step", row_number().over(series_window) - 1)
        .withColumn("next_poll", lead(POLL).over(series_window))
    )
    partition_cols = [*BRANCH, "series"]
    matched = match_to_next_step(
        sightings.join(route_polls, [*ROUTE, POLL]),
        partition_cols,
        MAX_DRIFT_SECONDS * MICROS_PER_SECOND,
    )
    initial_sightings = array(struct(POLL, "value"))
    chains = build_chains(
        matched.withColumns(
            {
                "first_poll": col(POLL),
                "last_poll": col(POLL),
                "sightings": initial_sightings,
            }
        ),
        partition_cols,
        last_step,
        first_poll=F.min("first_poll"),
        last_poll=F.max("last_poll"),
        next_poll=max_by("next_poll", "last_step"),
        last_call=max_by("last_call", "last_step"),
        stop_count=F.max("stop_count"),
        call_count=F.sum("call_count"),
        tracked=min_by("tracked", "first_step"),
        sightings=flatten(collect_list("sightings")),
    )
    first_sighting = struct(
        *BRANCH, epoch_micros("first_poll").alias("poll"), "first_value"
    )
    run_id = md5(to_json(first_sighting))
    return Reconstruction(calls, visits, chains.withColumn("run_id", run_id))


def line_punctuality(runs: DataFrame) -> DataFrame:
    """Aggregate run counts by status and on-time performance per line and day.

    A run is ``measured`` if it is ``seen_as_planned``, appears in multiple polls and is completed.
    """
    status = col("status")
    is_measured = col("seen_as_planned") & (col("polls") > 1) & (status == COMPLETED)
    delay_seconds = when(is_measured, col("late_seconds"))
    valid_runs = runs.filter(status.isin(COMPLETED, CANCELLED, OPEN))
    return valid_runs.groupBy(
        "line_ref", to_date("first_expected_end").alias("run_date")
    ).agg(
        count("*").alias("runs"),
        *[
            count_if(status == name).alias(name)
            for name in (COMPLETED, CANCELLED, OPEN)
        ],
        count(delay_seconds).alias("measured"),
        avg((delay_seconds <= ON_TIME_SECONDS).cast("int")).alias("on_time_share"),
        avg(delay_seconds).alias("mean_late_seconds"),
    )
