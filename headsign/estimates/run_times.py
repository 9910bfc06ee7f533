"""Predict the run time between consecutive stops.

The model multiplies a segment's baseline run time by an hour-of-day factor. Both are medians,
because the goal is to minimise absolute error and incidents give run times a long tail. If a line
has no history on a segment, the model falls back to the average across lines and directions on that
segment. For an unseen segment, it falls back to a power law fitted on distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_intercept,
    regr_slope,
    to_date,
    zeroifnull,
)

from headsign.analytics.journeys import SEGMENT, with_segment_distance
from headsign.model.feeds import TIMETABLE
from headsign.model.tables import POLL
from headsign.session import run_in_parallel, materialize
from headsign.sources.journeys import MAX_RUN_SECONDS, get_plausible_hops, read_journeys
from headsign.sources.responses import parse_poll_times

LINE_SEGMENT = ["line_ref", *SEGMENT]
DEFAULT_RUN_TIME_SECONDS = 120


@dataclass(frozen=True)
class RunTimeModel:
    """Fitted lookup tables and coefficients. All times are in log-seconds."""

    segments: DataFrame
    hours: DataFrame
    intercept: float
    slope: float
    typical: float

    @classmethod
    def fit(cls, examples: DataFrame, stops: DataFrame) -> RunTimeModel:
        """Fit the model on hops with a line, two stops, ``departure_time`` and ``run_seconds``."""
        log_run_time = log("run_seconds")
        segment_medians = examples.groupBy(LINE_SEGMENT).agg(
            _median(log_run_time).alias("own_time")
        )
        segments = materialize(with_segment_distance(segment_medians, stops, "left"))
        hour_effects = (
            examples.join(segments, LINE_SEGMENT)
            .groupBy(hour("departure_time").alias("hour"))
            .agg(_median(log_run_time - col("own_time")).alias("hour_effect"))
        )
        global_median = coalesce(
            _median("own_time"), lit(math.log(DEFAULT_RUN_TIME_SECONDS))
        )
        coefficients = segments.agg(
            coalesce(regr_intercept("own_time", log1p("metres")), global_median),
            zeroifnull(regr_slope("own_time", log1p("metres"))),
            global_median,
        )
        return cls(segments.drop("metres"), hour_effects, *coefficients.first())

    def predict(self, hops: DataFrame, stops: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, using only each hop's line, stops and departure time."""
        endpoints = {"one_end": least(*SEGMENT), "other_end": greatest(*SEGMENT)}
        by_endpoints = self.segments.withColumns(endpoints).groupBy(*endpoints)
        segment_averages = by_endpoints.agg(avg("own_time").alias("shared"))
        distance_estimate = self.intercept + self.slope * log1p("metres")
        baseline = coalesce("own_time", "shared", distance_estimate, lit(self.typical))
        seconds = exp(baseline + zeroifnull("hour_effect"))
        clamped_seconds = least(greatest(seconds, lit(1)), lit(MAX_RUN_SECONDS))
        return (
            with_segment_distance(hops, stops, "left")
            .withColumns({**endpoints, "hour": hour("departure_time")})
            .join(self.segments, LINE_SEGMENT, "left")
            .join(segment_averages, list(endpoints), "left")
            .join(self.hours, "hour", "left")
            .select(*hops.columns, clamped_seconds.alias("predicted_seconds"))
        )


def predict_newest_day(responses: DataFrame, stops: DataFrame) -> DataFrame:
    """Fit on hops that depart before the latest poll date, and predict the remaining hops."""
    journeys = read_journeys(responses)
    hops = get_plausible_hops(journeys).filter(isnotnull("line_ref"))
    examples, (latest_date,) = run_in_parallel(
        responses.sparkSession,
        lambda: materialize(
            hops.select(*LINE_SEGMENT, "departure_time", "run_seconds").distinct()
        ),
        lambda: parse_poll_times(responses, TIMETABLE)
        .records.agg(F.max(to_date(POLL)))
        .first(),
    )
    is_holdout = to_date("departure_time") >= lit(latest_date)
    model = RunTimeModel.fit(examples.filter(~is_holdout), stops)
    return model.predict(examples.filter(is_holdout), stops)


def _median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5, 1_000)
