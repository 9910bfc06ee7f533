"""Prediction quality metrics: real-time coverage and revisions between polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, to_date, when

from headsign.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    minutes,
)
from headsign.model.rules import MAX_POLL_GAP_MINUTES, clean_calls, distinct_calls
from headsign.model.tables import CALL_KEY, DEPARTURE, POLL, POLL_DATE, ROUTE
from headsign.operators.batches import sessionize_batches
from headsign.operators.tracking import build_chains, match_to_next_step
from headsign.session import materialize_measured

NEAR_MINUTES, FAR_MINUTES = 10, 30
MAX_REVISION_SECONDS = 300
SERVICE = ("stop_code", *ROUTE)


def realtime_coverage(calls: DataFrame) -> DataFrame:
    """Compute the share of real-time predictions per line, day and lead-time bucket."""
    lead_time = col(DEPARTURE) - col(POLL)
    is_near = lead_time < minutes(NEAR_MINUTES)
    is_far = lead_time >= minutes(FAR_MINUTES)

    def realtime_share(condition: Column) -> Column:
        return avg(when(condition, col("is_real_time").cast("int")))

    upcoming_calls = clean_calls(calls).filter(col(DEPARTURE) >= col(POLL))
    return (
        distinct_calls(upcoming_calls.select(*CALL_KEY, POLL))
        .groupBy("line_ref", to_date(POLL).alias(POLL_DATE))
        .agg(
            count("*").alias("call_count"),
            realtime_share(lit(True)).alias("share_all"),
            realtime_share(is_near).alias("share_near"),
            realtime_share(~is_near & ~is_far).alias("share_mid"),
            realtime_share(is_far).alias("share_far"),
        )
    )


def poll_series(calls: DataFrame) -> tuple[DataFrame, int]:
    """Sessionize polls, returning each poll's ``series`` and ``step`` and the overall max step."""
    sessionized = sessionize_batches(calls, POLL, minutes(MAX_POLL_GAP_MINUTES))
    polls, metrics = materialize_measured(sessionized, last_step=F.max("step"))
    return polls, metrics["last_step"] or 0


def prediction_revisions(calls: DataFrame) -> DataFrame:
    """Compute per-line revision counts and shifts, in seconds, between consecutive polls."""
    cleaned = clean_calls(calls)
    polls, _ = poll_series(cleaned)
    steps_with_successor = polls.select("series", (col("step") - 1).alias("step"))
    shift_seconds = (col("match") - col("value")) / MICROS_PER_SECOND
    return (
        _match_predictions(cleaned, polls)
        .join(steps_with_successor, ["series", "step"], "left_semi")
        .groupBy("line_ref")
        .agg(
            count("*").alias("considered"),
            count("match").alias("matched"),
            count_if(shift_seconds != 0).alias("revised"),
            avg(shift_seconds).alias("mean_shift"),
            F.max(F.abs(shift_seconds)).alias("max_abs_shift"),
        )
    )


def prediction_chains(calls: DataFrame) -> DataFrame:
    """Track each departure across revisions and compute its total drift in seconds.

    There is no journey id, so two predictions in consecutive polls are treated as the same
    departure if they are mutual nearest neighbours.
    """
    cleaned = clean_calls(calls)
    polls, max_step = poll_series(cleaned)
    matched = _match_predictions(cleaned, polls)
    chains = build_chains(
        matched.withColumns({"first_poll": col(POLL), "last_poll": col(POLL)}),
        [*SERVICE, "series"],
        max_step,
        first_poll=F.min("first_poll"),
        last_poll=F.max("last_poll"),
    )
    return chains.select(
        *SERVICE,
        "first_poll",
        from_epoch_micros("first_value").alias("first_departure"),
        "last_poll",
        from_epoch_micros("last_value").alias("last_departure"),
        (col("last_step") - col("first_step") + 1).alias("polls"),
        ((col("last_value") - col("first_value")) / MICROS_PER_SECOND).alias(
            "drift_seconds"
        ),
    )


def _match_predictions(cleaned: DataFrame, polls: DataFrame) -> DataFrame:
    predictions = cleaned.select(
        *SERVICE, POLL, epoch_micros(DEPARTURE).alias("value")
    ).distinct()
    tolerance = MAX_REVISION_SECONDS * MICROS_PER_SECOND
    return match_to_next_step(
        predictions.join(polls, POLL), [*SERVICE, "series"], tolerance
    )
