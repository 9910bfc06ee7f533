"""Predict which calls will be revised or dropped in the next poll.

The model is a hierarchy of revision rate tables. Each level adds features to its parent, and its
rates are smoothed towards the parent's, more strongly when there are few examples. A busy line
therefore gets its own rates, while a new or low-volume line falls back to the network-wide rates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    log2,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from headsign.analytics.predictions import SERVICE
from headsign.functions.times import minutes, seconds_between
from headsign.model.rules import MAX_POLL_GAP_MINUTES, clean_calls
from headsign.model.tables import DEPARTURE, POLL
from headsign.operators.batches import get_next_batch_times
from headsign.session import materialize, materialize_measured

FEATURE_LEVELS = (["is_real_time"], ["lead_band"], ["held_before"], ["line_ref"])
# Weight of the parent level's rate, as a pseudo-count of examples.
PRIOR_WEIGHT = 20
# The first EVEN_LEAD_BANDS lead time bands have a fixed width; later bands grow by a factor of two.
LEAD_BAND_SECONDS, EVEN_LEAD_BANDS = 300, 14


@dataclass(frozen=True)
class RevisionRiskModel:
    """Counts of ``examples`` and ``revisions`` for each combination of feature values."""

    counts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> RevisionRiskModel:
        """Fit the model on the output of :func:`labelled_predictions`."""
        features = [name for level in FEATURE_LEVELS for name in level]
        counts = examples.groupBy(features).agg(
            F.sum("copies").alias("examples"),
            F.sum(col("copies") * col("revised").cast("int")).alias("revisions"),
        )
        return cls(materialize(counts))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add the revision ``probability`` to ``calls``, which must have the feature columns."""
        scored = calls.withColumn("probability", lit(0.5))
        features = []
        smoothed_rate = (
            zeroifnull("revisions") + PRIOR_WEIGHT * col("probability")
        ) / (zeroifnull("examples") + PRIOR_WEIGHT)
        for level in FEATURE_LEVELS:
            features = [*features, *level]
            level_counts = self.counts.groupBy(features).agg(
                F.sum("examples").alias("examples"),
                F.sum("revisions").alias("revisions"),
            )
            joined = scored.join(level_counts, features, "left")
            scored = joined.select(*calls.columns, smoothed_rate.alias("probability"))
        return scored


def lead_band(lead_seconds: Column) -> Column:
    """Return the band index for a lead time."""
    linear_band = lead_seconds / LEAD_BAND_SECONDS
    log_band = EVEN_LEAD_BANDS + log2(linear_band / EVEN_LEAD_BANDS)
    return floor(when(linear_band < EVEN_LEAD_BANDS, linear_band).otherwise(log_band))


def labelled_predictions(cleaned_calls: DataFrame) -> DataFrame:
    """Build features and a ``revised`` label for each distinct prediction the next poll can verify.

    ``copies`` is the number of calls per prediction. Features use no data from later polls.
    """
    poll_window = Window.partitionBy(*SERVICE, DEPARTURE).orderBy(POLL)
    next_time = col("next_time")
    call_counts = create_map(lit(True), col("tracked"), lit(False), col("untracked"))
    return (
        cleaned_calls.groupBy(*SERVICE, DEPARTURE, POLL)
        .agg(
            count_if("is_real_time").alias("tracked"),
            count_if(~col("is_real_time")).alias("untracked"),
        )
        .join(get_next_batch_times(cleaned_calls, POLL), POLL)
        .withColumns(
            {
                "revised": ~lead(POLL).over(poll_window).eqNullSafe(next_time),
                "held_before": lag(next_time).over(poll_window).eqNullSafe(col(POLL)),
                "lead_band": lead_band(seconds_between(POLL, DEPARTURE)),
            }
        )
        .filter(
            next_time <= least(DEPARTURE, col(POLL) + minutes(MAX_POLL_GAP_MINUTES))
        )
        .select("*", explode(call_counts).alias("is_real_time", "copies"))
        .filter(col("copies") > 0)
        .drop("tracked", "untracked", "next_time")
    )


def predict_last_day(calls: DataFrame) -> DataFrame:
    """Hold out the last day that has examples, fit on earlier days, and score each holdout call."""
    cleaned_calls = clean_calls(calls)
    examples, metrics = materialize_measured(
        labelled_predictions(cleaned_calls), last_day=unix_date(F.max(to_date(POLL)))
    )
    is_holdout = unix_date(to_date(POLL)) == lit(metrics["last_day"])
    scored = RevisionRiskModel.fit(examples.filter(~is_holdout)).predict(
        examples.filter(is_holdout)
    )
    scored_calls = cleaned_calls.filter(is_holdout).join(
        scored, [*SERVICE, DEPARTURE, POLL, "is_real_time"]
    )
    return scored_calls.select("id", "revised", "probability")
