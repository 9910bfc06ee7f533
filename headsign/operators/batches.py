"""Operators on batches, where a batch is the rows of a table that share one poll time."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, isnotnull, lit, when

from headsign.functions.times import epoch_micros, from_epoch_micros
from headsign.operators.running import (
    order_by_time,
    max_before,
    min_before,
    number_rows,
    sum_before,
    with_running_aggregates,
)
from headsign.session import materialize

logger = logging.getLogger(__name__)


def get_batch_times(df: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct non-null batch times."""
    return df.select(time_col).filter(isnotnull(time_col)).distinct()


def latest_batch(
    df: DataFrame, time_col: str, null_is_newest: bool = True, serial: str | None = None
) -> DataFrame:
    """Return all rows with the table's latest timestamp.

    By default a null timestamp counts as the latest, as in a descending sort in PostgreSQL.
    With ``null_is_newest=False``, rows with a null timestamp are never returned.

    Parquet predicate pushdown doesn't work on timezone-naive timestamps. If ``serial`` names a
    non-null column that increases in ingestion order, it is used instead to skip data stored
    before the batch's first row.
    """
    candidates = df if null_is_newest else df.filter(isnotnull(time_col))
    latest = (
        candidates.groupBy(time_col)
        .agg(F.min(serial or lit(0)).alias("first_serial"))
        .orderBy(desc_nulls_first(time_col))
        .select(epoch_micros(time_col).alias("micros"), "first_serial")
        .first()
    )
    if latest is None:
        return df.limit(0)
    if latest.micros is None:
        logger.warning(
            "Rows without a %s count as the newest batch, and hide all others.",
            time_col,
        )
    batch = df.filter(
        col(time_col).eqNullSafe(from_epoch_micros(lit(latest.micros).cast("bigint")))
    )
    return batch.filter(col(serial) >= latest.first_serial) if serial else batch


def rank_batches(
    df: DataFrame, time_col: str, rank_col: str = "batch_rank"
) -> DataFrame:
    """Add each row's dense rank by time, in descending order with nulls first.

    Only the distinct times are ranked and then joined back, which avoids sorting all rows.
    """
    times = df.select(col(time_col).alias("_time")).distinct()
    ranks = materialize(
        number_rows(times, rank_col, order_by_time("_time", descending=True))
    )
    return df.join(ranks, col(time_col).eqNullSafe(col("_time"))).drop("_time")


def get_next_batch_times(df: DataFrame, time_col: str) -> DataFrame:
    """Return a lookup table mapping each batch time to the next one, as ``next_time``."""
    latest_first = order_by_time(time_col, descending=True)
    times = get_batch_times(df, time_col)
    return materialize(
        with_running_aggregates(
            times, latest_first, next_time=min_before(col(time_col))
        )
    )


def sessionize_batches(df: DataFrame, time_col: str, max_gap: Column) -> DataFrame:
    """Group consecutive batches at most ``max_gap`` apart into sessions, with one row per batch.

    ``series`` identifies the session, and ``step`` is the batch's zero-based index within it.
    """
    times = with_running_aggregates(
        materialize(get_batch_times(df, time_col)),
        order_by_time(time_col),
        index=sum_before(lit(1)),
        previous=max_before(col(time_col)),
    )
    is_within_gap = coalesce(col(time_col) - col("previous") <= max_gap, lit(False))
    start_index = when(~is_within_gap, col("index"))
    session_id = coalesce(start_index, "opened")
    return with_running_aggregates(
        times, order_by_time(time_col), opened=max_before(start_index)
    ).select(
        time_col, session_id.alias("series"), (col("index") - session_id).alias("step")
    )
