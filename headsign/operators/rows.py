"""Row selection: drop incomplete rows, deduplicate by key, or keep the top N per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from headsign.functions.missing import all_present
from headsign.session import has_large_row_groups


def drop_incomplete(
    df: DataFrame, required: Sequence[str] | None = None, optional: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with null or NaN in a required column (by default, any not in ``optional``)."""
    columns = df.columns if required is None else required
    return df.filter(
        all_present(df, [name for name in columns if name not in optional])
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    cluster_by: Sequence[Column | str] = (),
    period_cols: Sequence[Column] = (),
) -> DataFrame:
    """Keep each key's first row by ascending ``order_by``. Null keys match, and nulls sort first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.

    For wide keys without skew, ``cluster_by`` may list high-cardinality values that the key
    determines. Rows sharing them are instead co-located in the shuffle and in the result, so their
    repeated strings compress well. ``period_cols`` then works as in :func:`colocate_rows`.
    """
    if not cluster_by:
        return _keep_one_per_key(df, keys, order_by, min_by)
    colocated, partition_cols = colocate_rows(df, keys, cluster_by, period_cols)
    return keep_first(colocated, [*partition_cols, *keys], order_by).drop(
        *partition_cols
    )


def colocate_rows(
    df: DataFrame,
    keys: Sequence[str],
    cluster_by: Sequence[Column | str],
    period_cols: Sequence[Column] = (),
) -> tuple[DataFrame, list[str]]:
    """Repartition by ``cluster_by``, returning the DataFrame and the names of the added columns.

    Grouping by those columns and ``keys`` needs no further shuffle. With ``period_cols``, which
    must be determined by the keys and listed coarsest first, each task gets a range of periods or
    part of one. Its rows then span few date partitions and can be written without reshuffling.

    Sorted rows compress better, so each task sorts its input before the shuffle. The sort is
    skipped for large row groups, to avoid buffering or spilling them.
    """
    periods = {f"_period{index}": column for index, column in enumerate(period_cols)}
    partition_cols = {"_alike": F.hash(*cluster_by), **periods}
    prepared = df.withColumns(partition_cols)
    if not has_large_row_groups(df):
        prepared = prepared.sortWithinPartitions("_alike", *keys)
    if periods:
        return prepared.repartitionByRange(*periods, "_alike"), list(partition_cols)
    return prepared.repartition("_alike"), list(partition_cols)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's last row by ascending ``order_by``; the counterpart of :func:`keep_first`."""
    return _keep_one_per_key(df, keys, order_by, max_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``n`` rows, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )
