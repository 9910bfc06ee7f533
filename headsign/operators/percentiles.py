"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from headsign.operators.running import Ordering, sum_before, with_running_aggregates


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles per key, from one row per key and distinct value.

    The built-in ``percentile`` keeps a group's values in one in-memory buffer. This instead derives
    each value's rank range from a cumulative count and interpolates between the closest ranks.
    """
    ordering = Ordering([value_col], [[floor(value_col)]])
    group_sizes = histogram.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    ranked = with_running_aggregates(
        histogram, ordering, keys, _first=sum_before(col(count_col))
    )

    def get_value_at(index: Column) -> Column:
        contains_index = (col("_first") <= index) & (
            index < col("_first") + col(count_col)
        )
        return F.max(when(contains_index, col(value_col)))

    def compute_percentile(fraction: float) -> Column:
        position = fraction * (col("_size") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    agg_exprs = [
        compute_percentile(fraction).alias(name) for name, fraction in fractions.items()
    ]
    return ranked.join(group_sizes, list(keys)).groupBy(*keys).agg(*agg_exprs)
