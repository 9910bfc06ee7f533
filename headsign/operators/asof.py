"""As-of join: match each row to the record version that was effective at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from headsign.functions.missing import all_not_null
from headsign.operators.running import (
    order_by_time,
    max_before,
    with_running_aggregates,
)
from headsign.session import materialize


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Add the columns of the key's latest version at or before the row's time, or nulls if none.

    Each distinct (key, time) is resolved once by merging it into the key's version timeline, so
    rows are never joined to every version and a hot key adds no sorting work.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    changes = versions.filter(isnotnull(valid_from_col)).select(
        *keys,
        col(valid_from_col).alias(time_col),
        struct(valid_from_col, *value_cols).alias("_version"),
    )
    lookups = (
        df.select(*keys, time_col).filter(all_not_null([*keys, time_col])).distinct()
    )
    timeline = changes.unionByName(lookups, allowMissingColumns=True)
    is_lookup = isnull("_version")
    effective_version = max_before(col("_version"))
    resolved = (
        with_running_aggregates(
            timeline,
            order_by_time(time_col, is_lookup),
            keys,
            _in_force=effective_version,
        )
        .filter(is_lookup & isnotnull("_in_force"))
        .select(*keys, time_col, "_in_force.*")
    )
    joined = df.join(materialize(resolved), [*keys, time_col], "left")
    return joined.select(*df.columns, *value_cols, valid_from_col)
