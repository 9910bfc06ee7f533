"""Insert-if-absent and upsert, implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from headsign.functions.missing import all_not_null
from headsign.operators.rows import keep_first

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def find_new_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    nulls_distinct: bool = True,
    alike: Sequence[Column | str] = (),
    has_repeats: bool = True,
) -> DataFrame:
    """Return the first batch row for each key that is not already in ``stored``.

    As in a SQL unique constraint, keys containing a null never match, so such rows are always new
    and skip the shuffle. With ``nulls_distinct=False``, the key comparison is null-safe instead.

    Two hints make large batches cheaper. ``alike`` works as in :func:`keep_first`, and with
    ``has_repeats=False`` the caller guarantees that the batch has no duplicate keys.
    """
    if not nulls_distinct:
        stored_keys = stored.select(struct(*keys).alias("_stored_key"))
        deduplicated = keep_first(batch, keys, order_by)
        return deduplicated.join(
            stored_keys, struct(*keys) == col("_stored_key"), "left_anti"
        )
    keys_not_null = all_not_null(keys)
    non_null_rows = batch.filter(keys_not_null)
    if alike:
        new_rows = _keep_first_per_new_key(
            stored.filter(keys_not_null), non_null_rows, keys, order_by, alike
        )
    else:
        deduplicated = (
            keep_first(non_null_rows, keys, order_by) if has_repeats else non_null_rows
        )
        new_rows = deduplicated.join(
            stored.select(*keys).distinct(), list(keys), "left_anti"
        )
    return batch.filter(~keys_not_null).unionByName(new_rows)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    time_col: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``stored``, inserting new keys and overwriting matched rows in full.

    Rows are never deleted, and nulls overwrite existing values. A batch row always replaces its
    match, unless ``time_col`` is given and the stored row is more recent. The added ``action``
    column records whether a row was inserted, updated (even with identical values) or kept.
    """
    columns = stored.columns
    existing = stored.select(*keys, struct(*columns).alias("_before"))
    incoming = batch.select(*keys, struct(*columns).alias("_offered"))
    keep_existing = isnull("_offered")
    if time_col:
        keep_existing |= col("_before")[time_col] > col("_offered")[time_col]
    merged_row = when(keep_existing, col("_before")).otherwise(col("_offered"))
    action = (
        when(keep_existing, KEPT).when(isnull("_before"), INSERTED).otherwise(UPDATED)
    )
    return (
        existing.join(incoming, list(keys), "full")
        .select(merged_row.alias("_row"), action.alias(ACTION))
        .select("_row.*", ACTION)
    )


def _keep_first_per_new_key(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    alike: Sequence[Column | str],
) -> DataFrame:
    """Deduplicate the batch and exclude stored keys in one shuffle, by sorting stored keys first."""
    stored_keys = stored.select(*keys, lit(False).alias("_is_new"))
    incoming = batch.withColumn("_is_new", lit(True))
    combined = incoming.unionByName(stored_keys, allowMissingColumns=True)
    return (
        keep_first(combined, keys, ["_is_new", *order_by], alike)
        .filter("_is_new")
        .drop("_is_new")
    )
