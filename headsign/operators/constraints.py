"""Checks for not-null, unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    countDistinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from headsign.functions.keys import fingerprint
from headsign.functions.missing import is_present, all_not_null
from headsign.session import can_broadcast_keys, materialize


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to a named dimension; ``keys`` is one column of unique keys."""

    name: str
    column: str
    keys: DataFrame


class ConstraintViolationError(Exception):
    """Raised when a batch violates a table constraint. The table is left unchanged."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violations.items())
        )
        super().__init__(f"Load into {table} rejected: {summary}")


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``missing_count`` for each column, in one scan."""
    counts = [count_if(~is_present(df, name)).alias(name) for name in columns]
    return (
        df.agg(F.count("*").alias("row_count"), *counts)
        .unpivot("row_count", list(columns), "column_name", "missing_count")
        .select("column_name", "row_count", "missing_count")
    )


def repeated_keys(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and distinct ``version_count``.

    Keys containing a null are never duplicates. Uniqueness is checked per group of the ``within``
    columns, in which nulls compare equal.
    """
    versions = (
        df.filter(all_not_null(keys))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    return (
        versions.groupBy(*within, *keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a cheap pre-check for :func:`repeated_keys`; an empty result means no duplicate keys.

    For composite keys, only 64-bit fingerprints are shuffled. A single-column key is cast to an
    integer where possible, and each range of 64 integers is shuffled as one 64-bit bitmap.
    """
    non_null_rows = df.filter(all_not_null(keys))
    if len(keys) > 1:
        return (
            non_null_rows.groupBy(fingerprint(keys).alias("_print"))
            .count()
            .filter("count > 1")
        )
    numeric_key = coalesce(
        col(keys[0]).cast("string").try_cast("bigint"), fingerprint(keys)
    )
    distinct_count = bit_count(bit_or(expr("shiftleft(1L, int(number & 63))")))
    return (
        non_null_rows.select(numeric_key.alias("number"))
        .groupBy(shiftright("number", 6))
        .agg((F.count("*") - distinct_count).alias("surplus"))
        .filter("surplus > 0")
    )


def filter_by_foreign_keys(df: DataFrame, parents: Sequence[ForeignKey]) -> DataFrame:
    """Return the rows whose foreign keys have a match in every dimension."""
    matched = df
    for parent in parents:
        matched = matched.join(
            parent.keys.toDF(parent.column), parent.column, "left_semi"
        )
    return matched.select(df.columns)


def flag_foreign_key_matches(df: DataFrame, parents: Sequence[ForeignKey]) -> DataFrame:
    """Add a ``has_<name>`` flag per dimension, true if the row's foreign key exists in it."""
    for parent in parents:
        flag_col = f"has_{parent.name}"
        parent_keys = parent.keys.toDF(parent.column).withColumn(flag_col, lit(True))
        df = df.join(parent_keys, parent.column, "left").withColumn(
            flag_col, isnotnull(flag_col)
        )
    return df


def unmatched(df: DataFrame, parents: Sequence[ForeignKey]) -> DataFrame:
    """Return each row once per ``dimension`` with no match for its non-null ``missing_key``."""
    lookups = [
        struct(
            lit(parent.name).alias("dimension"),
            when(~col(f"has_{parent.name}"), col(parent.column)).alias("missing_key"),
        )
        for parent in parents
    ]
    flagged = flag_foreign_key_matches(df, parents)
    return flagged.select(*df.columns, inline(array(lookups))).filter(
        isnotnull("missing_key")
    )


def violations(
    df: DataFrame,
    required: Sequence[str] = (),
    unique: Sequence[str] = (),
    parents: Sequence[ForeignKey] = (),
) -> dict[str, int]:
    """Count the missing values or offending keys for each violated constraint, in one action."""
    checks = []
    unique_rule = f"repeated key {', '.join(unique)}"
    if required:
        rule = concat(lit("missing "), "column_name")
        checks.append(count_missing_values(df, required).select(rule, "missing_count"))
    if unique:
        # Full keys are compared only if the pre-check finds candidate duplicates.
        checks.append(
            find_duplicate_candidates(df, unique).agg(lit(unique_rule), F.count("*"))
        )
    if parents:
        rule = concat(lit("unknown "), "dimension")
        checks.append(
            _find_unmatched_references(df, parents)
            .groupBy(rule)
            .agg(countDistinct("missing_key"))
        )
    if not checks:
        return {}

    counts = dict(reduce(DataFrame.union, checks).collect())
    if counts.get(unique_rule):
        counts[unique_rule] = repeated_keys(
            _get_candidate_duplicate_keys(df, unique), unique
        ).count()
    return {rule: count for rule, count in counts.items() if count}


def _find_unmatched_references(
    df: DataFrame, parents: Sequence[ForeignKey]
) -> DataFrame:
    """Find unmatched foreign keys. Matches are shuffled only if a dimension can't be broadcast."""
    references = df.select([parent.column for parent in parents])
    if not all(can_broadcast_keys(parent.keys) for parent in parents):
        return unmatched(references.distinct(), parents)
    return unmatched(
        references, [replace(parent, keys=broadcast(parent.keys)) for parent in parents]
    )


def _get_candidate_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys to compare in full, since fingerprints can collide in a large table."""
    key_values = df.select(*keys)
    if len(keys) == 1:
        return key_values
    duplicate_hashes = materialize(
        find_duplicate_candidates(key_values, keys).select("_print")
    )
    return key_values.join(
        duplicate_hashes, fingerprint(keys) == col("_print"), "left_semi"
    )
