"""Tests for missing values. Null and NaN are missing; empty text is a value."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, isnotnull, lit
from pyspark.sql.types import DoubleType, FloatType


def is_present(df: DataFrame, name: str) -> Column:
    """True where the column holds a value. Unlike ``dropna``, this reaches the Parquet scan."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return isnotnull(name) & ~isnan(name)
    return isnotnull(name)


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """True where every one of the columns holds a value."""
    return reduce(and_, [is_present(df, name) for name in columns], lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """True where no column is null. NaN passes, because a key may hold it and it equals itself."""
    return reduce(and_, [isnotnull(name) for name in columns])
