"""Surrogate keys and fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnull, lit, md5, xxhash64


def composite_key(columns: Sequence[str], separator: str = "-") -> Column:
    """Concatenate string columns with an unescaped separator. Return null if any is null."""
    parts = [part for name in columns for part in (lit(separator), col(name))]
    return concat(*parts[1:])


def hash_key(text: Column) -> Column:
    """Return the lowercase hex MD5 digest of the string's UTF-8 bytes."""
    return md5(text)


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a deterministic 64-bit hash of the columns. Different seeds give independent hashes.

    ``xxhash64`` skips nulls, so each column's null flag is hashed too. Otherwise ``(x, NULL)`` and
    ``(NULL, x)`` would collide.
    """
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])
