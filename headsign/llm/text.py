"""Column expressions for text, and the join key that links results back to their documents."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

# Only ASCII whitespace separates words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
KEY = ("doc_id", "text_hash")


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a higher-order function is otherwise re-evaluated for every
    element, which takes quadratic time on long texts.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ASCII-only text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, which are robust to punctuation changes."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def windows(items: Column, width: int, hash_func: Callable[[Column], Column]) -> Column:
    """Apply ``hash_func`` to each sliding window of ``width`` items.

    An array shorter than ``width`` yields one window, and an empty array yields none.
    """

    def hash_windows(array: Column) -> Column:
        n_windows = greatest(size(array) - (width - 1), lit(1))
        starts = F.slice(array, 1, n_windows)
        return transform(
            starts, lambda _, index: hash_func(F.slice(array, index + 1, width))
        )

    return let(items, hash_windows)


def document_key() -> list[Column]:
    """Return the ``KEY`` columns. The text hash distinguishes rows with null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return [doc_id, xxhash64(text_of()).alias("text_hash")]


def join_on_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` (alias ``doc``) to ``results`` (alias ``found``) on :func:`document_key`."""
    same_id = col("doc.doc_id").eqNullSafe(col("found.doc_id"))
    same_text = xxhash64(text_of("doc.text")) == col("found.text_hash")
    return docs.alias("doc").join(results.alias("found"), same_id & same_text, how)
