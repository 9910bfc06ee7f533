"""Build small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headsign.catalog import Query
from headsign.plain_sql import get_query_sql
from headsign.session import materialize
from tests.compare import assert_same_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ÉCOLE École école\u00a0İstanbul ΟΔΟΣ",
    "😀 𝒳 漢字 \x00 ▁ e\u0301 \x1c\x85\u2028",
    "  spaces  before,   between and after  ",
    "x" * 20_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "text_hash",
    "count",
    "node",
    "doc",
    "found",
    "dropped",
    "host",
    "words",
    "lines",
    "ids",
    "score",
    "held_out",
    "spans",
    "rule",
    "verdict",
    "license",
    "item",
    "shingles",
    "_salt",
    "a.b",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, word_count: int) -> str:
    """Generate ``word_count`` random words. Different seeds are unlikely to share any words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(word_count)
    )


def mutate_text(text: str, edit_count: int, seed: int) -> str:
    """Return the text with ``edit_count`` random words replaced or removed."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = rng.choice(["", f"edit{seed}"])
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Materialize rows in three partitions, adding any missing ``CONFLICTING_COLUMN_NAMES``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    ]
    return materialize(
        spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of id, text and optional source."""
    return table(spark, rows, "doc_id bigint, text string, source string")


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_document_texts(folder: str) -> dict[int, str]:
    """Return a data folder's document texts, keyed by id in ascending order."""
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def assert_query_matches_sql(spark: SparkSession, query: Query, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_same_table(
            query(spark, folder), connection.sql(get_query_sql(query)).to_arrow_table()
        )
