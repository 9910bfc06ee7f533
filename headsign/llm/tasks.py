"""Apply Python functions to text in Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headsign.llm.text import text_of

CHUNK_BYTES = 2**20

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def with_valid_text(df: DataFrame) -> DataFrame:
    """Sanitise ``text`` for Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return df.withColumn("text", make_valid_utf8(text_of()))


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose ``column`` exceeds ``max_bytes`` by at most one value."""
    for batch in batches:
        yield from slices_by_size(
            batch, pc.binary_length(batch[column]).to_numpy(), max_bytes
        )
        # Arrow's pool retains freed memory, which counts against the executor's memory limit.
        pa.default_memory_pool().release_unused()


def slices_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever the cumulative row size crosses a multiple of ``limit``."""
    offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame, init_task: Callable[[], Callable[[bytes], Sequence]], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, passing the other columns through.

    ``init_task`` is called once per task. It returns a function that maps one UTF-8 encoded text to
    the values of the new columns.
    """
    passthrough_schema = df.drop("text").schema
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType([*passthrough_schema, *added_schema])
    names = output_schema.names
    types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process_text = init_task()
        for chunk in chunk_batches(batches):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            columns = map(pa.array, zip(*map(process_text, texts)), types)
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *columns], names=names
            )

    return with_valid_text(df).mapInArrow(process_batches, output_schema)
