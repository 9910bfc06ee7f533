"""Deduplicate lines across documents incrementally, keeping them in the earliest document.

Previously seen lines are stored as *runs*: Parquet tables of line hashes, bucketed and sorted by
hash. Each batch is filtered with a sort-merge anti join that never shuffles the existing runs, and
the remaining hashes are written as a new run. Once a level has ``fan_in`` runs, they are compacted
into one run at the next level, so the run count grows logarithmically with the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    isnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from headsign.files import Folder
from headsign.llm.text import (
    WHITE_SPACE,
    WORD,
    ascii_lower,
    document_key,
    join_on_key,
    let,
    text_of,
)
from headsign.session import materialize, new_scratch_path

MIN_KEY_LENGTH = 10
# Use 128 bits because 64-bit line hashes would collide in a large corpus.
HASH = ("hash_high", "hash_low")
RUN_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint, batch int"
NULL_ID_SENTINEL = 2**63 - 1


class Run(NamedTuple):
    """A sorted run of the hashes first seen in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return "run-" + "-".join(map(str, self))

    def holds(self, batch_id: int) -> bool:
        return self.first <= batch_id <= self.last


@dataclass(frozen=True)
class LineIndex:
    """A persistent index of line hashes, stored as a directory of runs.

    Supports one writer at a time and never deletes a run. If ``buckets`` equals the number of
    shuffle partitions, writing a batch requires only one shuffle.
    """

    spark: SparkSession
    path: str
    buckets: int
    fan_in: int = 3

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        stored = self._complete_runs()
        compacted = {
            a for a in stored for b in stored if b.level > a.level and b.holds(a.first)
        }
        return sorted(stored - compacted, key=lambda run: run.first)

    def obsolete(self) -> list[str]:
        """Return the paths of runs superseded by compaction, which are safe to delete."""
        return sorted(
            self._path_of(run) for run in self._complete_runs() - set(self.runs())
        )

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of :func:`line_hashes` and return its new hashes with their ``owner``.

        A hash's owner is the smallest ``doc_id`` containing it in the batch where it first appears.
        Batch IDs must increase. Re-adding a stored batch is idempotent and returns the same result,
        so failed jobs are safe to retry.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            new_hashes = lines.groupBy(*HASH).agg(F.min(_owner_id()).alias("owner"))
            if self.buckets != _shuffle_partitions(self.spark):
                new_hashes = new_hashes.repartition(self.buckets, *HASH)
            for run in runs:
                new_hashes = new_hashes.join(
                    self.read(run).hint("merge"), list(HASH), "left_anti"
                )
            runs.append(Run(0, batch_id, batch_id, self.buckets))
            self._write(new_hashes.withColumn("batch", lit(batch_id)), runs[-1])
        batch_run = next((run for run in runs if run.holds(batch_id)), None)
        if batch_run is None:
            raise ValueError(
                f"Batch {batch_id} comes after batch {runs[-1].last}; numbers must rise."
            )
        self._compact(runs)
        return self.read(batch_run).filter(col("batch") == batch_id)

    def read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table so that joins on the hash do not shuffle it."""
        columns = ", ".join(HASH)
        location = self._path_of(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet CLUSTERED BY ({columns}) "
                f"SORTED BY ({columns}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def _compact(self, runs: list[Run]) -> None:
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.fan_in
            > 1
        ):
            merged = Run(
                level_runs[0].level + 1,
                level_runs[0].first,
                level_runs[-1].last,
                self.buckets,
            )
            hashes = reduce(DataFrame.union, map(self.read, level_runs))
            self._write(hashes.repartition(self.buckets, *HASH), merged)
            runs = [*(run for run in runs if run not in level_runs), merged]

    def _write(self, hashes: DataFrame, run: Run) -> None:
        """Write to a unique staging path, then rename, so failed writes leave the index intact."""
        staging_path = f"{self._root()}/unfinished-{uuid.uuid4().hex}"
        with self._table_name() as table:
            writer = hashes.write.bucketBy(run.buckets, *HASH).sortBy(*HASH)
            writer.saveAsTable(table, format="parquet", path=staging_path)
        Folder(self.spark, staging_path).rename(self._path_of(run))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing can only be declared in the catalog. Dropping the table leaves its files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _complete_runs(self) -> set[Run]:
        names = Folder(self.spark, self.path).names("run-*")
        return {Run(*map(int, name.split("-")[1:])) for name in names}

    def _path_of(self, run: Run) -> str:
        return f"{self._root()}/{run.name}"

    def _root(self) -> str:
        """Create the index directory if needed and return its fully qualified path.

        The catalog would resolve a relative path against its warehouse directory.
        """
        folder = Folder(self.spark, self.path)
        folder.create()
        return folder.resolve()


def line_hashes(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return the document key, ``line_no`` and hashed deduplication key of each line.

    The deduplication key is the line, trimmed of whitespace and ASCII-lowercased. Lines whose key
    is shorter than ``min_length`` characters are skipped.
    """
    lines = docs.select(*document_key(), split(text_of(), "\n").alias("lines")).select(
        "doc_id", "text_hash", posexplode_outer("lines").alias("line_no", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    keyed = lines.filter(length(stripped) >= min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    hash_cols = [
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(HASH)
    ]
    return keyed.select("doc_id", "text_hash", "line_no", *hash_cols)


def repeated_lines(
    docs: DataFrame, n_batches: int = 4, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return the :func:`line_hashes` rows whose key also occurs under a smaller ``doc_id``.

    The whole corpus is added to a new index in batches of ascending IDs. The number of batches does
    not affect the result. Lines repeated only within one document are not reported. Rows sharing an
    ID are treated as one document, as are all rows with a null ID, which sort last.
    """
    spark = docs.sparkSession
    lines = materialize(line_hashes(docs, min_length))
    index = LineIndex(
        spark, new_scratch_path(spark, "line-index"), _shuffle_partitions(spark)
    )
    bounds = lines.approxQuantile(
        "doc_id", [n / n_batches for n in range(1, n_batches)], 0.01
    )
    batch_owners, remaining = [], lines
    for bound in sorted({min(int(bound), NULL_ID_SENTINEL) for bound in bounds}):
        batch_owners.append(
            index.add(remaining.filter(col("doc_id") < bound), len(batch_owners))
        )
        remaining = remaining.filter((col("doc_id") >= bound) | isnull("doc_id"))
    return _exclude_owned_lines(
        lines,
        reduce(DataFrame.union, batch_owners, index.add(remaining, len(batch_owners))),
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Remove :func:`repeated_lines` from ``docs`` and drop rows left with no words as a result.

    Rows whose text was already null or had no words are kept unchanged.
    """
    return _rewrite_documents(docs, repeated_lines(docs, min_length=min_length))


def drop_seen_lines(
    docs: DataFrame, index: LineIndex, batch_id: int, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Add one batch to a persistent index and deduplicate it as in :func:`drop_repeated_lines`."""
    lines = materialize(line_hashes(docs, min_length))
    return _rewrite_documents(
        docs, _exclude_owned_lines(lines, index.add(lines, batch_id))
    )


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given lines and return ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``.

    Null text counts as one empty line and remains null.
    """
    return _with_line_numbers(docs, lines).select(
        "doc.doc_id",
        _remaining_text().alias("text"),
        size(split(text_of("doc.text"), "\n")).cast("bigint").alias("n_lines"),
        zeroifnull(array_size("found.dropped")).cast("bigint").alias("n_dropped"),
    )


def _exclude_owned_lines(lines: DataFrame, hash_owners: DataFrame) -> DataFrame:
    """Return the lines whose hash is not owned by their document.

    The join key includes the owner, so a line shared by many documents does not become a hot key.
    """
    keyed_lines = lines.withColumn("owner", _owner_id())
    return keyed_lines.join(hash_owners, ["owner", *HASH], "left_anti").drop("owner")


def _owner_id() -> Column:
    return coalesce("doc_id", lit(NULL_ID_SENTINEL))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _rewrite_documents(docs: DataFrame, lines: DataFrame) -> DataFrame:
    columns = [
        (
            _remaining_text().alias(name)
            if name == "text"
            else f"doc.`{name.replace('`', '``')}`"
        )
        for name in docs.columns
    ]
    should_keep = isnull("found.dropped") | _remaining_text().rlike(WORD)
    return _with_line_numbers(docs, lines).filter(should_keep).select(columns)


def _with_line_numbers(docs: DataFrame, lines: DataFrame) -> DataFrame:
    line_nos = lines.groupBy("doc_id", "text_hash").agg(
        collect_set("line_no").alias("dropped")
    )
    return join_on_key(docs, materialize(line_nos), "left")


def _remaining_text() -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        line_nos = array_except(sequence(lit(0), size(lines) - 1), "found.dropped")
        return concat_ws("\n", transform(line_nos, lambda line_no: get(lines, line_no)))

    filtered_text = let(split(text_of("doc.text"), "\n"), concat_remaining_lines)
    return when(isnull("found.dropped"), col("doc.text")).otherwise(filtered_text)
