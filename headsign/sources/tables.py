"""Parquet tables with validated, atomic loads.

A load follows the write-audit-publish pattern. Spark writes the rows to a new ``load=...`` folder,
the table's constraints are checked on those files, and the next version marker in ``_published``
commits the folder to the table. A load that fails validation or conflicts with a concurrent write
deletes its folder. Published folders are never renamed or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    count_if,
    date_from_unix_date,
    expr,
    hour,
    isnull,
    lit,
    shiftright,
    to_date,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from headsign.files import Folder
from headsign.functions.keys import fingerprint
from headsign.functions.missing import all_present
from headsign.model.tables import BLOCK, POLL, POLL_DATE, WHOLE, TableSpec
from headsign.operators import merge
from headsign.operators.batches import latest_batch
from headsign.operators.constraints import (
    ConstraintViolationError,
    ForeignKey,
    find_duplicate_candidates,
    violations,
)
from headsign.operators.nested import conform_schema
from headsign.operators.running import FINE_BLOCK_BITS, Ordering, number_rows
from headsign.session import (
    run_in_parallel,
    materialize,
    materialize_measured,
    tune_partitions_for_scan,
)
from headsign.sources.versions import TablePart, TableVersion

# Maximum number of 8-byte key hashes that a load may broadcast.
MAX_BROADCAST_KEYS = 2_000_000
MAX_RETRIES = 5
# Snappy, Spark's default, poorly compresses the ids and timestamps that make up most of a table.
COMPRESSION = "zstd"

Audit = Callable[[DataFrame], dict[str, int]]


class ConcurrentWriteError(RuntimeError):
    """A load was not published because another writer committed after it had read the table."""


@dataclass(frozen=True)
class Load:
    """The result of a load: its stored rows and the number this call inserted or updated."""

    rows: DataFrame
    changed: int


class Table:
    """A job's handle to a stored table. ``related`` resolves tables linked by foreign keys."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        related: Callable[[TableSpec], Table],
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._related = related
        self._published = Folder(spark, f"{path}/_published")
        # Base version for optimistic concurrency: the next load must commit directly after it.
        self._basis: TableVersion | None = None
        self._exclusive = False

    def exists(self) -> bool:
        return self._published.exists()

    def create(self) -> Table:
        """Create the table if it is missing. An existing table is never altered."""
        if not self.exists():
            self._published.create()
        return self

    def exclusive(self) -> Table:
        """Pin the current version, so loads through this object fail if another writer commits."""
        self._exclusive = True
        self._begin()
        return self

    def adopt(self, parquet_path: str) -> Table:
        """Initialize a new table by registering existing Parquet files in place."""
        part = TablePart(Folder(self.spark, parquet_path).resolve(), adopted=True)
        if not TableVersion().after(part, []).publish(self._published):
            raise ValueError(
                f"Table {self.spec.name} has content and can't adopt {parquet_path}."
            )
        return self

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. ``where`` may use the spec's date columns for file pruning."""
        return self._read(self._newest().parts, where)

    def read_load(self, label: str) -> DataFrame | None:
        """Read the load published under ``label``, or return None if there is none."""
        folder = self._newest().labels.get(label)
        return self._read([TablePart(folder)]) if folder else None

    def labels(self) -> set[str]:
        """Return the labels of published loads. Only the latest label of a series is retained."""
        return set(self._newest().labels)

    def loads(self) -> list[str]:
        """Return the names of the loads that make up the table, oldest first."""
        return [part.folder for part in self._newest().parts]

    def read_loads(self, names: Collection[str]) -> DataFrame:
        """Read the loads with the given names, as listed by :meth:`loads`."""
        return self._read(
            [part for part in self._newest().parts if part.folder in names]
        )

    def load_count(self) -> int:
        """Return the number of loads in the table; :meth:`compact` reduces it to one."""
        return len(self._newest().parts)

    def latest_batch(self, null_is_newest: bool = True) -> DataFrame:
        """Return the rows of the latest poll, pruning loads and files from earlier dates."""
        parts, date_filter = self._newest().parts, None
        if poll_days := [
            part.last_poll_day for part in parts if part.last_poll_day is not None
        ]:
            latest_day = max(poll_days)
            parts = [
                part
                for part in parts
                if part.adopted
                or part.last_poll_day == latest_day
                or null_is_newest
                and part.has_untimed
            ]
            date_filter = isnull(POLL_DATE) | (
                col(POLL_DATE) >= date_from_unix_date(lit(latest_day))
            )
        id_column = "id" if self.spec.columns.get("id") == WHOLE else None
        return latest_batch(
            self._read(parts, date_filter), POLL, null_is_newest, id_column
        )

    def last_id(self) -> int:
        """Return the maximum stored id, or 0 if there is none."""
        max_ids = [
            (
                self._read([part]).agg(F.max("id")).first()[0]
                if part.adopted
                else part.last_id
            )
            for part in self._parts_with_last_id()
        ]
        return max((value for value in max_ids if value is not None), default=0)

    def unseen(self, batch: DataFrame, order: Sequence[Column | str] = ()) -> DataFrame:
        """Return the rows of ``batch`` with new keys, keeping the first in ``order`` per key.

        The batch is read several times, so it should be stored or materialized. Cost scales with
        the batch, not the history: only the batch's locator range is scanned, and stored rows
        whose key hash is not in the batch are dropped before the shuffle.

        The next load through this object fails if the table has changed since this call.
        """
        self._begin()
        stored = self._possible_matches(self._newest().parts, batch)
        key, order = self.spec.key, order or batch.columns
        # Checking numeric keys for duplicates is far cheaper than shuffling full rows.
        may_have_duplicates = not (
            self.spec.block_bits and find_duplicate_candidates(batch, key).isEmpty()
        )
        return merge.find_new_rows(
            stored,
            batch,
            key,
            order,
            alike=self._alike(),
            has_repeats=may_have_duplicates,
        )

    def append(
        self, rows: DataFrame, label: str | None = None, by_poll: bool = False
    ) -> Load:
        """Append rows whose keys are known to be new. A labelled load is committed at most once.

        Set ``by_poll`` if the rows are already clustered by poll, to write them without a shuffle.
        """
        return self._append(rows, label, by_poll)

    def append_new(self, batch: DataFrame, label: str | None = None) -> Load:
        """Append only the rows whose keys are not in the table, making the load idempotent."""
        return self._retried(lambda: self.append(self.unseen(batch), label))

    def append_numbered(
        self,
        rows: DataFrame,
        order: Ordering,
        label: str | None = None,
        many: bool = False,
    ) -> Load:
        """Append new rows with consecutive ids that continue from the maximum stored id.

        The rows are materialized and counted first, unless ``many`` marks the batch as large.
        """
        self._begin()
        if many:
            last_id = self.last_id()
        else:
            (rows, metrics), last_id = run_in_parallel(
                self.spark,
                lambda: materialize_measured(rows, rows=F.count("*")),
                self.last_id,
            )
            if metrics["rows"] <= 2**FINE_BLOCK_BITS:
                # The rows fit in a single block, so there is no need to split them.
                order = Ordering(order.columns, blocks=[])
        return self._append(
            number_rows(rows, "id", order, after=last_id), label, by_poll=True
        )

    def deliver(
        self, new_rows: DataFrame, order: Ordering, label: str | None = None
    ) -> Load:
        """Append :meth:`unseen` rows with ids. On a write conflict, retry with those still new."""
        try:
            return self.append_numbered(new_rows, order, label)
        except ConcurrentWriteError:
            rows = materialize(new_rows)
        return self._retried(
            lambda: self.append_numbered(self.unseen(rows, order.columns), order, label)
        )

    def upsert(self, batch: DataFrame, unless_older: bool = False) -> Load:
        """Insert or update by key. The result holds every row of the table, with its ``action``.

        With ``unless_older``, a stored row is kept if its poll is later than the incoming row's.
        This rewrites the whole table, which suits dimensions but not history tables.
        """
        incoming = conform_schema(batch, self.spec.schema)
        time_column = POLL if unless_older else None

        def try_upsert() -> Load:
            parts = self._begin().parts
            if parts:
                merged = merge.upsert(
                    self._read(parts), incoming, self.spec.key, time_column
                )
            else:
                merged = incoming.withColumn(merge.ACTION, lit(merge.INSERTED))
            load = self._load(
                merged, [], False, is_change=col(merge.ACTION) != merge.KEPT
            )
            return load or Load(
                self._read(parts).withColumn(merge.ACTION, lit(merge.KEPT)), 0
            )

        return self._retried(try_upsert)

    def replace(
        self, rows: DataFrame, audit: Audit | None = None, by_time: bool = False
    ) -> Load:
        """Overwrite the table with ``rows``. Fails if that removes a key another table references.

        ``audit`` runs additional checks on the written rows. If ``rows`` come from this table, call
        :meth:`exclusive` before reading them. Set ``by_time`` if the rows are already clustered by
        time, to write them without a shuffle.
        """
        stored = self._begin().parts

        def find_violations(written: DataFrame) -> dict[str, int]:
            return (audit(written) if audit else {}) | self._removed_in_use(
                stored, written
            )

        conformed = conform_schema(rows, self.spec.schema)
        return self._load(
            conformed, [], True, audit=find_violations, regroup=not by_time
        )

    def compact(self) -> Load:
        """Rewrite the table, adopted files included, as one load of well-sized files."""
        rows = self._read(self._begin().parts)
        return self._load(
            rows if self.spec.partitions else rows.hint("rebalance"), [], True
        )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced load folders, either superseded or orphaned by a killed job.

        They may be deleted while no job on the table is running or waiting to be resumed.
        """
        active_folders = {part.folder for part in self._newest().parts}
        folders = Folder(self.spark, self.path).names("load=*")
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _append(self, rows: DataFrame, label: str | None, by_poll: bool) -> Load:
        base_version = self._begin()
        if label in base_version.labels:
            self._end(base_version)
            return Load(self._read([TablePart(base_version.labels[label])]), 0)
        rows = conform_schema(rows, self.spec.schema)
        # New ids are consecutive and blocks are large, so each task writes to few block partitions.
        regroup = not (by_poll or self.spec.partitions == [BLOCK])
        load = self._load(rows, base_version.parts, bool(label), label, regroup=regroup)
        return load or Load(self._read([]), 0)

    def _possible_matches(
        self, parts: Sequence[TablePart], batch: DataFrame
    ) -> DataFrame:
        """Return a small superset of the stored rows that share a key with the batch."""
        if not parts:
            return self._read([])
        partition_column = self.spec.locator_partition
        partition_aggs = (
            [expr(f"collect_set(string({partition_column}))").alias("values")]
            if partition_column
            else []
        )
        group_hash = xxhash64(*(self._alike() or self.spec.key))
        counts = [
            F.count("*").alias("rows"),
            approx_count_distinct(group_hash).alias("groups"),
        ]
        stats = (
            self._derived(batch)
            .agg(*counts, *self._bounds(), *partition_aggs)
            .first()
            .asDict()
        )
        if self.spec.locator:
            parts = [
                part
                for part in parts
                if part.overlaps(stats["least"], stats["greatest"])
            ]
        stored = self._read(parts, partitions=stats.get("values"))
        if not parts or min(stats["rows"], stats["groups"]) > MAX_BROADCAST_KEYS:
            return stored
        # A batch with too many keys to broadcast may still have few enough distinct group hashes.
        by_key = stats["rows"] <= MAX_BROADCAST_KEYS
        join_hash = fingerprint(self.spec.key) if by_key else group_hash
        batch_hashes = batch.select(join_hash.alias("_print"))
        batch_hashes = broadcast(batch_hashes if by_key else batch_hashes.distinct())
        return stored.join(batch_hashes, join_hash == col("_print"), "left_semi")

    def _load(
        self,
        rows: DataFrame,
        retained_parts: Sequence[TablePart],
        allow_empty: bool,
        label: str | None = None,
        is_change: Column | None = None,
        audit: Audit | None = None,
        regroup: bool = True,
    ) -> Load | None:
        """Write, audit and publish ``rows`` alongside ``retained_parts``.

        Returns None without publishing if no rows changed, unless ``allow_empty`` is set.
        """
        base_version = self.create()._begin()
        folder = f"load={uuid.uuid4().hex[:16]}"
        load_dir = Folder(self.spark, f"{self.path}/{folder}")
        self._end(base_version)
        try:
            written, metrics = self._write(rows, folder, is_change, regroup)
            changed_count = metrics.pop("changed")
            incomplete_count = metrics.pop("incomplete")
            violation_counts = audit(written) if audit else {}
            if self.spec.checked and changed_count:
                columns_to_check = self.spec.required if incomplete_count else ()
                violation_counts |= violations(
                    written, columns_to_check, self.spec.key, self._parent_keys()
                )
            if violation_counts:
                raise ConstraintViolationError(self.spec.name, violation_counts)
        except Exception:
            load_dir.delete()
            raise
        if not (changed_count or allow_empty):
            load_dir.delete()
            return None
        version = base_version.after(
            TablePart(folder, **metrics), retained_parts, label
        )
        if not version.publish(self._published):
            load_dir.delete()
            raise ConcurrentWriteError(
                f"Another job loaded {self.spec.name} meanwhile; try again."
            )
        self._end(version)
        return Load(written, changed_count)

    def _write(
        self, rows: DataFrame, folder: str, is_change: Column | None, regroup: bool
    ) -> tuple[DataFrame, dict]:
        """Write a load's files. Return a scan of them and the metrics observed during the write."""
        metric_exprs = [
            (F.count("*") if is_change is None else count_if(is_change)).alias(
                "changed"
            ),
            count_if(~all_present(rows, self.spec.required)).alias("incomplete"),
            *self._bounds(),
        ]
        if self.spec.columns.get("id") == WHOLE:
            metric_exprs.append(F.max("id").alias("last_id"))
        if POLL_DATE in self.spec.dates:
            metric_exprs.append(F.max(unix_date(POLL_DATE)).alias("last_poll_day"))
            metric_exprs.append(bool_or(isnull(POLL_DATE)).alias("has_untimed"))
        path = f"{self.path}/{folder}"
        partitions = self.spec.partitions
        observation = Observation()
        output = self._derived(rows)
        if partitions and regroup:
            # Without a rebalance, every task would write a small file to every partition.
            output = output.hint("rebalance", *partitions)
        writer = output.observe(observation, *metric_exprs).write
        writer.parquet(path, partitionBy=partitions or None, compression=COMPRESSION)
        written = self.spark.read.schema(rows.schema).parquet(path).select(rows.columns)
        return written, observation.get

    def _retried(self, operation: Callable[[], Load]) -> Load:
        for _ in range(0 if self._exclusive else MAX_RETRIES):
            try:
                return operation()
            except ConcurrentWriteError:
                continue
        return operation()

    def _parent_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(
                key.name,
                key.column,
                self._related(key.parent).read().select(*key.parent.key),
            )
            for key in self.spec.foreign_keys
        ]

    def _removed_in_use(
        self, stored: Sequence[TablePart], written: DataFrame
    ) -> dict[str, int]:
        """Count, for each child table, the referenced keys that the overwrite would remove."""
        referrers = [
            (self._related(spec), column) for spec, column in self.spec.referrers
        ]
        referrers = [
            (table, column)
            for table, column in referrers
            if stored and table.load_count()
        ]
        if not referrers:
            return {}
        key = list(self.spec.key)
        removed_keys, metrics = materialize_measured(
            self._read(stored).select(key).join(written, key, "left_anti"),
            keys=F.count("*"),
        )
        violation_counts = {}
        for table, column in referrers if metrics["keys"] else ():
            orphaned_keys = (
                table.read()
                .select(column)
                .join(removed_keys.toDF(column), column, "left_semi")
            )
            violation_counts[f"key used by {table.spec.name}"] = (
                orphaned_keys.distinct().count()
            )
        return {rule: count for rule, count in violation_counts.items() if count}

    def _parts_with_last_id(self) -> Sequence[TablePart]:
        """Return the parts that may hold the maximum id.

        New ids continue from those of adopted files, so these are scanned only if no load has ids.
        """
        parts = self._newest().parts
        return [part for part in parts if part.last_id is not None] or parts

    def _newest(self) -> TableVersion:
        version = TableVersion.newest(self._published)
        if not version.number and self._published.names("*+*"):
            raise ValueError(
                f"{self.path} is from headsign 0.1; export it and adopt it anew."
            )
        return version

    def _begin(self) -> TableVersion:
        self._basis = self._basis or self._newest()
        return self._basis

    def _end(self, version: TableVersion) -> None:
        self._basis = version if self._exclusive else None

    def _alike(self) -> list[Column | str]:
        if not self.spec.alike:
            return []
        time_column = self.spec.dates.get(self.spec.locator)
        return [
            *self.spec.alike,
            *([to_date(time_column), hour(time_column)] if time_column else []),
        ]

    def _locator_number(self) -> Column:
        locator = self.spec.locator
        if locator in self.spec.dates:
            return unix_date(locator)
        return zeroifnull(col(locator).try_cast(WHOLE))

    def _bounds(self) -> list[Column]:
        if not self.spec.locator:
            return []
        locator_value = self._locator_number()
        return [
            F.min(locator_value).alias("least"),
            F.max(locator_value).alias("greatest"),
        ]

    def _derived(self, rows: DataFrame) -> DataFrame:
        columns = {
            name: to_date(time_column) for name, time_column in self.spec.dates.items()
        }
        if self.spec.block_bits:
            columns[BLOCK] = shiftright(self._locator_number(), self.spec.block_bits)
        return rows.withColumns(columns) if columns else rows

    def _read(
        self,
        parts: Sequence[TablePart],
        where: Column | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Scan the given parts. ``partitions`` limits file listing to those locator partitions."""
        scans = []
        paths = []
        partition_column = self.spec.locator_partition
        for part in parts:
            path = f"{self.path}/{part.folder}"
            if part.adopted:
                adopted = self.spark.read.schema(self.spec.schema).parquet(part.folder)
                scans.append(self._derived(tune_partitions_for_scan(adopted)))
            elif partitions is None:
                paths.append(path)
            else:
                names = Folder(self.spark, path).names(f"{partition_column}=*")
                values = {name: unquote(name.partition("=")[2]) for name in names}
                paths += [
                    f"{path}/{name}" for name in names if values[name] in partitions
                ]
        if paths:
            schema = (
                StructType([*self.spec.schema]).add("load", "string").add(BLOCK, WHOLE)
            )
            for name in self.spec.dates:
                schema.add(name, "date")
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            scans.append(tune_partitions_for_scan(reader.parquet(*paths)))
        if not scans:
            return conform_schema(
                self.spark.range(0).drop("id"), self.spec.schema
            ).limit(0)
        filtered_scans = [
            scan if where is None else scan.filter(where) for scan in scans
        ]
        return reduce(
            DataFrame.union,
            [scan.select(*self.spec.columns) for scan in filtered_scans],
        )
