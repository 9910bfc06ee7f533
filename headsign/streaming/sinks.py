"""Write micro-batches to tables exactly once.

After a failure Spark replays the unfinished micro-batch. To make writes idempotent, each one is
committed with a label identifying the query and batch, and tables skip labels already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headsign.model.tables import WHOLE, TableSpec
from headsign.session import new_scratch_path, temporary_stages
from headsign.sources.tables import Table
from headsign.sources.versions import SERIES_SEPARATOR
from headsign.sources.warehouse import Warehouse

MAX_UNMERGED_LOADS = 32


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for streaming queries.

    Without an ``interval`` such as "1 minute", a query processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> StreamConfig:
        """Create a config with a new checkpoint location in the cluster's shared scratch folder."""
        return cls(new_scratch_path(spark, "progress"))

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query, passing each micro-batch and its label to ``write_fn``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so a new checkpoint produces new labels.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with temporary_stages():
                write_fn(batch_df, f"{query_id}{SERIES_SEPARATOR}{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/{name}")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate stored as partial results, which ``merge`` combines without changing the schema.

    Each micro-batch only appends its own partial aggregate, even for late-arriving rows. Partials
    are merged on read and periodically compacted in storage.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def add(self, partial_df: DataFrame, batch_label: str) -> None:
        self.table.append(self.merge(partial_df), batch_label)
        if self.table.load_count() > MAX_UNMERGED_LOADS:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        return self.merge(self.table.read())


def register_new_responses(
    warehouse: Warehouse, stream_name: str, batch_df: DataFrame, batch_label: str
) -> DataFrame:
    """Record and return each ``response_id`` that the named stream has not seen before."""
    seen_ids_spec = TableSpec(
        f"seen_by_{stream_name}",
        "bronze",
        {"response_id": WHOLE},
        key=("response_id",),
        locator="response_id",
    )
    return (
        warehouse[seen_ids_spec]
        .append_new(batch_df.select("response_id"), batch_label)
        .rows
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
