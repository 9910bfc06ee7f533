"""Read the responses that the poller has landed, as a batch or as a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from headsign.functions.times import from_epoch_micros
from headsign.model.feeds import Feed
from headsign.model.tables import RESPONSES
from headsign.session import tune_partitions_for_scan

LAYOUTS = ("parquet", "jsonl", "json")


@dataclass(frozen=True)
class LandingZone:
    """A folder with one entry per feed, such as ``timetable_responses.parquet``.

    ``parquet`` and ``jsonl`` hold rows of ``response_id``, ``received_at`` and ``body``. ``json``
    is a folder with one body per file. There a file named by a number has that as its id, which
    orders the pages of a poll; any other gets a hash of its name.
    """

    spark: SparkSession
    root: str
    layout: str = "parquet"

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(
                f"Unknown layout {self.layout!r}; choose from {', '.join(LAYOUTS)}."
            )

    def path(self, feed: Feed) -> str:
        return f"{self.root}/{feed.landing_name}.{self.layout}"

    def read(self, feed: Feed) -> DataFrame:
        """Read all of a feed's landed responses as a batch."""
        return tune_partitions_for_scan(self._load(self.spark.read, self.path(feed)))

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Stream a feed's responses as they land."""
        return self._load(
            create_stream_reader(self.spark, files_per_batch),
            to_literal_glob(self.path(feed)),
        )

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        if self.layout == "parquet":
            return reader.schema(RESPONSES.schema).parquet(path)
        if self.layout == "jsonl":
            return reader.schema(RESPONSES.schema).json(path, mode="FAILFAST")
        file_name = col("_metadata.file_name")
        file_number = when(
            file_name.rlike(r"^\d{1,18}\.json$"), substring_index(file_name, ".", 1)
        )
        modified_micros = unix_micros("_metadata.file_modification_time")
        return reader.text(path, wholetext=True).select(
            coalesce(file_number.cast("bigint"), xxhash64(file_name)).alias(
                "response_id"
            ),
            from_epoch_micros(modified_micros).alias("received_at"),
            col("value").alias("body"),
        )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_literal_glob(path: str) -> str:
    """Return a glob matching exactly ``path``, since streams need a glob to read a single file."""
    return f"{path[:-1]}[{path[-1]}]"
