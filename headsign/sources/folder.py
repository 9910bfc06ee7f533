"""Read a data folder containing exported bronze history and responses landed after the export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headsign.files import Folder
from headsign.model import rules
from headsign.model.feeds import LINES, TIMETABLE, Feed
from headsign.model.tables import BRONZE_CALLS, BRONZE_LINES, BRONZE_STOPS, POLL
from headsign.session import run_in_parallel, materialize, tune_partitions_for_scan
from headsign.sources.landing import LandingZone, to_literal_glob, create_stream_reader
from headsign.sources.responses import extract_bronze_records
from headsign.sources.warehouse import Warehouse

HISTORY_TABLES = {
    "raw_calls": BRONZE_CALLS,
    "raw_lines": BRONZE_LINES,
    "raw_stops": BRONZE_STOPS,
}


@dataclass(frozen=True)
class DataFolder:
    """A folder with ``raw_calls``, ``raw_lines``, ``raw_stops`` and the three feeds as Parquet.

    The path can also point to a warehouse, whose bronze tables are then read as the history.
    """

    spark: SparkSession
    path: str

    @property
    def calls(self) -> DataFrame:
        return self.history("raw_calls")

    @property
    def received_calls(self) -> DataFrame:
        return self.received(TIMETABLE)

    @property
    def lines(self) -> DataFrame:
        return self.history("raw_lines")

    @property
    def stops(self) -> DataFrame:
        return self.history("raw_stops")

    @property
    def landing(self) -> LandingZone:
        return LandingZone(self.spark, self.path)

    @property
    def timetable(self) -> DataFrame:
        """The landed timetable responses."""
        return self.landing.read(TIMETABLE)

    def current_stops(self) -> DataFrame:
        """Build the stop dimension from history, materialized for accurate join size estimates."""
        return materialize(rules.current_stops(self.stops))

    def current_lines(self) -> DataFrame:
        """Build the line dimension from history, materialized for accurate join size estimates."""
        return materialize(rules.current_lines(self.lines))

    def stops_and_lines(self) -> list[DataFrame]:
        """Build the stop and line dimensions in parallel."""
        return run_in_parallel(self.spark, self.current_stops, self.current_lines)

    def history(self, table_name: str) -> DataFrame:
        bronze_table = Warehouse.under(self.spark, self.path)[
            HISTORY_TABLES[table_name]
        ]
        if bronze_table.exists():
            return bronze_table.read()
        reader = self.spark.read.schema(HISTORY_TABLES[table_name].schema)
        return tune_partitions_for_scan(reader.parquet(self._history_path(table_name)))

    def received(self, feed: Feed) -> DataFrame:
        """Return all records from every poll, for reports that need complete poll snapshots.

        A warehouse stores an unchanged call or line only under its first poll. In that case the
        records are parsed from the landed responses, which must be in the same folder.
        """
        if not Warehouse.under(self.spark, self.path)[feed.bronze].exists():
            return self.history(
                next(
                    name
                    for name in HISTORY_TABLES
                    if HISTORY_TABLES[name] is feed.bronze
                )
            )
        if not Folder(self.spark, self.landing.path(feed)).exists():
            raise ValueError(
                "This report needs every poll's records, and a warehouse keeps only the new ones. "
                f"Run it on a data folder, or land the responses in {self.landing.path(feed)}."
            )
        return extract_bronze_records(self.landing.read(feed), feed)

    def polled_lines(self) -> DataFrame:
        """Return line history, restoring rows a warehouse deduplicated from landed responses."""
        is_warehouse = Warehouse.under(self.spark, self.path)[BRONZE_LINES].exists()
        if not (is_warehouse and Folder(self.spark, self.landing.path(LINES)).exists()):
            return self.lines
        landed_lines = self.received(LINES)
        return landed_lines.unionByName(
            self.lines.join(landed_lines, ["line_ref", POLL], "left_anti")
        )

    def stream_calls(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the call history files as a stream."""
        reader = create_stream_reader(self.spark, files_per_batch).schema(
            BRONZE_CALLS.schema
        )
        return reader.parquet(to_literal_glob(self._history_path("raw_calls")))

    def adopt_into(self, warehouse: Warehouse) -> Warehouse:
        """Bootstrap a new warehouse's bronze tables from the history without copying the data."""
        for table_name, spec in HISTORY_TABLES.items():
            warehouse[spec].adopt(self._history_path(table_name))
        return warehouse

    def scratch_warehouse(self) -> Warehouse:
        """Create a warehouse in shared scratch storage, with the history as its bronze layer."""
        return self.adopt_into(Warehouse.scratch(self.spark))

    def _history_path(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"
