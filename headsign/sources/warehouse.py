"""Storage locations of the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from headsign.model.tables import LAYER_TABLES, TableSpec
from headsign.session import new_scratch_path
from headsign.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """Bronze, silver and gold paths. ``warehouse[spec]`` returns a table; all state is in storage."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Warehouse:
        """Return a warehouse with each layer in a subfolder of ``root``."""
        return cls(spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared scratch folder."""
        return cls.under(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        layer_paths = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        return Table(
            self.spark, spec, f"{layer_paths[spec.layer]}/{spec.name}", self.__getitem__
        )

    def create_tables(self) -> None:
        """Create any of the ten layer tables that do not exist."""
        for spec in LAYER_TABLES:
            self[spec].create()

    def table_sizes(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the ten layer tables."""
        counts = [
            self[spec]
            .read()
            .agg(lit(spec.name).alias("table_name"), count("*").alias("row_count"))
            for spec in LAYER_TABLES
        ]
        return reduce(DataFrame.union, counts)
