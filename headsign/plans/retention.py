"""Move expired facts and obsolete stops and lines from the star schema to archive tables.

Rows are archived before they are deleted, and facts are moved before the dimension rows they
reference. A failed run therefore loses no data, and a retry completes the work.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, when

from headsign.functions.times import date_literal
from headsign.model.tables import (
    DEPARTURE,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    TableSpec,
    archive_of,
)
from headsign.session import run_in_parallel, materialize, materialize_measured
from headsign.sources.warehouse import Warehouse

LISTED = "listed"
PROTECTED = "protected"
DELETED = "deleted"


def expire_history(
    warehouse: Warehouse,
    cutoff_date: date,
    listed_stops: DataFrame,
    listed_lines: DataFrame,
) -> DataFrame:
    """Archive facts departing before ``cutoff_date``, then unlisted, unreferenced stops and lines.

    ``listed_stops`` and ``listed_lines`` hold the records from each feed's latest poll. Returns one
    row per ``dimension`` and ``code`` present before the run, with ``facts_archived``,
    ``facts_kept`` and the ``action``: "listed", "protected" (unlisted but referenced by a retained
    fact) or "deleted".
    """
    expire_facts(warehouse, cutoff_date)
    key_cols = ["stop_code", "line_ref"]
    retained = (
        warehouse[FACTS]
        .read()
        .select(*key_cols, lit(0).alias("archived"), lit(1).alias("kept"))
    )
    archived = warehouse[archive_of(FACTS)].read().select(*key_cols, lit(1), lit(0))
    sums = [F.sum(name).alias(name) for name in ("archived", "kept")]
    fact_counts = materialize(retained.union(archived).groupBy(key_cols).agg(*sums))
    stops, lines = run_in_parallel(
        warehouse.spark,
        partial(_expire_codes, warehouse, "stop", DIM_STOPS, listed_stops, fact_counts),
        partial(_expire_codes, warehouse, "line", DIM_LINES, listed_lines, fact_counts),
    )
    return stops.union(lines)


def expire_facts(warehouse: Warehouse, cutoff_date: date) -> int:
    """Move facts departing before ``cutoff_date`` to the archive and return the row count."""
    facts = warehouse[FACTS].exclusive()
    archive = warehouse[archive_of(FACTS)]
    stored = facts.read()
    cutoff = date_literal(cutoff_date)
    # Published files are immutable, so this scan stays valid after the replace without a copy.
    expired = facts.read(col("departure_date") < cutoff)
    expired_count = expired.count()

    def reconcile_row_counts(retained: DataFrame) -> dict[str, int]:
        archived_count = expired_count - archive.unseen(expired).count()
        difference = stored.count() - retained.count() - archived_count
        return (
            {"facts neither kept nor archived": abs(difference)} if difference else {}
        )

    if expired_count:
        archive.append_new(expired)
        facts.replace(
            stored.filter(to_date(DEPARTURE) >= cutoff), audit=reconcile_row_counts
        )
    return expired_count


def _expire_codes(
    warehouse: Warehouse,
    name: str,
    dimension: TableSpec,
    listed_rows: DataFrame,
    uses: DataFrame,
) -> DataFrame:
    table, (key_col,) = warehouse[dimension].exclusive(), dimension.key
    stored = table.read()
    fact_counts = uses.groupBy(key_col).agg(
        *[F.sum(n).alias(f"facts_{n}") for n in ("archived", "kept")]
    )
    listed_keys = listed_rows.select(key_col, lit(True).alias(LISTED)).distinct()
    action = when(col(LISTED), LISTED).when(col("facts_kept") > 0, PROTECTED)
    classified, metrics = materialize_measured(
        stored.select(key_col)
        .join(fact_counts, key_col, "left")
        .join(listed_keys, key_col, "left")
        .fillna(0)
        .select(
            key_col,
            "facts_archived",
            "facts_kept",
            action.otherwise(DELETED).alias("action"),
        ),
        deleted=count_if(col("action") == DELETED),
    )
    if metrics["deleted"]:
        expired = classified.filter(col("action") == DELETED)
        warehouse[archive_of(dimension)].upsert(
            stored.join(expired, key_col, "left_semi")
        )
        table.replace(stored.join(expired, key_col, "left_anti"))
    return classified.select(lit(name).alias("dimension"), "*").withColumnRenamed(
        key_col, "code"
    )
