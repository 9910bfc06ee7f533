"""Backfill silver and gold from the full bronze history without iterating over polls."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from headsign.model import rules
from headsign.model.tables import (
    BRONZE_CALLS,
    BRONZE_LINES,
    BRONZE_STOPS,
    DIM_DIRECTIONS,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    POLL,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
    TableSpec,
)
from headsign.operators.merge import find_new_rows
from headsign.operators.rows import keep_last
from headsign.operators.running import (
    order_by_time,
    number_rows,
    sum_before,
    with_running_aggregates,
)
from headsign.plans.gold import append_missing_facts, build_facts, exclude_expired_rows
from headsign.session import run_in_parallel, materialize, materialize_measured
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def backfill_star(warehouse: Warehouse, bronze_calls: DataFrame | None = None) -> Load:
    """Backfill silver and the star schema from all stored polls, including late-arriving ones.

    Conflicting dimension rows are resolved by keeping the last one instead of rejecting the load.
    Existing calls and facts keep their ids, and loading the same history into empty layers always
    assigns the same ids. Returns the appended facts.
    """
    backfill_silver_and_dimensions(warehouse, bronze_calls)
    facts = warehouse[FACTS].exclusive()
    if facts.load_count():
        return append_missing_facts(warehouse)
    return facts.append(build_facts(warehouse, warehouse[SILVER_CALLS].read()))


def backfill_silver_and_dimensions(
    warehouse: Warehouse, bronze_calls: DataFrame | None = None
) -> None:
    """Backfill the three silver tables and the three dimensions, processing feeds in parallel."""

    def backfill_calls_and_directions() -> None:
        backfill_silver_calls(warehouse, bronze_calls)
        backfill_directions(warehouse, warehouse[SILVER_CALLS].read())

    run_in_parallel(
        warehouse.spark,
        backfill_calls_and_directions,
        lambda: backfill_stops_and_lines(warehouse),
    )


def backfill_stops_and_lines(warehouse: Warehouse) -> None:
    """Upsert the latest bronze stops and lines, never deleting rows or overwriting newer ones."""

    def upsert_latest(
        silver: TableSpec, dimension: TableSpec, latest_rows: DataFrame
    ) -> None:
        silver_rows = warehouse[silver].upsert(latest_rows, unless_older=True).rows
        warehouse[dimension].upsert(
            exclude_expired_rows(warehouse, dimension, silver_rows), unless_older=True
        )

    stops = warehouse[BRONZE_STOPS]
    lines = warehouse[BRONZE_LINES]
    run_in_parallel(
        warehouse.spark,
        lambda: upsert_latest(
            SILVER_STOPS, DIM_STOPS, rules.current_stops(stops.read())
        ),
        lambda: upsert_latest(
            SILVER_LINES, DIM_LINES, rules.current_lines(lines.read())
        ),
    )


def backfill_silver_calls(
    warehouse: Warehouse, bronze: DataFrame | None = None
) -> Load:
    """Clean the calls in ``bronze`` (default: the full table) and append those not in silver."""
    silver = warehouse[SILVER_CALLS].exclusive()
    source_df = warehouse[BRONZE_CALLS].read() if bronze is None else bronze
    calls = rules.reorder_for_compression(rules.clean_calls(source_df))
    if not silver.load_count():
        initial_calls = rules.silver_calls(calls, by_route=True)
        return silver.append(
            number_rows(initial_calls, "id", rules.silver_id_order()), by_poll=True
        )
    new_calls = silver.unseen(calls, rules.POLL_ORDER)
    return silver.append_numbered(new_calls, rules.silver_id_order(), many=True)


def backfill_directions(warehouse: Warehouse, silver_calls: DataFrame) -> Load:
    """Upsert directions so every call has a dimension row, without overwriting newer rows."""
    latest_directions = rules.current_directions(silver_calls)
    return warehouse[DIM_DIRECTIONS].upsert(latest_directions, unless_older=True)


def replay_line_loads(warehouse: Warehouse, polled_lines: DataFrame) -> DataFrame:
    """Rebuild the line dimension as if the three line jobs had run after every poll.

    Bronze deduplicates previously seen versions, so a line that changes from A to B and back stays
    at B. Returns the log from :func:`replay_upserts`.
    """
    complete_lines = rules.complete_lines(polled_lines)
    new_versions = find_new_rows(
        complete_lines.limit(0), complete_lines, BRONZE_LINES.key, rules.POLL_ORDER
    )
    updates = rules.with_display_colors(new_versions.drop("id").distinct())
    return replay_upserts(warehouse, DIM_LINES, updates)


def replay_direction_loads(warehouse: Warehouse, silver_calls: DataFrame) -> DataFrame:
    """Rebuild the direction dimension as if its job had run after every poll."""
    return replay_upserts(
        warehouse, DIM_DIRECTIONS, rules.candidate_directions(silver_calls)
    )


def get_conflicts_spec(dimension: TableSpec) -> TableSpec:
    """Return the table spec for the conflicting rows that caused a dimension to reject polls."""
    return replace(dimension, name=f"{dimension.name}_conflicts", checked=False)


def replay_upserts(
    warehouse: Warehouse, dimension: TableSpec, updates: DataFrame
) -> DataFrame:
    """Compute the result of sequentially upserting every poll into an empty dimension.

    A poll with a duplicate key is rejected entirely. This check is independent of other polls, so
    all are validated at once. Writes the dimension and the conflicting rows, and returns a log with
    one row per poll: ``offered_rows``, ``conflicting_ids``, ``accepted`` and ``dimension_rows``.
    """
    keys = list(dimension.key)
    updates = materialize(updates)
    version_counts = updates.groupBy(POLL, *keys).agg(count("*").alias("versions"))
    has_conflict = col("versions") > 1
    polls, metrics = materialize_measured(
        version_counts.groupBy(POLL)
        .agg(
            F.sum("versions").alias("offered_rows"),
            count_if(has_conflict).alias("conflicting_ids"),
        )
        .withColumn("accepted", col("conflicting_ids") == 0),
        rejected=count_if(~col("accepted")),
    )
    conflicts_table = warehouse[get_conflicts_spec(dimension)]
    if metrics["rejected"]:
        logger.warning(
            "%d polls were rejected; see %s", metrics["rejected"], conflicts_table.path
        )
    accepted_rows = updates.join(polls.filter("accepted"), POLL, "left_semi")
    conflicting_rows = updates.join(
        version_counts.filter(has_conflict), [POLL, *keys], "left_semi"
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse[dimension].replace(keep_last(accepted_rows, keys, [POLL])),
        lambda: conflicts_table.replace(conflicting_rows),
    )

    new_key_counts = (
        accepted_rows.groupBy(*keys).agg(F.min(POLL).alias(POLL)).groupBy(POLL).count()
    )
    inserted = coalesce("count", lit(0))
    log = with_running_aggregates(
        polls.join(new_key_counts, POLL, "left"),
        order_by_time(POLL),
        stored=sum_before(inserted),
    )
    return log.select(
        *polls.columns, (col("stored") + inserted).alias("dimension_rows")
    )
