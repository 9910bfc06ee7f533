"""Silver to gold: publish the latest silver batch to the star schema, dimensions before facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from headsign.model import rules
from headsign.model.tables import (
    DIM_DIRECTIONS,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    POLL,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
    archive_of,
)
from headsign.operators.constraints import filter_by_foreign_keys
from headsign.session import broadcast_keys_if_small, materialize
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse


def publish_lines(warehouse: Warehouse) -> Load:
    """Upsert the lines from the latest silver poll into the line dimension."""
    latest_lines = warehouse[SILVER_LINES].latest_batch()
    return warehouse[DIM_LINES].upsert(
        exclude_expired_rows(warehouse, DIM_LINES, latest_lines)
    )


def publish_stops(warehouse: Warehouse) -> Load:
    """Upsert the stops from the latest silver poll into the stop dimension."""
    latest_stops = warehouse[SILVER_STOPS].latest_batch()
    return warehouse[DIM_STOPS].upsert(
        exclude_expired_rows(warehouse, DIM_STOPS, latest_stops)
    )


def publish_directions(warehouse: Warehouse) -> Load:
    """Upsert directions from the latest silver calls. Conflicting versions reject the load."""
    candidates = rules.candidate_directions(warehouse[SILVER_CALLS].latest_batch())
    return warehouse[DIM_DIRECTIONS].upsert(candidates)


def publish_facts(warehouse: Warehouse) -> Load:
    """Append facts for the latest silver calls, skipping those already stored.

    Calls with an unknown stop or line are filtered out. An unknown direction rejects the load,
    because it means that the direction job has not run or has failed.
    """
    return append_facts(warehouse, warehouse[SILVER_CALLS].latest_batch())


def append_facts(
    warehouse: Warehouse, calls: DataFrame, label: str | None = None
) -> Load:
    """Append facts for the given silver calls, skipping those already stored or archived."""
    facts = materialize(build_facts(warehouse, calls))
    archive = warehouse[archive_of(FACTS)]
    if archive.load_count():
        facts = materialize(archive.unseen(facts))
    return warehouse[FACTS].append_new(facts, label)


def append_missing_facts(warehouse: Warehouse) -> Load:
    """Append a fact for every silver call that lacks one, inserting missing directions first."""
    facts = warehouse[FACTS].exclusive()
    calls = _find_calls_without_facts(warehouse)
    directions = warehouse[DIM_DIRECTIONS].exclusive()
    directions.append(
        rules.current_directions(calls).join(directions.read(), "id", "left_anti")
    )
    return facts.append(rules.as_facts(calls))


def build_facts(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Build fact rows from silver calls, using the current stop and line dimensions."""
    return rules.facts(calls, *_get_dimension_keys(warehouse))


def exclude_expired_rows(
    warehouse: Warehouse, dimension: TableSpec, df: DataFrame
) -> DataFrame:
    """Filter out rows whose key is archived, unless they are newer than the archived version."""
    archive = warehouse[archive_of(dimension)]
    if not archive.load_count():
        return df
    archived = archive.read().select(*dimension.key, col(POLL).alias("_archived"))
    is_active = isnull("_archived") | (col(POLL) > col("_archived"))
    return (
        df.join(archived, list(dimension.key), "left")
        .filter(is_active)
        .drop("_archived")
    )


def _get_dimension_keys(warehouse: Warehouse) -> list[DataFrame]:
    """Return the stop and line dimension keys, broadcast if small to avoid shuffling the calls."""
    return [
        broadcast_keys_if_small(warehouse[spec].read().select(*spec.key))
        for spec in (DIM_STOPS, DIM_LINES)
    ]


def _find_calls_without_facts(warehouse: Warehouse) -> DataFrame:
    """Return the silver calls that have a known stop and line but no stored or archived fact.

    Calls above the maximum fact id cannot have a fact. For the rest, row counts per stop and line
    show which groups are missing facts, so ids are compared only within those groups.
    """
    join_keys = ["stop_code", "line_ref"]
    silver = warehouse[SILVER_CALLS].read()
    facts = warehouse[FACTS].read().union(warehouse[archive_of(FACTS)].read())
    max_fact_id = facts.agg(F.max(col("id").try_cast("bigint"))).first()[0] or 0
    calls = silver.filter(col("id") <= max_fact_id)
    new_calls = silver.filter(col("id") > max_fact_id)
    foreign_keys = rules.stop_and_line_parents(*_get_dimension_keys(warehouse))
    deltas = calls.select(*join_keys, lit(1).alias("owed")).union(
        facts.select(*join_keys, lit(-1))
    )
    gaps = (
        deltas.groupBy(*join_keys).agg(F.sum("owed").alias("owed")).filter("owed > 0")
    )
    gap_keys = broadcast_keys_if_small(
        materialize(filter_by_foreign_keys(gaps, foreign_keys).select(join_keys))
    )
    stored_ids = facts.join(gap_keys, join_keys, "left_semi").select(
        col("id").cast("bigint")
    )
    skipped = calls.join(gap_keys, join_keys, "left_semi").join(
        stored_ids, "id", "left_anti"
    )
    return materialize(skipped).unionByName(
        filter_by_foreign_keys(new_calls, foreign_keys)
    )
