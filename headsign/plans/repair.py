"""Repair jobs for the gaps and duplicates left by incremental loads of only the latest poll."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from headsign.functions.missing import all_not_null
from headsign.functions.times import seconds_between
from headsign.model import rules
from headsign.model.feeds import FEEDS, LINES, STOPS, TIMETABLE, Feed
from headsign.model.tables import (
    BRONZE_CALLS,
    CALL_KEY,
    DEPARTURE,
    DIM_LINES,
    DIM_STOPS,
    FACTS,
    POLL,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
    TIME,
    WHOLE,
    TableSpec,
)
from headsign.operators.constraints import flag_foreign_key_matches
from headsign.operators.rows import drop_incomplete, keep_last, colocate_rows
from headsign.operators.running import (
    order_by_id,
    order_by_time,
    max_before,
    min_before,
    with_running_aggregates,
)
from headsign.plans import backfill, gold
from headsign.plans.bronze import load_unread
from headsign.session import run_in_parallel, materialize
from headsign.sources.landing import LandingZone
from headsign.sources.responses import DOCUMENT_ORDER, extract_feed_records
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse

COMPACTED_CALLS = replace(
    BRONZE_CALLS,
    name="compacted_calls",
    columns={**BRONZE_CALLS.columns, "times_seen": WHOLE, "last_seen": TIME},
)


def catch_up(
    warehouse: Warehouse, landing: LandingZone, feeds: Sequence[Feed] = FEEDS
) -> Load:
    """Load every landed poll into bronze, backfill the star schema, and return the new facts.

    Missing rows are detected from the stored tables alone. Existing silver calls and facts are
    not modified.
    """
    load_jobs = [
        partial(load_unread, warehouse, feed, landing.read(feed)) for feed in feeds
    ]
    # Backfill first so that previously skipped calls get their ids before newly landed ones.
    backfill.backfill_silver_calls(warehouse)
    loads_by_feed = dict(
        zip((feed.name for feed in feeds), run_in_parallel(warehouse.spark, *load_jobs))
    )
    new_calls = loads_by_feed[TIMETABLE.name].rows if TIMETABLE in feeds else None
    return backfill.backfill_star(warehouse, new_calls)


def flag_late_rows(bronze: DataFrame) -> DataFrame:
    """Add ``is_late`` (stored after a row of a newer poll) and ``opens_poll`` (first in its poll).

    Only a poll's first row can advance the running maximum poll time, so lateness is computed on
    one row per poll and joined back. This avoids sorting the full history.
    """
    first_ids = (
        bronze.filter(isnotnull(POLL)).groupBy(POLL).agg(F.min("id").alias("first_id"))
    )
    newest_first = order_by_time(POLL, descending=True)
    polls = with_running_aggregates(
        first_ids, newest_first, overtaken_at=min_before(col("first_id"))
    )
    return bronze.join(materialize(polls), POLL, "left").select(
        *bronze.columns,
        (col("id") > col("overtaken_at")).eqNullSafe(True).alias("is_late"),
        col("id").eqNullSafe(col("first_id")).alias("opens_poll"),
    )


def find_late_calls(bronze: DataFrame) -> DataFrame:
    """Return late clean calls with ``behind_seconds``, their lag behind the latest poll so far."""
    is_late_clean_call = col("is_late") & rules.is_clean_call()
    candidates = materialize(
        flag_late_rows(bronze).filter(is_late_clean_call | col("opens_poll"))
    )
    return (
        with_running_aggregates(
            candidates, order_by_id("id"), newest_seen=max_before(col(POLL))
        )
        .filter(is_late_clean_call)
        .select(
            *bronze.columns,
            seconds_between(POLL, "newest_seen").alias("behind_seconds"),
        )
    )


def promote_late_calls(warehouse: Warehouse) -> DataFrame:
    """Append late-arriving calls missing from silver and return them with their bronze ids."""
    silver = warehouse[SILVER_CALLS]
    late_calls = materialize(find_late_calls(warehouse[BRONZE_CALLS].read()))
    missing_calls = materialize(silver.unseen(late_calls, rules.POLL_ORDER))
    silver.deliver(missing_calls, rules.silver_id_order())
    return missing_calls


def recover_orphan_calls(warehouse: Warehouse, landing: LandingZone) -> DataFrame:
    """Load late-arriving stops and lines from landed responses, then append the missing facts.

    Returns the new facts. ``was_missing`` names the dimension row this run added for each: "stop",
    "line" or "both". It is null for a fact that was missing for another reason, such as a late call
    or a rejected load. Missing directions are also added.
    """
    new_stops, new_lines = run_in_parallel(
        warehouse.spark,
        lambda: _append_new_dimension_rows(
            warehouse, SILVER_STOPS, DIM_STOPS, STOPS, landing
        ),
        lambda: _append_new_dimension_rows(
            warehouse, SILVER_LINES, DIM_LINES, LINES, landing
        ),
    )
    new_facts = gold.append_missing_facts(warehouse).rows
    is_new_stop = col("has_stop")
    is_new_line = col("has_line")
    was_missing = (
        when(is_new_stop & is_new_line, "both")
        .when(is_new_stop, "stop")
        .when(is_new_line, "line")
    )
    return flag_foreign_key_matches(
        new_facts, rules.stop_and_line_parents(new_stops, new_lines)
    ).select(
        col("id").cast("bigint").alias("call_id"),
        *[name for name in FACTS.columns if name != "id"],
        was_missing.alias("was_missing"),
    )


def compact_bronze_calls(warehouse: Warehouse) -> Load:
    """Write one row per prediction, with its occurrence count and last-seen time.

    Key comparison is null-safe, which deduplicates the incomplete rows that every poll stores
    again. The result is published only if its counts reconcile with the bronze row count. The
    bronze table is not modified.
    """
    bronze = warehouse[BRONZE_CALLS].read()
    hour = rules.departure_hour()
    has_route_and_time = all_not_null([*BRONZE_CALLS.alike, DEPARTURE])
    colocated = colocate_rows(
        bronze.filter(has_route_and_time), CALL_KEY, [*BRONZE_CALLS.alike, *hour], hour
    )
    # Any number of calls may lack a route or a time, so deduplicate those before rebalancing.
    date_cols = {
        name: to_date(time_col) for name, time_col in COMPACTED_CALLS.dates.items()
    }
    incomplete = (
        _compact_duplicates(bronze.filter(~has_route_and_time))
        .withColumns(date_cols)
        .hint("rebalance", *date_cols)
    )
    compacted = _compact_duplicates(*colocated).union(incomplete.drop(*date_cols))

    def reconcile_row_counts(written: DataFrame) -> dict[str, int]:
        deltas = written.select("times_seen").union(bronze.select(lit(-1)))
        difference = deltas.agg(F.sum("times_seen")).first()[0]
        return {"rows not accounted for": abs(difference)} if difference else {}

    return warehouse[COMPACTED_CALLS].replace(
        compacted, audit=reconcile_row_counts, by_time=True
    )


def _compact_duplicates(
    calls: DataFrame, derived_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per call key. ``derived_cols`` must be determined by the key."""
    first_occurrence = F.min(struct(isnull(POLL).alias("untimed"), POLL, "id", "via"))
    compacted = calls.groupBy(*derived_cols, *CALL_KEY).agg(
        first_occurrence.alias("first"),
        count("*").alias("times_seen"),
        F.max(POLL).alias("last_seen"),
    )
    return compacted.select("*", "first.*").select(*COMPACTED_CALLS.columns)


def _append_new_dimension_rows(
    warehouse: Warehouse,
    silver: TableSpec,
    dimension: TableSpec,
    feed: Feed,
    landing: LandingZone,
) -> DataFrame:
    """Append and return the latest complete record for each key missing from the dimension.

    Also loads the responses into bronze and the records into silver, so later jobs see the keys.
    """
    load_unread(warehouse, feed, landing.read(feed))
    table = warehouse[dimension].exclusive()
    key_cols = list(dimension.key)
    complete = drop_incomplete(
        extract_feed_records(landing.read(feed), feed), dimension.required
    )
    latest = keep_last(
        complete.join(table.read(), key_cols, "left_anti"),
        key_cols,
        [POLL, *DOCUMENT_ORDER],
    )
    new_rows = rules.with_display_colors(latest) if feed is LINES else latest
    load = table.append(gold.exclude_expired_rows(warehouse, dimension, new_rows))
    if load.changed:
        warehouse[silver].upsert(load.rows, unless_older=True)
    return load.rows
