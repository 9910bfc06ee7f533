"""Load a long history one day at a time, so that a failed run resumes instead of starting over.

Each day's silver and fact loads are committed with that day's label. The labels are the only
checkpoint state: a new run reads them and performs only the missing writes. Late-arriving calls
that reach bronze after their day has been loaded are handled by the repair jobs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, to_date

from headsign.functions.times import date_literal
from headsign.model import rules
from headsign.model.tables import BRONZE_CALLS, FACTS, POLL, POLL_DATE, SILVER_CALLS
from headsign.operators.running import number_rows
from headsign.plans.backfill import backfill_directions
from headsign.plans.gold import append_facts
from headsign.session import materialize
from headsign.sources.warehouse import Warehouse

DAYS_PER_PASS = 7


class DailyLoad(NamedTuple):
    """A newly committed load of one day's data into one table."""

    day: date
    table: str
    days_left: int


def load_history(
    warehouse: Warehouse, days_per_pass: int = DAYS_PER_PASS
) -> list[DailyLoad]:
    """Promote every pending day of bronze calls to silver and the fact table, oldest first.

    The stop and line dimensions must already be loaded; this job loads the directions itself.
    """
    return list(write_days(warehouse, days_per_pass))


def write_days(
    warehouse: Warehouse, days_per_pass: int = DAYS_PER_PASS
) -> Iterator[DailyLoad]:
    """Run the writes for :func:`load_history`, yielding after each. The caller may stop early.

    Several days are cleaned and numbered per bronze scan; a failure loses at most that batch.
    """
    silver = warehouse[SILVER_CALLS].exclusive()
    silver_labels = silver.labels()
    fact_labels = warehouse[FACTS].labels()
    pending_days = [
        day for day in _get_poll_dates(warehouse) if _day_label(day) not in fact_labels
    ]
    for start in range(0, len(pending_days), days_per_pass):
        batch_days = pending_days[start : start + days_per_pass]
        days_to_promote = [
            day for day in batch_days if _day_label(day) not in silver_labels
        ]
        prepared_calls = (
            _prepare_silver_calls(warehouse, days_to_promote)
            if days_to_promote
            else None
        )
        for day_number, day in enumerate(batch_days, start=start + 1):
            if day in days_to_promote:
                silver.append(
                    prepared_calls.filter(_poll_date_filter([day])),
                    _day_label(day),
                    by_poll=True,
                )
                yield DailyLoad(day, SILVER_CALLS.name, len(pending_days) - day_number)
            append_facts(warehouse, silver.read_load(_day_label(day)), _day_label(day))
            yield DailyLoad(day, FACTS.name, len(pending_days) - day_number)


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the silver call count, id range and matching fact count for each poll date."""
    facts = warehouse[FACTS].read().select(col("id").cast("bigint").alias("fact_id"))
    calls = warehouse[SILVER_CALLS].read().select("id", to_date(POLL).alias(POLL_DATE))
    return (
        calls.join(facts, col("id") == col("fact_id"), "left")
        .groupBy(POLL_DATE)
        .agg(
            count("*").alias("silver_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("fact_id").alias("fact_rows"),
        )
    )


def _get_poll_dates(warehouse: Warehouse) -> list[date]:
    dated_calls = warehouse[BRONZE_CALLS].read(isnotnull(POLL_DATE))
    return sorted(
        day for (day,) in dated_calls.select(to_date(POLL)).distinct().collect()
    )


def _prepare_silver_calls(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Return the new silver calls for ``days`` with ids assigned, and upsert their directions."""
    silver = warehouse[SILVER_CALLS]
    calls = rules.clean_calls(warehouse[BRONZE_CALLS].read(_poll_date_filter(days)))
    new_calls = silver.unseen(calls, rules.POLL_ORDER)
    numbered_calls = number_rows(
        new_calls, "id", rules.silver_id_order(), after=silver.last_id()
    )
    prepared_calls = materialize(
        numbered_calls.withColumn(POLL_DATE, to_date(POLL)), [POLL_DATE]
    )
    backfill_directions(warehouse, prepared_calls)
    return prepared_calls


def _poll_date_filter(days: Sequence[date]) -> Column:
    return col(POLL_DATE).isin([date_literal(day) for day in days])


def _day_label(day: date) -> str:
    return f"day-{day.isoformat()}"
