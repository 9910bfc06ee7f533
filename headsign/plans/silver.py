"""Bronze to silver: clean the latest poll.

Only the latest bronze batch is promoted, so these jobs must run after every bronze load. A row with
a null poll time counts as the latest and blocks promotion, unless ``null_is_newest`` is disabled.
The backfill and catch-up jobs process any skipped rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from headsign.model import rules
from headsign.model.tables import (
    BRONZE_CALLS,
    BRONZE_LINES,
    BRONZE_STOPS,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
)
from headsign.operators.constraints import violations
from headsign.session import materialize
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse


def promote_calls(warehouse: Warehouse, null_is_newest: bool = True) -> Load:
    """Append the latest poll's clean calls that are not yet in silver, assigning new ids."""
    publish = prepare_calls(
        warehouse, warehouse[BRONZE_CALLS].latest_batch(null_is_newest)
    )
    return publish()


def prepare_calls(warehouse: Warehouse, calls: DataFrame) -> Callable[[], Load]:
    """Find the clean calls that are not yet in silver and return a callable that publishes them.

    Other loads may commit before the callable runs. It then skips the calls they stored and
    assigns ids after theirs.
    """
    silver = warehouse[SILVER_CALLS]
    new_calls = silver.unseen(materialize(rules.clean_calls(calls)), rules.POLL_ORDER)
    return partial(silver.deliver, new_calls, rules.silver_id_order())


def verify_calls(warehouse: Warehouse) -> None:
    """Scan all silver calls and raise ``ValueError`` on a duplicate call key or id."""
    stored = warehouse[SILVER_CALLS].read()
    if errors := violations(stored, unique=SILVER_CALLS.key) | violations(
        stored, unique=["id"]
    ):
        raise ValueError(f"Table {SILVER_CALLS.name} is damaged: {errors}")


def promote_lines(warehouse: Warehouse, null_is_newest: bool = True) -> Load:
    """Upsert the latest poll's complete lines. Conflicting versions of a line reject the load."""
    batch = rules.complete_lines(warehouse[BRONZE_LINES].latest_batch(null_is_newest))
    return warehouse[SILVER_LINES].upsert(
        rules.with_display_colors(batch.drop("id").distinct())
    )


def promote_stops(warehouse: Warehouse, null_is_newest: bool = True) -> Load:
    """Upsert each stop whose last row in the latest poll is complete."""
    batch = warehouse[BRONZE_STOPS].latest_batch(null_is_newest)
    return warehouse[SILVER_STOPS].upsert(rules.stop_descriptions(batch))
