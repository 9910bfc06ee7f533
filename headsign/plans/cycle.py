"""Run one load cycle: the ten jobs that load landed responses into the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial

from headsign.model.feeds import LINES, STOPS, TIMETABLE, Feed
from headsign.operators.constraints import ConstraintViolationError
from headsign.plans import bronze, gold, silver
from headsign.session import run_in_parallel
from headsign.sources.landing import LandingZone
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Feeds run in parallel, each with its jobs in sequence. The fact job runs after all dimensions.
FEED_JOBS = (
    ("bronze_timetable", "silver_timetable", "gold_dim_directions"),
    ("bronze_lines", "silver_lines", "gold_dim_lines"),
    ("bronze_stops", "silver_stops", "gold_dim_stops"),
)
FACT_JOB = "gold_fact"
JOBS = (*[name for job_names in FEED_JOBS for name in job_names], FACT_JOB)


@dataclass(frozen=True)
class JobResult:
    """A job's count of added or changed rows, or the constraint violations that failed its load."""

    job: str
    changed: int = 0
    violations: dict[str, int] = field(default_factory=dict)


def run_cycle(
    warehouse: Warehouse,
    landing: LandingZone,
    jobs: Collection[str] = JOBS,
    newest_poll_only: bool = False,
    null_is_newest: bool = True,
) -> list[JobResult]:
    """Run all ten jobs, or only those in ``jobs``. Jobs exchange data only through stored tables.

    Every landed poll is stored in bronze, unless ``newest_poll_only`` is set. The latest poll is
    promoted to the star schema, and the others are left for the catch-up job. A rejected load
    leaves its table unchanged and does not stop the other jobs.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown)}; choose from {', '.join(JOBS)}."
        )

    def load_feed(feed: Feed) -> Load:
        loader = bronze.load_newest_poll if newest_poll_only else bronze.load_unread
        return loader(warehouse, feed, landing.read(feed))

    job_functions: dict[str, Callable[[], Load]] = {
        "bronze_timetable": partial(load_feed, TIMETABLE),
        "bronze_lines": partial(load_feed, LINES),
        "bronze_stops": partial(load_feed, STOPS),
        "silver_timetable": partial(silver.promote_calls, warehouse, null_is_newest),
        "silver_lines": partial(silver.promote_lines, warehouse, null_is_newest),
        "silver_stops": partial(silver.promote_stops, warehouse, null_is_newest),
        "gold_dim_directions": partial(gold.publish_directions, warehouse),
        "gold_dim_lines": partial(gold.publish_lines, warehouse),
        "gold_dim_stops": partial(gold.publish_stops, warehouse),
        "gold_fact": partial(gold.publish_facts, warehouse),
    }

    def run_jobs(job_names: Collection[str]) -> list[JobResult]:
        return [
            _run_job(name, job_functions[name]) for name in job_names if name in jobs
        ]

    warehouse.create_tables()
    feed_results = run_in_parallel(
        warehouse.spark, *[partial(run_jobs, job_names) for job_names in FEED_JOBS]
    )
    return [result for results in feed_results for result in results] + run_jobs(
        [FACT_JOB]
    )


def _run_job(name: str, job: Callable[[], Load]) -> JobResult:
    try:
        changed_count = job().changed
    except ConstraintViolationError as error:
        logger.warning("%s: %s", name, error)
        return JobResult(name, violations=error.violations)
    logger.info("%s: %d rows added or changed", name, changed_count)
    return JobResult(name, changed_count)
