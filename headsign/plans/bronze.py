"""Landing to bronze: flatten responses and append previously unseen records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from headsign.model.feeds import STOPS, Feed
from headsign.model.tables import POLL
from headsign.operators.running import Ordering, order_by_time_then
from headsign.session import run_in_parallel, materialize, materialize_measured
from headsign.sources.responses import (
    ParsedResponses,
    landing_order,
    parse_responses,
    parse_latest_poll,
)
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse


def load_feed(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> Load:
    """Append new records from landed responses to the feed's bronze table.

    Calls and lines are deduplicated by content, so an unchanged record keeps its first poll time.
    A stop's key includes the poll time, so every poll stores a full snapshot of the stops.
    """
    return write_parsed_responses(warehouse, feed, parse_responses(responses, feed))


def load_unread(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> Load:
    """Like :func:`load_feed`, but skip responses already loaded by this job or a stream.

    Reloading a response would duplicate its incomplete records, since null keys never match.
    """
    new_receipts, metrics = materialize_measured(
        warehouse[feed.receipts].unseen(materialize(build_receipts(responses))),
        responses=count("*"),
    )
    if not metrics["responses"]:
        return Load(warehouse[feed.bronze].create().read().limit(0), 0)
    load = load_feed(
        warehouse, feed, responses.join(new_receipts, "response_id", "left_semi")
    )
    warehouse[feed.receipts].append(new_receipts)
    return load


def load_newest_poll(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> Load:
    """Like :func:`load_feed`, but flatten only the latest poll. Quarantines all bad responses."""
    return write_parsed_responses(warehouse, feed, parse_latest_poll(responses, feed))


def build_receipts(responses: DataFrame) -> DataFrame:
    """Build the rows that mark responses as loaded. The body digest guards against reused ids."""
    return responses.select("response_id", xxhash64("body").alias("digest"))


def append_records(
    warehouse: Warehouse, feed: Feed, records: DataFrame, label: str | None = None
) -> Load:
    """Append new records, assigning ids that preserve their order for the silver jobs."""
    bronze = warehouse[feed.bronze]
    ordering = get_record_ordering(feed)
    return bronze.deliver(bronze.unseen(records, ordering.columns), ordering, label)


def get_record_ordering(feed: Feed) -> Ordering:
    """Return the storage order: poll time, then landing order. Stops use landing order only."""
    return (
        landing_order() if feed is STOPS else order_by_time_then(POLL, landing_order())
    )


def quarantine_responses(
    warehouse: Warehouse, feed: Feed, parsed: ParsedResponses
) -> None:
    """Quarantine responses that are malformed or lack the record path, skipping duplicates."""
    if parsed.fault_count:
        warehouse[feed.quarantine].append_new(parsed.faulty)


def write_parsed_responses(
    warehouse: Warehouse, feed: Feed, parsed: ParsedResponses, label: str | None = None
) -> Load:
    """Append the records and quarantine the invalid responses in parallel."""
    load, _ = run_in_parallel(
        warehouse.spark,
        lambda: append_records(warehouse, feed, parsed.records, label),
        lambda: quarantine_responses(warehouse, feed, parsed),
    )
    return load
