"""Stream landed responses into bronze, silver and the star schema, including late polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from headsign.model import rules
from headsign.model.feeds import LINES, STOPS, TIMETABLE, Feed
from headsign.model.tables import SILVER_CALLS
from headsign.plans import bronze
from headsign.plans.backfill import backfill_directions
from headsign.plans.gold import append_facts
from headsign.session import run_in_parallel
from headsign.sources.landing import LandingZone
from headsign.sources.responses import parse_responses
from headsign.sources.warehouse import Warehouse
from headsign.streaming.dimensions import start_lines_stream, start_stops_stream
from headsign.streaming.sinks import StreamConfig, await_all, register_new_responses


def stream_star(
    warehouse: Warehouse,
    landing: LandingZone,
    progress: StreamConfig,
    files_per_batch: int | None = None,
) -> None:
    """Run all streams until they terminate, resuming from the checkpoints in ``progress``.

    Landed lines and stops are loaded before any timetable, since a call only becomes a fact if its
    stop and line already exist in the dimensions.
    """

    def start_dimension_streams(config: StreamConfig) -> list[StreamingQuery]:
        lines, stops = (
            landing.stream(feed, files_per_batch) for feed in (LINES, STOPS)
        )
        return [
            start_feed_stream(warehouse, LINES, lines, config),
            start_feed_stream(warehouse, STOPS, stops, config),
            start_lines_stream(warehouse, lines, config),
            start_stops_stream(warehouse, stops, config),
        ]

    warehouse.create_tables()
    await_all(*start_dimension_streams(StreamConfig(progress.folder)))
    dimension_queries = start_dimension_streams(progress) if progress.interval else []
    timetable = landing.stream(TIMETABLE, files_per_batch)
    await_all(
        start_feed_stream(warehouse, TIMETABLE, timetable, progress), *dimension_queries
    )


def start_feed_stream(
    warehouse: Warehouse, feed: Feed, responses: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Load each response into bronze once; promote timetable calls to silver and the star schema."""
    query_name = f"{feed.name}_loads"

    def write_batch(batch: DataFrame, label: str) -> None:
        new_ids = register_new_responses(warehouse, query_name, batch, label)
        new_responses = batch.join(new_ids, "response_id", "left_semi")
        parsed = parse_responses(new_responses, feed)

        def write_bronze() -> None:
            bronze.write_parsed_responses(warehouse, feed, parsed, label)
            warehouse[feed.receipts].append(bronze.build_receipts(new_responses), label)

        write_tasks = [write_bronze]
        if feed is TIMETABLE:
            write_tasks.append(lambda: _promote_calls(warehouse, parsed.records, label))
        run_in_parallel(warehouse.spark, *write_tasks)

    return progress.start(query_name, responses, write_batch)


def _promote_calls(warehouse: Warehouse, records: DataFrame, label: str) -> None:
    """Append the new cleaned calls to silver, then load their directions, then their facts.

    Silver is loaded from the parsed records rather than the deduplicated bronze rows: bronze's only
    copy of a call may come from a delivery without a timestamp, which silver can't use.
    """
    silver = warehouse[SILVER_CALLS]
    order = bronze.get_record_ordering(TIMETABLE)
    new_calls = silver.unseen(rules.clean_calls(records), order.columns)
    calls = silver.deliver(new_calls, order, label).rows
    backfill_directions(warehouse, calls)
    append_facts(warehouse, calls, label)
