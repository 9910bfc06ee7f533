"""Data quality monitors for the timetable response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, isnull, lit, size, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from headsign.functions.times import start_of_hour
from headsign.model import rules
from headsign.model.feeds import TIMETABLE
from headsign.model.tables import POLL, RESPONSE_COLUMNS, TEXT, TIME, WHOLE, TableSpec
from headsign.operators.constraints import unmatched
from headsign.session import run_in_parallel, materialize
from headsign.sources.responses import (
    decode,
    extract_feed_records,
    deduplicate_responses,
    records_array,
)
from headsign.sources.warehouse import Warehouse
from headsign.streaming.sinks import (
    StreamConfig,
    IncrementalAggregate,
    register_new_responses,
)

HEALTH_COUNTS = ("landed", "responses", "malformed", "without_calls", "call_count")

FEED_HEALTH = TableSpec(
    "feed_health", "gold", {"hour_start": TIME, **dict.fromkeys(HEALTH_COUNTS, WHOLE)}
)
MALFORMED_RESPONSES = TableSpec("quarantine_malformed", "bronze", RESPONSE_COLUMNS)
UNKNOWN_CODES = TableSpec(
    "unknown_codes",
    "gold",
    {
        "dimension": TEXT,
        "code": TEXT,
        "call_count": WHOLE,
        "first_seen": TIME,
        "last_seen": TIME,
    },
)


def start_feed_health_stream(
    warehouse: Warehouse, responses: DataFrame, config: StreamConfig
) -> StreamingQuery:
    """Count failed and duplicate responses and delivered calls, and quarantine malformed bodies."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        deduplicated_df = batch_df.groupBy("response_id", "received_at").agg(
            first("body").alias("body"), count("*").alias("copies")
        )
        parsed_df = materialize(
            decode(deduplicated_df, TIMETABLE.schema(StructType())).select(
                "response_id",
                "received_at",
                "copies",
                isnull("document").alias("is_malformed"),
                when(isnull("document"), col("body")).alias("body"),
                size(records_array(TIMETABLE)).alias("calls"),
            )
        )
        new_ids = register_new_responses(
            warehouse, FEED_HEALTH.name, parsed_df, batch_label
        )
        flagged_df = parsed_df.join(
            new_ids.withColumn("is_new", lit(True)), "response_id", "left"
        )
        is_new = col("is_new")
        is_malformed = col("is_malformed")
        hourly_counts = flagged_df.groupBy(
            start_of_hour("received_at").alias("hour_start")
        ).agg(
            F.sum("copies").alias("landed"),
            count_if(is_new).alias("responses"),
            count_if(is_new & is_malformed).alias("malformed"),
            count_if(is_new & ~is_malformed & (col("calls") == 0)).alias(
                "without_calls"
            ),
            F.sum(when(is_new, col("calls")).otherwise(0)).alias("call_count"),
        )
        malformed_df = flagged_df.filter(is_new & is_malformed)
        run_in_parallel(
            warehouse.spark,
            lambda: _feed_health_aggregate(warehouse).add(hourly_counts, batch_label),
            lambda: warehouse[MALFORMED_RESPONSES].append(malformed_df, batch_label),
        )

    return config.start(FEED_HEALTH.name, responses, write_batch)


def feed_health(warehouse: Warehouse) -> DataFrame:
    """Return the current counts by hour received. Only ``landed`` includes duplicate responses."""
    return _feed_health_aggregate(warehouse).read()


def start_unknown_codes_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    config: StreamConfig,
    stops: DataFrame,
    lines: DataFrame,
) -> StreamingQuery:
    """Track clean calls that would yield no fact row because no stop or line dimension matches."""
    parents = rules.stop_and_line_parents(stops, lines)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_ids = register_new_responses(
            warehouse, UNKNOWN_CODES.name, batch_df, batch_label
        )
        new_responses = deduplicate_responses(batch_df).join(
            new_ids, "response_id", "left_semi"
        )
        unmatched_calls = unmatched(
            rules.clean_calls(extract_feed_records(new_responses, TIMETABLE)), parents
        )
        missing_keys = unmatched_calls.select(
            "dimension", "missing_key", lit(1), POLL, POLL
        )
        _unknown_codes_aggregate(warehouse).add(
            missing_keys.toDF(*UNKNOWN_CODES.columns), batch_label
        )

    return config.start(UNKNOWN_CODES.name, responses, write_batch)


def unknown_codes(warehouse: Warehouse) -> DataFrame:
    """Return each unknown code with its call count and its first and last poll times."""
    return _unknown_codes_aggregate(warehouse).read()


def _feed_health_aggregate(warehouse: Warehouse) -> IncrementalAggregate:
    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in HEALTH_COUNTS]
        )

    return IncrementalAggregate(warehouse[FEED_HEALTH], merge_partials)


def _unknown_codes_aggregate(warehouse: Warehouse) -> IncrementalAggregate:
    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("dimension", "code").agg(
            F.sum("call_count").alias("call_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return IncrementalAggregate(warehouse[UNKNOWN_CODES], merge_partials)
