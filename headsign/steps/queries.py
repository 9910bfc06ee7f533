"""Run a single load step on a whole data folder and return its intermediate output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, element_at, isnotnull, struct

from headsign.functions import keys, text
from headsign.functions.times import parse_utc_time, parse_wall_time
from headsign.model import rules
from headsign.model.feeds import LINES, STOPS, TIMETABLE, Feed
from headsign.model.tables import (
    BRONZE_CALLS,
    BRONZE_STOPS,
    COLORS,
    DEPARTURE,
    DIM_STOPS,
    POLL,
    ROUTE,
    SILVER_LINES,
)
from headsign.operators import batches, merge, nested, rows
from headsign.operators.constraints import (
    ConstraintViolationError,
    filter_by_foreign_keys,
)
from headsign.operators.running import number_rows
from headsign.session import create_literal_df
from headsign.sources.folder import DataFolder
from headsign.sources.responses import (
    DOCUMENT_ORDER,
    decode,
    explode_documents,
    extract_feed_records,
    deduplicate_responses,
    records_array,
)
from headsign.sources.warehouse import Warehouse


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each timetable response is well-formed, with its delivery and call counts."""
    decoded = decode(
        deduplicate_responses(DataFolder(spark, data_dir).timetable), TIMETABLE.schema()
    )
    return decoded.select(
        "response_id",
        "received_at",
        isnotnull("document").alias("well_formed"),
        array_size(f"document.{TIMETABLE.outer_list}").alias("deliveries"),
        array_size(records_array(TIMETABLE)).alias("calls"),
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze call table with its declared schema, as the jobs do."""
    return DataFolder(spark, data_dir).scratch_warehouse()[BRONZE_CALLS].read()


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line record, with its index in the response."""
    records = _read_exploded_records(spark, data_dir, LINES)
    return records.select("response_id", _record_index(), "LineRef", "LineName")


def explode_with_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw call, with the fields of its parent journey and delivery."""
    records = _read_exploded_records(spark, data_dir, TIMETABLE)
    return records.select(
        "response_id", "ResponseTimestamp", "LineRef", "DirectionRef", "StopPointRef"
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested structs of the stop records into top-level columns."""
    return nested.flatten_structs(
        _read_exploded_records(spark, data_dir, STOPS).drop("position"), "_"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename line record columns to their bronze names, leaving the poll time as a string."""
    flattened = nested.flatten_structs(
        _read_exploded_records(spark, data_dir, LINES).drop("position")
    )
    return flattened.withColumnsRenamed(LINES.column_names)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct departure string in the timetable as wall-clock and UTC time."""
    records = _read_exploded_records(spark, data_dir, TIMETABLE)
    raw_departures = records.select(col("ExpectedDepartureTime").alias("sent"))
    return raw_departures.distinct().withColumns(
        {
            "wall_time": parse_wall_time(col("sent")),
            "utc_time": parse_utc_time(col("sent")),
        }
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the cleaned calls to the fact table's schema."""
    return rules.as_facts(rules.clean_calls(DataFolder(spark, data_dir).calls))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stop dimension's columns, in order, from the bronze stops."""
    return DataFolder(spark, data_dir).stops.select(*DIM_STOPS.columns)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the bronze call ids, which silver does not keep."""
    return DataFolder(spark, data_dir).calls.drop("id")


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the calls where ``is_check_out`` is true; false and null are dropped."""
    return DataFolder(spark, data_dir).calls.filter("is_check_out")


def drop_nulls_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stop rows with a null or NaN in any column."""
    return rows.drop_incomplete(DataFolder(spark, data_dir).stops)


def drop_nulls_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop line rows with a missing value in any required column."""
    return rules.complete_lines(DataFolder(spark, data_dir).lines)


def drop_nulls_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop calls with a missing value in any column except ``via``."""
    return rows.drop_incomplete(DataFolder(spark, data_dir).calls, optional=["via"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate calls within each poll, treating nulls as equal."""
    return rules.distinct_calls(DataFolder(spark, data_dir).calls.drop("id"))


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last row per poll and stop code, even if it is incomplete."""
    return rows.keep_last(
        DataFolder(spark, data_dir).stops, [POLL, "stop_code"], ["id"]
    )


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver job's input: bronze calls from the latest poll, or with a null poll time."""
    return batches.latest_batch(DataFolder(spark, data_dir).calls, POLL, serial="id")


def prefix_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the colours of every bronze line row as silver would store them."""
    colors = [text.prefix_color(name).alias(name) for name in COLORS]
    return DataFolder(spark, data_dir).lines.select("id", *colors)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the composite key from which each call's direction id is derived."""
    return DataFolder(spark, data_dir).calls.select(
        "id", keys.composite_key(ROUTE).alias("route")
    )


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's direction id."""
    calls = DataFolder(spark, data_dir).calls
    return calls.select("id", rules.direction_id().alias("direction_id"))


def extract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate direction rows from each poll's cleaned calls."""
    return rules.candidate_directions(
        rules.clean_calls(DataFolder(spark, data_dir).calls)
    )


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the bronze calls to stops and lines to add their names."""
    data = DataFolder(spark, data_dir)
    stops, lines = data.stops_and_lines()
    joined = data.calls.join(stops, "stop_code").join(lines, "line_ref")
    return joined.select(
        "id", DEPARTURE, "stop_code", "stop_name", "line_ref", "line_name"
    )


def keep_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bronze calls that reference an existing stop and line."""
    data = DataFolder(spark, data_dir)
    return filter_by_foreign_keys(
        data.calls, rules.stop_and_line_parents(*data.stops_and_lines())
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``silver_id`` that a backfill assigns to each promoted bronze call."""
    promoted = rules.silver_calls(
        DataFolder(spark, data_dir).calls.drop("via"), by_route=True
    )
    return number_rows(
        promoted.select("id", POLL), "silver_id", rules.silver_id_order()
    )


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed line records that are new to bronze, with their response id and index."""
    data = DataFolder(spark, data_dir)
    records = extract_feed_records(
        deduplicate_responses(data.landing.read(LINES)), LINES
    )
    new_records = merge.find_new_rows(
        data.lines, records, LINES.bronze.key, DOCUMENT_ORDER
    )
    return new_records.select("response_id", _record_index(), *SILVER_LINES.columns)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview upserting the landed responses into the stop dimension, with each row's action."""
    data = DataFolder(spark, data_dir)
    records = extract_feed_records(data.landing.read(STOPS), STOPS)
    incoming = rules.current_stops(records.withColumn("id", struct(*DOCUMENT_ORDER)))
    return merge.upsert(rules.current_stops(data.stops), incoming, DIM_STOPS.key)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a bronze stop table from its spec, load the history into it and read it back."""
    table = Warehouse.scratch(spark)[BRONZE_STOPS].create()
    table.append(DataFolder(spark, data_dir).stops)
    return table.read()


def checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current, then uncleaned lines into silver; report each outcome and the row counts."""
    history = DataFolder(spark, data_dir).lines
    table = Warehouse.scratch(spark)[SILVER_LINES]

    def try_upsert(name: str, batch: DataFrame) -> tuple[str, int, bool, int]:
        accepted = True
        try:
            table.upsert(batch)
        except ConstraintViolationError:
            accepted = False
        return name, batch.count(), accepted, table.read().count()

    input_batches = {
        "current lines": rules.current_lines(history),
        "uncleaned history": history,
    }
    results = [try_upsert(name, batch) for name, batch in input_batches.items()]
    schema = "batch string, offered_rows bigint, accepted boolean, stored_rows bigint"
    return create_literal_df(spark, results, schema)


def _read_exploded_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    responses = deduplicate_responses(DataFolder(spark, data_dir).landing.read(feed))
    return explode_documents(
        decode(responses, feed.schema()).drop("received_at", "body"), feed
    )


def _record_index() -> Column:
    return element_at("position", -1).alias("record_index")
