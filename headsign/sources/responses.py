"""Decode response bodies into documents and flat records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import StructType

from headsign.functions.documents import MALFORMED_FIELD, SINGLE_PREFIX, parse_document
from headsign.functions.times import parse_wall_time
from headsign.model.feeds import Feed, Level
from headsign.model.tables import POLL, TIME
from headsign.operators.batches import latest_batch
from headsign.operators.nested import explode_records, flatten_structs
from headsign.operators.running import Ordering, order_by_id, number_rows
from headsign.session import materialize, materialize_measured, estimate_split_count

MALFORMED = "malformed"
MISSING_PATH = "missing_path"
UNEXPECTED_SHAPE = "unexpected_shape"
DOCUMENT_ORDER = ("response_id", "position")
# Each response contains many records, so limit row numbering to 2**8 responses per task.
RESPONSE_BLOCK_BITS = 8


@dataclass(frozen=True)
class ParsedResponses:
    """The result of one parsing pass: extracted records and invalid responses that yielded none."""

    records: DataFrame
    faulty: DataFrame
    fault_count: int


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``.

    Duplicates are detected from the IDs alone, so only their bodies are shuffled. An input with
    fewer splits than cores is fully repartitioned instead, which also parallelizes parsing.
    """
    if (
        estimate_split_count(responses)
        < responses.sparkSession.sparkContext.defaultParallelism
    ):
        return _repartition_and_deduplicate(responses)
    counts = responses.groupBy("response_id").count()
    duplicate_ids, metrics = materialize_measured(
        counts.filter("count > 1"), ids=count("*")
    )
    if not metrics["ids"]:
        return responses
    deduplicated = responses.join(
        duplicate_ids, "response_id", "left_semi"
    ).dropDuplicates(["response_id"])
    return responses.join(duplicate_ids, "response_id", "left_anti").union(deduplicated)


def decode(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``body`` into a ``document`` column using :func:`parse_document`."""
    # Filters can't be pushed below a generator, so explode keeps Spark from re-parsing the body.
    return responses.withColumn(
        "document", explode(array(parse_document("body", schema)))
    )


def envelope_error(feed: Feed) -> Column:
    """Return the error code for a decoded response's envelope, or null if it is valid."""
    return (
        when(isnull("document"), MALFORMED)
        .when(col("document")[MALFORMED_FIELD], UNEXPECTED_SHAPE)
        .when(isnull(f"document.{feed.outer_list}"), MISSING_PATH)
    )


def records_array(feed: Feed) -> Column:
    """Return all records of a decoded response as one non-null array, in document order."""

    def flatten_records(node: Column, depth: int) -> Column:
        level = feed.levels[depth]
        child = node[level.name]
        if depth + 1 == len(feed.levels):
            return coalesce(child, array())
        if not level.is_list:
            return flatten_records(child, depth + 1)
        record_arrays = transform(
            child, lambda element: flatten_records(element, depth + 1)
        )
        return coalesce(flatten(record_arrays), array())

    return flatten_records(col("document"), 0)


def explode_documents(
    decoded: DataFrame, feed: Feed, keep_empty: bool = False
) -> DataFrame:
    """Explode documents into one row per raw record, with its parent fields and ``position``."""
    meta_paths = [("document", *path) for path in feed.inherited_paths]
    return explode_records(
        decoded, ("document", *feed.record_path), meta_paths, keep_empty
    )


def to_bronze_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Flatten exploded records and apply the column names and types of the feed's bronze table."""
    renamed = flatten_structs(records).withColumnsRenamed(feed.column_names)
    time_columns = [
        name for name, data_type in feed.bronze.columns.items() if data_type == TIME
    ]
    return renamed.withColumns(
        {name: parse_wall_time(col(name)) for name in time_columns}
    )


def extract_feed_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Extract typed records and ``DOCUMENT_ORDER`` columns from a batch or stream of responses."""
    decoded = decode(responses, feed.schema()).select("response_id", "document")
    return to_bronze_columns(explode_documents(decoded, feed), feed)


def landing_order() -> Ordering:
    """Return the ordering of records by response ID, then by position within the document."""
    return order_by_id(*DOCUMENT_ORDER, block_bits=RESPONSE_BLOCK_BITS)


def extract_bronze_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return every poll's records in the bronze schema, including unchanged ones bronze omits."""
    numbered = number_rows(
        parse_responses(responses, feed).records, "id", landing_order()
    )
    return materialize(numbered.select(*feed.bronze.columns))


def parse_responses(responses: DataFrame, feed: Feed) -> ParsedResponses:
    """Parse each distinct response once and materialize the result."""
    return _parse_distinct_responses(deduplicate_responses(responses), feed)


def parse_responses_with_shapes(responses: DataFrame, feed: Feed) -> ParsedResponses:
    """Like :func:`parse_responses`, but for debugging feeds that send objects instead of arrays.

    Adds ``record_no`` (position in the response) and ``object_levels`` (count of such ancestors).
    """
    marker_columns = {
        level.name: SINGLE_PREFIX + level.name
        for level in feed.levels[:-1]
        if level.is_list
    }

    def add_marker_field(level: Level) -> Level:
        marker = marker_columns.get(level.name)
        return (
            replace(level, fields={**level.fields, marker: marker}) if marker else level
        )

    parsed = parse_responses(
        responses, replace(feed, levels=tuple(map(add_marker_field, feed.levels)))
    )
    response_window = Window.partitionBy("response_id").orderBy("position")
    object_level_count = sum(
        (isnotnull(marker).cast("int") for marker in marker_columns.values()), lit(0)
    )
    records = parsed.records.select(
        "response_id",
        row_number().over(response_window).alias("record_no"),
        object_level_count.alias("object_levels"),
        *[name for name in feed.bronze.columns if name != "id"],
    )
    return replace(parsed, records=records)


def parse_poll_times(responses: DataFrame, feed: Feed) -> ParsedResponses:
    """Parse only ``response_id`` and poll time. Unlike :func:`parse_responses`, keep duplicates."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if estimate_split_count(responses) < parallelism:
        responses = responses.repartition(parallelism, "response_id")
    validated = _decode_and_validate(responses, feed, feed.schema(StructType()))
    exploded = explode_documents(validated, feed, keep_empty=True)
    exploded = exploded.withColumnsRenamed(feed.column_names)
    # One row per record array is enough to get the poll time.
    first_records = exploded.filter(
        isnull("position") | (element_at("position", -1) == 0)
    )
    pages = first_records.select(
        "response_id", "received_at", "body", "problem", "position", POLL
    )
    timestamped_pages = pages.withColumn(POLL, parse_wall_time(col(POLL)))
    return _materialize_parsed_responses(timestamped_pages, feed, ["response_id", POLL])


def get_latest_poll_pages(poll_times: ParsedResponses) -> DataFrame:
    """Return the ID and poll time of each response with records in the latest timestamped poll."""
    return materialize(
        latest_batch(poll_times.records, POLL, null_is_newest=False).distinct()
    )


def parse_latest_poll(responses: DataFrame, feed: Feed) -> ParsedResponses:
    """Fully parse only the latest timestamped poll, but report invalid responses from all polls."""
    poll_times = parse_poll_times(responses, feed)
    pages = responses.join(
        get_latest_poll_pages(poll_times), "response_id", "left_semi"
    )
    # A poll's pages are stored together, so repartition them to parallelize parsing.
    records = _parse_distinct_responses(
        _repartition_and_deduplicate(pages), feed
    ).records
    return replace(
        poll_times, records=latest_batch(records, POLL, null_is_newest=False)
    )


def _repartition_and_deduplicate(responses: DataFrame) -> DataFrame:
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    return responses.repartition(parallelism, "response_id").dropDuplicates(
        ["response_id"]
    )


def _parse_distinct_responses(responses: DataFrame, feed: Feed) -> ParsedResponses:
    exploded = explode_documents(
        _decode_and_validate(responses, feed, feed.schema()), feed, keep_empty=True
    )
    columns = dict.fromkeys(
        [*DOCUMENT_ORDER, *feed.bronze.columns, *feed.column_names.values()]
    )
    return _materialize_parsed_responses(
        to_bronze_columns(exploded, feed),
        feed,
        [name for name in columns if name != "id"],
    )


def _decode_and_validate(
    responses: DataFrame, feed: Feed, schema: StructType
) -> DataFrame:
    return (
        decode(responses, schema)
        .withColumn("problem", envelope_error(feed))
        .withColumn("body", when(isnotnull("problem"), col("body")))
    )


def _materialize_parsed_responses(
    exploded: DataFrame, feed: Feed, columns: Sequence[str]
) -> ParsedResponses:
    materialized, metrics = materialize_measured(exploded, faults=count("problem"))
    invalid_responses = materialized.filter(isnotnull("problem")).withColumn(
        "feed", lit(feed.name)
    )
    return ParsedResponses(
        records=materialized.filter(isnotnull("position")).select(*columns),
        faulty=invalid_responses.select(*feed.quarantine.columns),
        fault_count=metrics["faults"],
    )
