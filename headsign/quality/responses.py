"""Audit the structure, fields and timestamps of landed responses."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructType

from headsign.functions.times import parse_utc_time, parse_wall_time, seconds_between
from headsign.model.feeds import FEEDS, TIMETABLE, Feed
from headsign.model.tables import QUARANTINE, TEXT
from headsign.operators.running import (
    order_by_time,
    max_before,
    with_running_aggregates,
)
from headsign.session import materialize
from headsign.sources.landing import LandingZone
from headsign.sources.responses import (
    decode,
    envelope_error,
    deduplicate_responses,
    records_array,
)
from headsign.sources.warehouse import Warehouse

UNDECLARED_FIELD = "undeclared_field"
NESTED_OBJECTS = ("Extension", "Location")
# Parses an object with arbitrary fields; nested objects remain JSON strings.
GENERIC_OBJECT_TYPE = MapType(TEXT, TEXT)


def find_invalid_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Find responses that are malformed, lack the record path or have undeclared fields."""

    def has_undeclared_keys(objects: Column, parent_path: str = "") -> Column:
        path_parts = (path.rpartition(".") for path in feed.declared_paths)
        declared_keys = [
            name for parent, _, name in path_parts if parent == parent_path
        ]
        observed_keys = flatten(transform(array_compact(objects), map_keys))
        return size(array_except(observed_keys, lit(declared_keys))) > 0

    def has_undeclared_field(records: Column) -> Column:
        nested_checks = [
            has_undeclared_keys(_distinct_objects(records, name), name)
            for name in NESTED_OBJECTS
        ]
        return reduce(or_, nested_checks, has_undeclared_keys(records))

    has_undeclared = exists(array(records_array(feed)), has_undeclared_field)
    return (
        decode(deduplicate_responses(responses), feed.schema(GENERIC_OBJECT_TYPE))
        .withColumn(
            "problem", envelope_error(feed).when(has_undeclared, UNDECLARED_FIELD)
        )
        .filter(isnotnull("problem"))
        .withColumn("feed", lit(feed.name))
        .select(*QUARANTINE.columns)
    )


def quarantine_invalid_responses(
    warehouse: Warehouse, landing: LandingZone
) -> DataFrame:
    """Store the invalid responses from all feeds in the quarantine table and return them."""
    per_feed = [find_invalid_responses(landing.read(feed), feed) for feed in FEEDS]
    invalid_responses = materialize(reduce(DataFrame.union, per_feed))
    warehouse[QUARANTINE].append_new(invalid_responses)
    return invalid_responses


def profile_fields(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the record count, null count and first- and last-seen times for each field path."""
    field, value = col("field"), col("value")
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Nested objects repeat, so group by their JSON string first to parse each only once.
    top_level_fields = (
        decode(deduplicate_responses(responses), feed.schema(GENERIC_OBJECT_TYPE))
        .select("received_at", explode(records_array(feed)).alias("record"))
        .select("received_at", "received_at", explode("record"))
        .toDF("first_seen", "last_seen", "field", "value")
        .groupBy(
            field,
            value.isNull().alias("is_null"),
            when(field.isin(*NESTED_OBJECTS), value).alias("nested"),
        )
        .agg(count("*").alias("records"), *time_range_aggs)
    )

    def build_nested_path(entry: Column) -> Column:
        path = concat(field, lit("."), entry["key"])
        return struct(path.alias("path"), entry["value"].isNull().alias("is_null"))

    nested_paths = transform(
        map_entries(from_json("nested", GENERIC_OBJECT_TYPE)), build_nested_path
    )
    paths = array_append(
        coalesce(nested_paths, array()), struct(field.alias("path"), "is_null")
    )
    return (
        top_level_fields.select("records", "first_seen", "last_seen", inline(paths))
        .groupBy("path")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(col("records") * col("is_null").cast("int")).alias("null_count"),
            *time_range_aggs,
        )
        .select(
            lit(feed.name).alias("feed"),
            col("path").alias("field_path"),
            col("path").isin(feed.declared_paths).alias("declared"),
            "record_count",
            "null_count",
            "first_seen",
            "last_seen",
        )
    )


def refetched_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Find non-empty responses that duplicate an earlier response's body under a new id.

    Loads cannot distinguish these from new pages, so their incomplete records are stored twice.
    Only digests are shuffled, never the bodies.
    """
    pages = materialize(
        decode(responses, feed.schema(StructType()))
        .select("response_id", sha2("body", 256), size(records_array(feed)))
        .toDF("response_id", "digest", "records")
        .filter(col("records") > 0)
        .distinct()
    )
    first_id = col("first_response_id")
    duplicate_digests = (
        pages.groupBy("digest")
        .agg(
            F.min("response_id").alias("first_response_id"), count("*").alias("fetches")
        )
        .filter(col("fetches") > 1)
    )
    return (
        pages.join(materialize(duplicate_digests), "digest")
        .filter(col("response_id") != first_id)
        .select(lit(feed.name).alias("feed"), "response_id", first_id, "records")
    )


def audit_poll_times(responses: DataFrame) -> DataFrame:
    """Audit timetable polls in UTC order for gaps and landing delays.

    The layers store only wall-clock time. A poll is ``misordered`` if an earlier poll has the same
    or a later wall-clock time, as happens when daylight saving time ends. Such a poll would never
    be selected as the latest.
    """
    delivery_schema = replace(TIMETABLE, levels=TIMETABLE.levels[:2]).schema(
        StructType()
    )
    timestamps = decode(responses, delivery_schema).select(
        "response_id",
        "received_at",
        explode(f"document.{TIMETABLE.outer_list}.ResponseTimestamp").alias("stamp"),
    )
    timestamp = col("stamp")
    polls = materialize(
        timestamps.withColumns(
            {
                "utc_time": parse_utc_time(timestamp),
                "wall_time": parse_wall_time(timestamp),
            }
        )
        .filter(isnotnull("wall_time"))
        .groupBy("utc_time", "wall_time")
        .agg(
            countDistinct("response_id").alias("responses"),
            F.max("received_at").alias("landed"),
        )
    )
    return with_running_aggregates(
        polls,
        order_by_time("utc_time", "wall_time"),
        previous=max_before(col("utc_time")),
        latest_wall_time=max_before(col("wall_time")),
    ).select(
        "utc_time",
        "wall_time",
        "responses",
        seconds_between("previous", "utc_time").alias("gap_seconds"),
        seconds_between("utc_time", "landed").alias("landing_seconds"),
        (col("latest_wall_time") >= col("wall_time"))
        .eqNullSafe(True)
        .alias("misordered"),
    )


def _distinct_objects(records: Column, field_name: str) -> Column:
    """Return the distinct nested objects under ``field_name``, parsing each only once."""
    json_strings = array_distinct(transform(records, lambda record: record[field_name]))
    return transform(json_strings, lambda text: from_json(text, GENERIC_OBJECT_TYPE))
