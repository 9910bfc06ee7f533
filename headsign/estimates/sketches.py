"""Compute approximate statistics from small mergeable sketches instead of the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    to_date,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType

from headsign.functions.keys import fingerprint
from headsign.functions.missing import all_not_null
from headsign.functions.times import seconds_between
from headsign.model.rules import clean_calls
from headsign.model.tables import CALL_KEY, DEPARTURE, POLL, POLL_DATE, WHOLE, TableSpec
from headsign.operators.batches import latest_batch
from headsign.operators.membership import build_bloom_filter, probe_bloom_filter
from headsign.sources.tables import Load
from headsign.sources.warehouse import Warehouse

# 2**14 HyperLogLog registers take 16 kB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many codes bounds each count's error to 1 / 70,000 of the total row count.
MAX_TRACKED_CODES = 150_000
BUCKETS_PER_PLACE = 16

DAILY_SKETCHES = TableSpec(
    "daily_call_sketches",
    "gold",
    {POLL_DATE: DateType(), "row_count": WHOLE, "sketch": BinaryType()},
    key=(POLL_DATE,),
)
SEEN_CALLS = TableSpec(
    "seen_calls_filter", "bronze", {"word": WHOLE, "bits": WHOLE, "word_count": WHOLE}
)


def store_daily_sketches(warehouse: Warehouse, calls: DataFrame) -> Load:
    """Upsert a row count and a HyperLogLog sketch of the call keys for each poll date."""
    sketches = (
        calls.filter(isnotnull(POLL))
        .groupBy(to_date(POLL).alias(POLL_DATE))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(fingerprint(CALL_KEY), HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    return warehouse[DAILY_SKETCHES].upsert(sketches)


def distinct_calls(warehouse: Warehouse) -> DataFrame:
    """Estimate daily and cumulative distinct prediction counts using only the stored sketches.

    Merging in a single task is safe: there is one fixed-size sketch per day, regardless of volume.
    """
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(POLL_DATE))
    return (
        warehouse[DAILY_SKETCHES]
        .read()
        .select(
            POLL_DATE,
            "row_count",
            hll_sketch_estimate("sketch").alias("distinct_calls"),
            hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
        )
    )


def lead_time_quantiles(calls: DataFrame) -> DataFrame:
    """Return approximate lead time percentiles per line, in whole seconds."""
    lead_seconds = floor(seconds_between(POLL, DEPARTURE))
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        lead_seconds, list(percentiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return (
        clean_calls(calls)
        .groupBy("line_ref")
        .agg(count("*").alias("call_count"), *quantile_cols)
    )


def frequent_stops(
    calls: DataFrame, k: int = 20, tracked: int = MAX_TRACKED_CODES
) -> DataFrame:
    """Return the top ``k`` stop codes by row count, using a fixed-memory frequent-items sketch.

    The sketch returns only codes whose counts exceed its error bound. Any other codes may fill the
    remaining ranks, so one code per hash bucket is added. All candidates are then counted exactly.
    """
    stop_codes = calls.select("stop_code").filter(isnotnull("stop_code"))
    sketch = call_function("approx_top_k", col("stop_code"), lit(k), lit(tracked))
    frequent_codes = stop_codes.agg(sketch.alias("top")).select(
        explode("top.item").alias("stop_code")
    )
    bucket = pmod(xxhash64("stop_code"), lit(BUCKETS_PER_PLACE * k))
    fallback_codes = (
        stop_codes.groupBy(bucket)
        .agg(F.min("stop_code").alias("stop_code"))
        .select("stop_code")
    )
    # Safe to broadcast: there are at most k candidates from the sketch, plus one per bucket.
    candidates = stop_codes.join(
        broadcast(frequent_codes.union(fallback_codes)), "stop_code", "left_semi"
    )
    counts = candidates.groupBy("stop_code").agg(count("*").alias("estimated_rows"))
    sort_order = [desc("estimated_rows"), "stop_code"]
    rank = row_number().over(Window.orderBy(sort_order))
    return counts.orderBy(sort_order).limit(k).select(rank.alias("place"), "*")


def store_seen_calls(warehouse: Warehouse, history: DataFrame) -> Load:
    """Store a Bloom filter of the historical call keys, using about two bytes per key."""
    return warehouse[SEEN_CALLS].replace(build_bloom_filter(history, CALL_KEY))


def screen_calls(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` from the stored Bloom filter. False means the call is definitely new."""
    return probe_bloom_filter(
        calls, CALL_KEY, warehouse[SEEN_CALLS].read(), "maybe_seen"
    )


def screen_newest_poll(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Store a Bloom filter of all earlier polls' calls and check the latest poll against it.

    Calls with a null key column or poll time are excluded.
    """
    complete_calls = calls.filter(all_not_null([*CALL_KEY, POLL]))
    latest_calls = latest_batch(complete_calls, POLL, serial="id")
    store_seen_calls(
        warehouse,
        complete_calls.filter(col(POLL) < latest_calls.agg(F.max(POLL)).scalar()),
    )
    return screen_calls(warehouse, latest_calls).select(
        "id", "stop_code", "line_ref", "maybe_seen"
    )
