"""Version history and change feeds derived from the polls in the bronze layer.

Every function first deduplicates its input to one row per key and poll, so a window partition
has at most one row per poll, however often the feed repeated that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from headsign.functions.missing import is_present, all_not_null
from headsign.model import rules
from headsign.model.tables import LINE_ATTRIBUTES, POLL, STOP_ATTRIBUTES
from headsign.operators.asof import join_as_of
from headsign.operators.batches import get_next_batch_times, get_batch_times
from headsign.operators.rows import keep_last
from headsign.operators.running import (
    order_by_time,
    sum_before,
    with_running_aggregates,
)
from headsign.session import materialize


def stop_history(stops: DataFrame) -> DataFrame:
    """Return one row per stop version (SCD Type 2), valid until the next version's first poll."""
    poll_window = Window.partitionBy("stop_code").orderBy(POLL)
    version_window = Window.partitionBy("stop_code").orderBy("version")
    attributes = struct(*STOP_ATTRIBUTES)
    return (
        rules.stop_descriptions(stops)
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(poll_window))
        )
        .withColumn("version", count_if("changed").over(poll_window).cast("int"))
        .groupBy("stop_code", "version", *STOP_ATTRIBUTES)
        .agg(F.min(POLL).alias("valid_from"), count("*").alias("polls"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "stop_code", "version", *STOP_ATTRIBUTES, "valid_from", "valid_to", "polls"
        )
    )


def line_change_log(lines: DataFrame) -> DataFrame:
    """Return one row per line, poll and attribute that changed since the line's previous poll."""
    deduped = keep_last(rules.complete_lines(lines), ["line_ref", POLL], ["id"])
    previous = lag(struct(*LINE_ATTRIBUTES)).over(
        Window.partitionBy("line_ref").orderBy(POLL)
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in LINE_ATTRIBUTES
    ]
    return (
        deduped.withColumn("previous", previous)
        .filter(isnotnull("previous"))
        .select("line_ref", col(POLL).alias("changed_at"), inline(array(comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def stop_snapshot_changes(stops: DataFrame) -> DataFrame:
    """Return the stops added, removed or changed between consecutive snapshots."""
    compare_cols = sorted(STOP_ATTRIBUTES)
    attributes = struct(
        [when(is_present(stops, name), col(name)).alias(name) for name in compare_cols]
    )
    deduped = keep_last(
        stops.filter(all_not_null([POLL, "stop_code"])), [POLL, "stop_code"], ["id"]
    )
    snapshots = deduped.select(POLL, "stop_code", attributes)
    poll_pairs = get_next_batch_times(stops, POLL).dropna().toDF("earlier", POLL)
    old = snapshots.toDF("earlier", "stop_code", "old").join(poll_pairs, "earlier")
    new = snapshots.toDF(POLL, "stop_code", "new").join(poll_pairs, POLL, "left_semi")

    def name_if_changed(name: str) -> Column:
        return when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)

    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_cols = concat_ws(",", *map(name_if_changed, compare_cols))
    return (
        old.join(new, [POLL, "stop_code"], "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            POLL,
            "stop_code",
            change.alias("change_type"),
            when(change == "changed", changed_cols).alias("changed_columns"),
        )
    )


def stale_dimension_rows(
    calls: DataFrame, lines: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return known lines and stops missing from the latest poll, with counts of later calls."""
    stale_lines = _find_stale_keys(
        "line", "line_ref", lines, rules.complete_lines(lines)
    )
    stale_stops = _find_stale_keys(
        "stop", "stop_code", stops, rules.stop_descriptions(stops)
    )
    stale_keys = materialize(stale_lines.union(stale_stops))
    refs = calls.select(
        POLL, col("line_ref").alias("line"), col("stop_code").alias("stop")
    )
    call_counts = (
        refs.unpivot(POLL, ["line", "stop"], "dimension", "code")
        .groupBy("dimension", "code", POLL)
        .count()
        .join(stale_keys, ["dimension", "code"])
        .filter(col(POLL) > col("last_listed"))
        .groupBy("dimension", "code")
        .agg(F.sum("count").alias("calls_since"))
    )
    return stale_keys.join(call_counts, ["dimension", "code"], "left").fillna(
        0, "calls_since"
    )


def calls_with_stop_as_of(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Join each clean call to its stop's attributes as of the call's poll time."""
    descriptions = rules.stop_descriptions(stops).select(
        "stop_code",
        "stop_name",
        "logical_stop_code",
        "longitude",
        "latitude",
        col(POLL).alias("described_at"),
    )
    clean_calls = rules.clean_calls(calls).select("id", "stop_code", POLL)
    return join_as_of(clean_calls, descriptions, ["stop_code"], POLL, "described_at")


def _find_stale_keys(
    dimension: str, key: str, feed: DataFrame, known: DataFrame
) -> DataFrame:
    later_poll_counts = with_running_aggregates(
        get_batch_times(feed, POLL),
        order_by_time(POLL, descending=True),
        polls_missed=sum_before(lit(1)),
    )
    return (
        feed.groupBy(key)
        .agg(F.max(POLL).alias(POLL))
        .join(known.select(key).distinct(), key)
        .join(later_poll_counts.filter(col("polls_missed") > 0), POLL)
        .select(lit(dimension), key, POLL, "polls_missed")
        .toDF("dimension", "code", "last_listed", "polls_missed")
    )
