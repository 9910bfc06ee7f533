"""Network topology: line overlap, connected components and stop centrality."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from headsign.model.rules import clean_calls
from headsign.network.geography import get_station_lines
from headsign.operators.graph import connected_components, page_rank
from headsign.operators.similarity import find_similar_sets
from headsign.operators.skew import salted_join
from headsign.session import materialize
from headsign.sources.journeys import hops, read_journeys


def line_overlap(
    calls: DataFrame, stops: DataFrame, threshold: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Return line pairs whose station sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        get_station_lines(calls, stops), "line_ref", "logical_stop_code", threshold
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return pairs.withColumn("overlap", col("shared") / union_size).toDF(
        "line_a", "line_b", "stations_a", "stations_b", "shared_stations", "overlap"
    )


def find_network_components(calls: DataFrame) -> DataFrame:
    """Return each served stop with its connected component, labelled by minimum stop code.

    The graph's nodes are lines: each stop links its lines to its minimum ``line_ref``. This needs
    one edge per stop and line, whereas linking a line's stops would need one per pair of stops.
    """
    stop_lines = materialize(
        clean_calls(calls).select("stop_code", "line_ref").distinct()
    )
    min_lines = materialize(
        stop_lines.groupBy("stop_code").agg(F.min("line_ref").alias("node"))
    )
    edges = (
        stop_lines.join(min_lines, "stop_code")
        .select("line_ref", "node")
        .toDF("source", "target")
    )
    labelled = min_lines.join(connected_components(edges), "node", "left").select(
        "stop_code", coalesce("component", "node").alias("network")
    )
    networks = materialize(
        labelled.groupBy("network").agg(
            F.min("stop_code").alias("component"), count("*").alias("component_size")
        )
    )
    # Salt the join to handle skew: most stops usually belong to one component.
    return salted_join(labelled, networks, ["network"], networks, ["stop_code"]).drop(
        "network"
    )


def compute_stop_importance(
    responses: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each stop's PageRank, weighting each link by its hop count."""
    hop_counts = (
        hops(read_journeys(responses, ["stop_code"]))
        .groupBy("from_stop", "to_stop")
        .count()
    )
    scores = page_rank(
        hop_counts.toDF("source", "target", "weight"), iterations, damping
    )
    return scores.withColumnRenamed("node", "stop_code")
