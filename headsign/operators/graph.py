"""Iterative graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Iteration state is checkpointed to the shared folder, which truncates query plans and lets a job
recover from executor loss. No algorithm limits path length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from headsign.operators.rows import keep_first
from headsign.session import IterationCheckpointer, materialize, materialize_measured

ITERATIONS_PER_CHECKPOINT = 10
POOL_SHARDS = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another, with a representative node as its ``component``.

    Each iteration contracts every node into its neighbour with the lowest hash, which shrinks the
    graph by a constant factor regardless of topology. See Bögeholz, Brand and Todor, "In-database
    Connected Component Analysis" (ICDE 2020).
    """

    def normalize_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
        endpoints = [least("source", "target"), greatest("source", "target")]
        non_loop_edges = raw_edges.filter(col("source") != col("target")).select(
            endpoints
        )
        distinct_edges, metrics = materialize_measured(
            non_loop_edges.toDF("source", "target").distinct(), edges=count("*")
        )
        return distinct_edges, metrics["edges"]

    remaining_edges, edge_count = normalize_edges(edges)
    mappings = []
    while edge_count:
        seed = lit(len(mappings))
        ranked_endpoints = [
            struct(xxhash64(seed, endpoint).alias("rank"), col(endpoint).alias("node"))
            for endpoint in ("source", "target")
        ]
        mapping = materialize(
            remaining_edges.select(
                explode(array("source", "target")).alias("node"),
                least(*ranked_endpoints).alias("best"),
            )
            .groupBy("node")
            .agg(F.min("best")["node"].alias("component"))
        )
        mappings.append(mapping)
        remaining_edges, edge_count = normalize_edges(
            remaining_edges.join(mapping.toDF("source", "new_source"), "source")
            .join(mapping.toDF("target", "new_target"), "target")
            .select(
                col("new_source").alias("source"), col("new_target").alias("target")
            )
        )

    components = (
        mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components)


def relax_until_converged(
    initial_costs: DataFrame,
    cost_cols: Sequence[str],
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum cost of reaching each ``node`` from the nodes in ``initial_costs``.

    ``expand_frontier`` takes the nodes that improved in the last iteration and returns the nodes
    reachable from them, with candidate costs. The search ends when no cost improves.
    """
    best_costs = initial_costs.withColumn("_improved", lit(True))
    checkpointer = IterationCheckpointer()
    while True:
        new_costs = expand_frontier(
            best_costs.filter("_improved").drop("_improved")
        ).select("node", *cost_cols)
        current_costs = best_costs.withColumn("_improved", lit(False))
        candidates = current_costs.unionByName(
            new_costs.withColumn("_improved", lit(True))
        )
        best_costs, metrics = checkpointer.advance(
            keep_first(candidates, ["node"], [*cost_cols, "_improved"]),
            improved=count_if("_improved"),
        )
        if not metrics["improved"]:
            return best_costs.drop("_improved")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node``'s shortest ``distance``, breaking ties by fewest ``links``.

    Edges have a positive integer ``weight``, a ``trail`` ID and a ``step`` within that trail;
    consecutive steps must be connected. Each iteration relaxes a whole trail with a running
    minimum, so the iteration count depends on a path's trail changes rather than its edge count.
    """
    trail_window = Window.partitionBy("trail").orderBy("step")
    segment_window = Window.partitionBy("trail", "stretch").orderBy("step")
    segments = materialize(
        edges.withColumn(
            "stretch", col("step") - row_number().over(trail_window)
        ).withColumn("covered", F.sum("weight").over(segment_window))
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        cost_offset = struct(
            (col("distance") - col("covered") + col("weight")).alias("distance"),
            (col("links") - col("step") + 1).alias("links"),
        )
        min_offset = F.min(when(isnotnull("distance"), cost_offset)).over(
            segment_window
        )
        return (
            segments.join(
                frontier.withColumnRenamed("node", "source"), "source", "left"
            )
            .withColumn("best", min_offset)
            .filter(isnotnull("best"))
            .select(
                col("target").alias("node"),
                (col("best.distance") + col("covered")).alias("distance"),
                (col("best.links") + col("step")).alias("links"),
            )
        )

    initial_costs = origins.withColumns(
        {"distance": lit(0).cast("bigint"), "links": lit(0)}
    )
    return relax_until_converged(initial_costs, ["distance", "links"], expand_frontier)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s weighted PageRank ``score`` after a fixed number of iterations.

    Rank from teleportation and dangling nodes is distributed uniformly. A virtual pool node with a
    null ID holds that uniform share, and a node's score is its partial score plus the pool's. Each
    iteration is then a single join and sum, with no separate global aggregate.
    """
    edges = materialize(edges)
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    nodes, metrics = materialize_measured(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing")),
        nodes=count("*"),
    )
    uniform_share = 1 / max(metrics["nodes"], 1)
    pool_node = lit(None).cast(nodes.schema["node"].dataType)

    edge_transitions = edges.join(nodes.toDF("source", "outgoing"), "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    teleport_prob = when(col("outgoing") > 0, 1 - damping).otherwise(1.0)
    node_transitions = edge_transitions.union(
        nodes.select("node", pool_node, teleport_prob * uniform_share)
    )
    pool_transitions = node_transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    # The pool links to every node, so salt its edges to avoid skew and replicate its row per salt.
    transitions = materialize(
        node_transitions.withColumn("shard", lit(0)).union(
            pool_transitions.select(
                pool_node, "target", "share", pmod(F.hash("target"), lit(POOL_SHARDS))
            )
        )
    )
    shards = sequence(lit(0), when(isnull("node"), POOL_SHARDS - 1).otherwise(0))
    join_condition = col("node").eqNullSafe(col("source")) & (
        col("copy") == col("shard")
    )

    partial_scores = nodes.limit(1).select(
        pool_node.alias("node"), lit(uniform_share).alias("part")
    )
    for iteration in range(1, iterations + 1):
        partial_scores = (
            partial_scores.withColumn("copy", explode(shards))
            .join(transitions, join_condition)
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("part") * col("share")).alias("part"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            partial_scores = materialize(partial_scores)

    pool_score = partial_scores.filter(isnull("node")).agg(F.sum("part")).scalar()
    scores = nodes.join(partial_scores, "node", "left")
    return scores.select("node", (zeroifnull("part") + pool_score).alias("score"))
