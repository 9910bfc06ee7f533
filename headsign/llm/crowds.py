"""Link dense clusters of similar sets exactly, without emitting every similar pair.

Dense clusters arise when many documents quote one passage, or one text has thousands of edits.

1. Prefix filtering: similar sets share one of their rarest items (Xiao, Wang, Lin and Yu,
   "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). Grouping by those items
   breaks up clusters caused by a shared passage.
2. Each group is split into task-sized blocks, and its most typical set, the hub, is replicated to
   every block. This links the edits of one text in a single linear pass.
3. Only outliers, the sets that are not connected to their hub but share enough items to match
   another set, are compared with the other blocks. Pages that fill one template with unique words
   produce no outliers.

A task returns at most one link per set, regardless of how many pairs are similar.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from headsign.operators.skew import salted_join
from headsign.session import materialize, materialize_measured

# A set's weight is its item count plus a fixed overhead, bounding both items and sets per block.
BLOCK_WEIGHT = 2**19
SET_WEIGHT = 2**9
# Items found in more than 1 in this many of a block's sets are counted by matrix multiplication.
COMMON_ITEM_THRESHOLD = 32
ITEMS_PER_PRODUCT = 2048


def link_similar_sets(
    sets: DataFrame, threshold: Fraction, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return links (``source``, ``target``) with the similarity graph's connected components.

    ``sets`` has one row per ``node``, with its distinct ``items``. Two sets are similar if their
    Jaccard similarity is at least ``threshold``.
    """
    sorted_sets, metrics = materialize_measured(
        _sort_items_by_frequency(sets, threshold), sets=count("*")
    )
    if not metrics["sets"]:
        return sorted_sets.select(
            col("node").alias("source"), col("node").alias("target")
        )

    weight = size("items") + SET_WEIGHT
    num_blocks = least(ceil(F.sum(weight) / block_weight), count("*"))
    members = materialize(
        _assign_groups(sorted_sets).join(sorted_sets.drop("front", "anchor"), "node")
    )
    groups, metrics = materialize_measured(
        members.groupBy("group").agg(
            F.max(struct("typicality", "node"))["node"].alias("hub"),
            F.min("size").alias("least_size"),
            num_blocks.alias("blocks"),
            count("*").alias("sets"),
        ),
        split=count_if(col("blocks") > 1),
    )
    # Prune sets with too few shared items to match even the smallest set in their group.
    numerator, denominator = threshold.as_integer_ratio()
    min_scaled_overlap = (col("size") + col("least_size")) * numerator
    can_match = (
        size("items").cast("bigint") * (numerator + denominator) >= min_scaled_overlap
    )
    candidates = salted_join(members, groups, ["group"], groups, ["node"]).filter(
        can_match
    )
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("node") == col("hub"), all_block_ids).otherwise(
        array(_block_id("blocks"))
    )
    links = materialize(
        _link_tiles(candidates.withColumn("tile", explode(block_ids)), threshold)
    )
    if metrics["split"]:
        split_members = candidates.filter("blocks > 1").join(links, ["group", "node"])
        flagged = split_members.withColumn("stray", col("root") != col("hub")).drop(
            "root"
        )
        flagged = materialize(flagged.filter("node != hub"))
        outlier_groups = materialize(
            flagged.groupBy("group", "stray")
            .agg(num_blocks.alias("stray_blocks"))
            .filter("stray")
        )
        to_compare = salted_join(
            flagged, outlier_groups.drop("stray"), ["group"], groups, ["node"]
        )
        links = links.union(
            _link_tiles(
                to_compare.withColumn("tile", _outlier_block_pairs()), threshold
            )
        )
    return links.filter("node != root").select("node", "root").toDF("source", "target")


def _sort_items_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shared ``items``, rarest first, and its prefix (``front``).

    Any similar set contains a prefix item. Items unique to a set count towards ``size`` only. Sets
    with too many unique items to match any other set are dropped.
    """
    set_items = sets.select(
        "node", size("items").cast("bigint").alias("size"), "items"
    ).select("node", "size", explode("items").alias("item"))
    shared_items = materialize(set_items.groupBy("item").count().filter("count > 1"))
    ranked = (
        salted_join(set_items, shared_items, ["item"], shared_items, ["node"])
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "item"))).alias("ranked"),
            (F.sum("count") / sqrt("size")).alias("typicality"),
        )
    )
    min_overlap = ceil(col("size") * threshold.numerator / threshold.denominator)
    prefix_length = (size("ranked") - min_overlap + 1).cast("int")
    return ranked.filter(prefix_length > 0).select(
        "node",
        "size",
        "typicality",
        col("ranked.item").alias("items"),
        F.slice("ranked.item", 1, prefix_length).alias("front"),
        element_at("ranked", prefix_length).alias("anchor"),
    )


def _assign_groups(sorted_sets: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` rows such that sets sharing a prefix item share a group.

    The sets for an item can be assigned to any group, provided they stay together. To limit
    replication, each item points to the most frequent prefix item among its sets, and pointer
    jumping resolves the items of a cluster to a common root.
    """
    prefix_items = sorted_sets.select("node", "anchor", explode("front").alias("item"))
    pointers = prefix_items.groupBy("item").agg(
        F.max("anchor")["item"].alias("group"), count("*").alias("sets")
    )
    pointers = materialize(pointers.filter("sets > 1"))
    changed = True
    while changed:
        targets = pointers.groupBy("group").count()
        jumps = (
            pointers.filter("item != group")
            .select("item", "group")
            .toDF("group", "next")
        )
        jumps, metrics = materialize_measured(
            jumps.join(targets, "group"), moved=count("*")
        )
        if changed := metrics["moved"]:
            joined = salted_join(pointers, jumps, ["group"], jumps, ["item"], "left")
            pointers = materialize(
                joined.select("item", coalesce("next", "group").alias("group"), "sets")
            )
    grouped = salted_join(
        prefix_items.drop("anchor"), pointers, ["item"], pointers, ["node"]
    )
    return grouped.select("group", "node").distinct()


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("node"), col(blocks))


def _outlier_block_pairs() -> Column:
    """Explode a set into the pairs of blocks that include its own block and an outlier block.

    Outlier blocks are numbered first.
    """
    outlier_blocks = col("stray_blocks")
    is_outlier = col("stray")
    block = when(is_outlier, _block_id("stray_blocks")).otherwise(
        outlier_blocks + _block_id("blocks")
    )
    others = sequence(
        lit(0), outlier_blocks + when(is_outlier, col("blocks")).otherwise(0) - 1
    )
    return explode(
        transform(
            others, lambda other: array(least(block, other), greatest(block, other))
        )
    )


def _link_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's connected component ``root`` within each tile, preferring the hub."""
    numerator, denominator = threshold.as_integer_ratio()

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        sizes = tile["size"].to_numpy()
        overlaps = _count_overlaps(tile["items"].combine_chunks())
        adjacency = overlaps * (numerator + denominator) >= np.add.outer(
            sizes * numerator, sizes * numerator
        )
        hub_first = np.argsort(nodes != tile["hub"].to_numpy(), kind="stable")
        roots = nodes[_find_component_roots(adjacency, hub_first)]
        return pa.table({"group": tile["group"], "node": nodes, "root": roots})

    tiles = members.select("group", "tile", "hub", "node", "size", "items").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(link_tile, "group bigint, node bigint, root bigint")


def _count_overlaps(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    items = sets.flatten().to_numpy()
    order = np.argsort(items, kind="stable")
    items = items[order]
    set_ids = pc.list_parent_indices(sets).to_numpy()[order]
    item_counts = np.unique(items, return_counts=True)[1]
    is_common = np.repeat(
        item_counts > max(len(sets) // COMMON_ITEM_THRESHOLD, 1), item_counts
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)

    rare_indices = np.flatnonzero(~is_common)
    offset = 1
    while len(rare_indices := rare_indices[rare_indices + offset < len(items)]):
        rare_indices = rare_indices[items[rare_indices] == items[rare_indices + offset]]
        np.add.at(overlaps, (set_ids[rare_indices], set_ids[rare_indices + offset]), 1)
        offset += 1
    overlaps += overlaps.T

    columns = np.unique(items[is_common], return_inverse=True)[1]
    set_ids = set_ids[is_common]
    for first_col in range(0, columns.max(initial=-1) + 1, ITEMS_PER_PRODUCT):
        start, stop = np.searchsorted(
            columns, [first_col, first_col + ITEMS_PER_PRODUCT]
        )
        incidence = np.zeros((len(sets), columns[stop - 1] - first_col + 1), np.float32)
        incidence[set_ids[start:stop], columns[start:stop] - first_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each node's root: the first node in ``order`` from its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
