"""Exact proximity joins anywhere on the globe.

Points have an ``id``, a ``longitude`` and a ``latitude``. They are indexed on a grid over
Earth-centred coordinates, so every search is an equi-join on cells plus an exact distance check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from headsign.functions.geo import cartesian_metres, chord_metres, great_circle_metres
from headsign.operators.graph import connected_components
from headsign.session import materialize, materialize_measured

AXES = ("x", "y", "z")
# Tolerance for cell filters, so that floating-point error never drops a pair.
TOLERANCE_METRES = 0.001
# Maximum number of points from one cell that a task compares a point with.
POINTS_PER_CELL_SLICE = 256
# Cell sizes for the nearest-neighbour search, from an octant of the globe down to 4 millimetres.
SEARCH_CELL_SIZES = tuple(2.0**exponent for exponent in range(24, -12, -4))


def find_pairs_within_distance(points: DataFrame, max_metres: float) -> DataFrame:
    """Return all point pairs within ``max_metres`` as structs ``a`` and ``b``, with ``metres``.

    ``a`` has the smaller id. Dense cells are split into slices to distribute them across tasks.
    """
    search_radius = chord_metres(max_metres) + TOLERANCE_METRES
    cell_size = 2 * search_radius
    cartesian_points = _with_cartesian_coordinates(points).withColumn(
        "point", struct(*points.columns)
    )
    indexed_points = cartesian_points.select(
        col("point").alias("b"), _grid_cell(cell_size).alias("cell")
    )
    slice_count = ceil(count("*") / POINTS_PER_CELL_SLICE).alias("slices")
    slices_per_cell = materialize(indexed_points.groupBy("cell").agg(slice_count))

    probes = cartesian_points
    for axis in AXES:
        low, high = (
            floor((col(axis) + offset) / cell_size)
            for offset in (-search_radius, search_radius)
        )
        probes = probes.withColumn(axis, explode(sequence(low, high)))
    # The join has a high fan-out, so its input must not be coalesced into a few partitions.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = (
        probes.select(col("point").alias("a"), struct(*AXES).alias("cell"))
        .join(slices_per_cell, "cell")
        .select(
            "a", "cell", explode(sequence(lit(0), col("slices") - 1)).alias("slice")
        )
        .repartition(num_partitions, "cell", "slice")
    )
    salted = indexed_points.join(slices_per_cell, "cell").withColumn(
        "slice", pmod(xxhash64("b.id"), "slices")
    )
    return (
        probes.join(salted, ["cell", "slice"])
        .filter(col("a.id") < col("b.id"))
        .select("a", "b", _distance_metres("a", "b").alias("metres"))
        .filter(col("metres") <= max_metres)
    )


def nearest(
    queries: DataFrame, sites: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each query ``id`` with its ``nearest`` site, at any distance, and ``metres`` to it.

    Ties go to the smallest site id. Only sites that match on the ``within`` columns are considered,
    and queries with no such site are dropped. The search uses progressively finer grids until cells
    are sparse, at each level pruning the cells that cannot contain a query's nearest site.
    """
    unique_sites = sites.groupBy(*within, "longitude", "latitude").agg(
        F.min("id").alias("id")
    )
    unique_sites = materialize(_with_cartesian_coordinates(unique_sites))
    cell_hierarchy = [
        struct(
            lit(level).alias("level"),
            _grid_cell(parent_size).alias("parent"),
            _grid_cell(cell_size).alias("cell"),
        )
        for level, (parent_size, cell_size) in enumerate(
            zip(SEARCH_CELL_SIZES, SEARCH_CELL_SIZES[1:]), start=1
        )
    ]
    cells, metrics = materialize_measured(
        unique_sites.select("*", inline(array(cell_hierarchy)))
        .groupBy(*within, "level", "parent", "cell")
        .agg(_bounding_box().alias("box"), count("*").alias("spots")),
        crowded=F.max(when(col("spots") > POINTS_PER_CELL_SLICE, col("level"))),
    )
    depth = min((metrics["crowded"] or 0) + 1, len(cell_hierarchy))

    octants = [
        struct(
            [lit(index).cast("bigint").alias(axis) for axis, index in zip(AXES, corner)]
        )
        for corner in product((-1, 0), repeat=len(AXES))
    ]
    candidate_cells = _with_cartesian_coordinates(
        queries.select(*within, "id", "longitude", "latitude")
    )
    candidate_cells = candidate_cells.withColumn("cell", explode(array(octants)))
    query_window = Window.partitionBy(*within, "id")
    for level in range(1, depth + 1):
        candidate_cells = (
            candidate_cells.withColumnRenamed("cell", "parent")
            .join(cells.filter(col("level") == level), [*within, "parent"])
            .withColumn(
                "surely_within",
                F.min(_max_distance_to_box(col("box"))).over(query_window),
            )
            .filter(
                _min_box_distance(_point_box(), col("box"))
                <= col("surely_within") + TOLERANCE_METRES
            )
            .select(candidate_cells.columns)
        )

    leaves = unique_sites.select(
        *within,
        _grid_cell(SEARCH_CELL_SIZES[depth]).alias("cell"),
        _point_struct().alias("site"),
    )
    distance = _distance_metres("query", "site").alias("metres")
    closest = F.min(struct(distance, col("site.id").alias("nearest")))
    return (
        candidate_cells.withColumn("query", _point_struct())
        .join(leaves, [*within, "cell"])
        .groupBy(*within, "id")
        .agg(closest.alias("closest"))
        .select(*within, "id", "closest.nearest", "closest.metres")
    )


def cluster_by_proximity(points: DataFrame, max_metres: float) -> DataFrame:
    """Add a single-linkage ``cluster`` label, linking points at most ``max_metres`` apart.

    Cells are small enough that all points in a cell are linked. The graph therefore uses cells as
    vertices, and one linked pair connects two cells. Pairs within a cell are never enumerated.
    """
    cell_size = (chord_metres(max_metres) - TOLERANCE_METRES) / math.sqrt(len(AXES))
    indexed_points = materialize(
        _with_cartesian_coordinates(points).withColumn("cell", _grid_cell(cell_size))
    )
    components = connected_components(
        _find_linked_cells(indexed_points, max_metres)
    ).toDF("cell", "component")
    labelled = indexed_points.join(components, "cell", "left")
    return labelled.select(
        *points.columns, coalesce("component", "cell").alias("cluster")
    )


def _find_linked_cells(indexed_points: DataFrame, max_metres: float) -> DataFrame:
    """Return the cell pairs connected by at least one pair of points within ``max_metres``."""
    cells = indexed_points.groupBy("cell").agg(
        F.min(_point_struct()).alias("sample"),
        _bounding_box().alias("box"),
        count("*").alias("points"),
    )
    # A sample is within max_metres of every point in its cell, so the samples of linked cells
    # are at most 3 * max_metres apart.
    neighbours, metrics = materialize_measured(
        find_pairs_within_distance(
            cells.select("sample.*", "cell", "box", "points"), 3 * max_metres
        )
        .filter(
            _min_box_distance(col("a.box"), col("b.box"))
            <= chord_metres(max_metres) + TOLERANCE_METRES
        )
        .select(
            col("a.cell").alias("source"),
            col("b.cell").alias("target"),
            (col("metres") <= max_metres).alias("linked"),
            (col("b.points") > POINTS_PER_CELL_SLICE).alias("crowded"),
        ),
        hard=count_if(~col("linked") & col("crowded")),
    )
    cell_points = indexed_points.select("cell", _point_struct())
    source_points = neighbours.filter(~col("linked")).join(
        cell_points.toDF("source", "a"), "source"
    )
    target_points = cell_points.toDF("target", "b")
    candidate_pairs = source_points.filter(~col("crowded")).join(
        target_points, "target"
    )
    edges = neighbours.filter("linked").select("source", "target")
    edges = edges.union(
        candidate_pairs.filter(_distance_metres("a", "b") <= max_metres).select(
            "source", "target"
        )
    )
    if not metrics["hard"]:
        return edges
    queries = source_points.filter("crowded").select("source", "target", "a.*")
    closest = nearest(queries, target_points.select("target", "b.*"), within=["target"])
    matched = queries.join(
        closest.filter(col("metres") <= max_metres), ["target", "id"], "left_semi"
    )
    return edges.union(matched.select("source", "target"))


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(cartesian_metres("longitude", "latitude"))


def _point_struct() -> Column:
    return struct("id", "longitude", "latitude")


def _distance_metres(a: str, b: str) -> Column:
    return great_circle_metres(
        f"{a}.longitude", f"{a}.latitude", f"{b}.longitude", f"{b}.latitude"
    )


def _grid_cell(cell_size: float) -> Column:
    return struct([floor(col(axis) / cell_size).alias(axis) for axis in AXES])


def _box_struct(low: Sequence[Column | str], high: Sequence[Column | str]) -> Column:
    return struct(struct(*low).alias("low"), struct(*high).alias("high"))


def _bounding_box() -> Column:
    return _box_struct(
        *[[bound(axis).alias(axis) for axis in AXES] for bound in (F.min, F.max)]
    )


def _point_box() -> Column:
    return _box_struct(AXES, AXES)


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""

    def axis_gap(axis: str) -> Column:
        gap_before = a["low"][axis] - b["high"][axis]
        gap_after = b["low"][axis] - a["high"][axis]
        return greatest(gap_before, gap_after, lit(0.0))

    return _euclidean_norm([axis_gap(axis) for axis in AXES])


def _max_distance_to_box(box: Column) -> Column:
    """Return the Euclidean distance from the row's point to the farthest corner of a box."""
    low, high = box["low"], box["high"]
    return _euclidean_norm(
        [greatest(col(axis) - low[axis], high[axis] - col(axis)) for axis in AXES]
    )


def _euclidean_norm(offsets: Sequence[Column]) -> Column:
    return sqrt(sum(offset * offset for offset in offsets))
