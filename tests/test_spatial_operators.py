"""Compare spatial joins with all-pairs distances at the poles, the antimeridian and dense cells."""

from __future__ import annotations

import random

import numpy as np
import pytest

from headsign.functions.geo import EARTH_RADIUS_METRES
from headsign.operators import spatial
from tests.compare import (
    assert_same_rows,
    group_by_label,
    find_connected_groups,
    collect_sorted_rows,
)

SCHEMA = "id int, longitude double, latitude double"
METRES_PER_DEGREE = np.pi * EARTH_RADIUS_METRES / 180


def compute_pairwise_distances(points):
    lon, lat = np.radians(np.array(points)[:, 1:]).T
    sin_half_dlat = np.sin((lat - lat[:, None]) / 2)
    sin_half_dlon = np.sin((lon - lon[:, None]) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat) * np.cos(lat[:, None]) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


@pytest.fixture(scope="module")
def points():
    rng = random.Random(11)

    def make_dense_cluster(east_metres):
        """Generate more points than fit in one cell slice, along ten metres of the equator."""
        offsets = [
            east_metres + rng.uniform(0, 10)
            for _ in range(spatial.POINTS_PER_CELL_SLICE + 60)
        ]
        return [(metres / METRES_PER_DEGREE, 1e-5) for metres in sorted(offsets)]

    coordinates = [(rng.uniform(7, 7.04), rng.uniform(48, 48.03)) for _ in range(150)]
    coordinates += [(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(40)]
    coordinates += [
        (rng.choice([-1, 1]) * rng.uniform(179.99, 180), -33.0) for _ in range(15)
    ]
    coordinates += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(30)]
    coordinates += [(-60.0, -90.0), (120.0, -90.0), *[(5.0, 5.0)] * 6]
    # The first two clusters are within 200 metres only at their edges; the third is just out of range.
    coordinates += (
        make_dense_cluster(20) + make_dense_cluster(228) + make_dense_cluster(439)
    )
    return [(point_id, *lon_lat) for point_id, lon_lat in enumerate(coordinates)]


def test_each_pair_within_distance_is_returned_once(spark, points):
    distances = compute_pairwise_distances(points)
    expected = [
        (a, b, distances[a, b])
        for a, b in np.argwhere(distances <= 400).tolist()
        if a < b
    ]
    pairs_df = spatial.find_pairs_within_distance(
        spark.createDataFrame(points, SCHEMA), 400
    )
    assert_same_rows(
        collect_sorted_rows(
            pairs_df.select("a.id", "b.id", "metres").toDF("a", "b", "m")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "is_site", [lambda n: n % 7 != 0, lambda n: n < 3], ids=["most", "few"]
)
def test_nearest_site_is_found_at_any_distance(spark, points, is_site):
    distances = compute_pairwise_distances(points)
    sites = [point for point in points if is_site(point[0])]
    query_points = [point for point in points if not is_site(point[0])]
    expected = [
        (
            query_id,
            *reversed(
                min((distances[query_id, site_id], site_id) for site_id, _, _ in sites)
            ),
        )
        for query_id, _, _ in query_points
    ]
    nearest_df = spatial.nearest(
        *[spark.createDataFrame(rows, SCHEMA) for rows in (query_points, sites)]
    )
    assert_same_rows(collect_sorted_rows(nearest_df), expected)


def test_proximity_clusters_match_connected_components(spark, points):
    edges = np.argwhere(compute_pairwise_distances(points) <= 200).tolist()
    clusters_df = spatial.cluster_by_proximity(
        spark.createDataFrame(points, SCHEMA), 200
    )
    assert group_by_label(
        collect_sorted_rows(clusters_df, "id", "cluster")
    ) == find_connected_groups(range(len(points)), edges)
