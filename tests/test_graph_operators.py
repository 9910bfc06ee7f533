"""Check graph algorithms and set similarity against brute-force reference implementations."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from headsign.operators.graph import connected_components, page_rank, shortest_paths
from headsign.operators.similarity import find_similar_sets
from tests.compare import (
    assert_same_rows,
    group_by_label,
    find_connected_groups,
    collect_sorted_rows,
)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(2000)]
    edges += [(5000, leaf) for leaf in range(5001, 6000)]
    edges += [
        (rng.randrange(7000, 7300), rng.randrange(7000, 7300)) for _ in range(150)
    ]
    edges += [(9000, 9000), (1, 0), (None, 3)]
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    valid_edges = [(a, b) for a, b in edges if a is not None and a != b]
    assert group_by_label(collect_sorted_rows(components_df)) == find_connected_groups(
        {n for edge in valid_edges for n in edge}, valid_edges
    )


def test_shortest_paths_break_ties_by_hop_count(spark):
    rng = random.Random(8)
    edges = {(node, node + 1): (1, "long", node) for node in range(100, 600)}
    edges[0, 100] = (5, "access", 0)
    edges[700, 0] = (1, "one way", 0)
    for trail in range(25):
        nodes = rng.sample(range(30), 6)
        for step, edge in enumerate(zip(nodes, nodes[1:])):
            edges[edge] = (rng.randint(1, 4), str(trail), step)

    min_costs, queue = {}, [(0, 0, 0)]
    while queue:
        distance, hop_count, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = (distance, hop_count)
            for (source, target), (weight, _, _) in edges.items():
                if source == node:
                    heapq.heappush(queue, (distance + weight, hop_count + 1, target))

    schema = "source int, target int, weight long, trail string, step int"
    df = spark.createDataFrame(
        [(*edge, *attrs) for edge, attrs in edges.items()], schema
    )
    paths_df = shortest_paths(df, spark.createDataFrame([(0,)], "node int"))
    assert collect_sorted_rows(paths_df) == sorted(
        (node, *cost) for node, cost in min_costs.items()
    )


@pytest.mark.parametrize("iterations", [1, 13])
def test_page_rank_redistributes_dangling_mass_uniformly(spark, iterations):
    rng = random.Random(9)
    weights = {
        (rng.randrange(12), rng.randrange(3, 16)): rng.randint(1, 9) for _ in range(40)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(w for (a, _), w in weights.items() if a == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        inflow = defaultdict(float)
        for (source, target), weight in weights.items():
            inflow[target] += scores[source] * weight / out_weights[source]
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (inflow[n] + dangling_mass / len(nodes))
            for n in nodes
        }

    edges = [(*edge, weight) for edge, weight in weights.items()]
    df = spark.createDataFrame(edges, "source int, target int, weight long")
    assert_same_rows(
        collect_sorted_rows(page_rank(df, iterations, 0.85)), list(scores.items())
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(2, 3)])
def test_finds_all_similar_pairs_when_every_set_shares_an_item(spark, threshold):
    rng = random.Random(10)
    sets = {
        f"s{n:02}": {0, *rng.sample(range(1, 30), rng.randrange(13))} for n in range(60)
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    members = [(name, item) for name, items in sets.items() for item in items] * 2
    df = spark.createDataFrame(members, "name string, station int")
    assert (
        collect_sorted_rows(find_similar_sets(df, "name", "station", threshold))
        == expected
    )
