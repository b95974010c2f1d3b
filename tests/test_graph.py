"""Tests for connected components, proximity groups and PageRank against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from curbline.operators import graph, proximity
from curbline.queries.marts import zone_flow_rank
from tests.building import df_from_tuples
from tests.comparing import connect_duckdb, collect_dicts, to_sorted_rows


def make_node_id(number: int) -> str:
    return hashlib.md5(str(number).encode()).hexdigest()


def compute_reference_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_exact_page_rank(weights: dict) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    num_nodes = len(nodes)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("edges_per_task", [graph.MAX_EDGES_IN_MEMORY, 100])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(1)
    pairs = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(100)]
    pairs += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [(make_node_id(a), make_node_id(b)) for a, b in pairs]
    edges_df = df_from_tuples(spark, edges, "src string, dst string")
    components_df = graph.connected_components(edges_df, edges_per_task=edges_per_task)
    assert to_sorted_rows(components_df) == sorted(
        compute_reference_components(edges).items()
    )


@pytest.mark.parametrize("spread, edges_per_task", [(45, 10**6), (90, 10**6), (70, 40)])
def test_proximity_groups(spark, spread, edges_per_task):
    rng, max_distance = random.Random(spread), 5
    blocking_keys = [0.0, -0.0, 1.5, None]
    coordinates = range(-spread, spread)
    points = [
        (make_node_id(n), rng.choice(blocking_keys), *rng.choices(coordinates, k=2))
        for n in range(700)
    ]
    points += [(make_node_id(1000 + n), 9.0, 5 * n, -5 * n) for n in range(60)]
    points_df = df_from_tuples(
        spark, points + points[:50], "id string, block double, a bigint, b bigint"
    )
    x, y = col("a"), col("b")
    candidates_df = proximity.filter_neighbor_candidates(
        points_df, ["block"], x, max_distance
    )
    groups_df = proximity.find_proximity_groups(
        candidates_df, "id", ["block"], x, y, max_distance, edges_per_task
    )
    groups = compute_reference_components(
        [
            (p[0], q[0])
            for p, q in combinations(points, 2)
            if p[1] == q[1]
            and abs(p[2] - q[2]) <= max_distance
            and abs(p[3] - q[3]) <= max_distance
        ]
    )
    sizes = Counter(groups.values())
    assert to_sorted_rows(groups_df) == sorted(
        (point, group, sizes[group]) for point, group in groups.items()
    )


def test_page_rank_with_self_loops_dangling_nodes_and_sources(spark):
    weights = {(1, 1): 5, (1, 2): 3, (2, 1): 4, (2, 3): 1, (-7, 2): 2, (1, 3): 9}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = df_from_tuples(spark, rows, "src bigint, dst bigint, weight bigint")
    ranks = collect_dicts(graph.page_rank(edges_df, tolerance=1e-8))
    assert {row["node"]: row["score"] for row in ranks} == pytest.approx(
        compute_exact_page_rank(weights)
    )
    weighted_degrees = {
        row["node"]: (row["weight_out"], row["weight_in"]) for row in ranks
    }
    assert weighted_degrees == {1: (17, 9), 2: (5, 5), 3: (0, 10), -7: (2, 0)}


def test_zone_flow_rank_matches_exact_page_rank(spark, data_root, awkward_folder):
    for folder in (data_root / "sf0.01", awkward_folder):
        flows = connect_duckdb(folder).sql("""
            SELECT PULocationID, DOLocationID, count(*) FROM yellow_trips
            WHERE trip_distance > 0 AND NOT isnan(trip_distance)
                AND tpep_dropoff_datetime - tpep_pickup_datetime IS NOT NULL
                AND PULocationID + DOLocationID IS NOT NULL
            GROUP BY ALL
            """)
        expected = compute_exact_page_rank({(a, b): n for a, b, n in flows.fetchall()})
        actual = dict(
            to_sorted_rows(
                zone_flow_rank(spark, str(folder)).select("location_id", "score")
            )
        )
        assert actual == pytest.approx(expected, rel=1e-9)
