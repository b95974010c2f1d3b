from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm.embedding_dedup import assign_cells, find_near_duplicate_vectors
from tests.llm.samples import compute_reference_components, collect_by_key, table


def run_embedding_dedup(spark, rows, **settings) -> dict:
    df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    rows_by_id = collect_by_key(find_near_duplicate_vectors(df, **settings), "vec_id")
    assert all(
        row["kept"] == (n == row["component_id"]) for n, row in rows_by_id.items()
    )
    return {n: (row["n_links"], row["component_id"]) for n, row in rows_by_id.items()}


def brute_force_dedup(vectors: np.ndarray) -> dict:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = compute_reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {n: (int(adjacency[n].sum()), component_ids[n]) for n in component_ids}


def test_counts_each_link_once_in_multi_block_cluster_with_duplicates(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(150, 32))
    vectors = np.vstack(
        [rng.normal(size=(300, 32)), cluster, cluster[[0] * 40], 3 * cluster[:5]]
    )
    assert run_embedding_dedup(
        spark, list(enumerate(vectors.tolist())), block_vectors=40
    ) == brute_force_dedup(vectors)


@pytest.mark.parametrize("settings", [{}, {"max_sample_values": 64 * 512}])
def test_recall_of_pairs_near_the_threshold(spark, settings):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(2000, 64))
    vectors = np.vstack([base, base + 0.45 * rng.normal(size=base.shape)])
    actual = run_embedding_dedup(spark, list(enumerate(vectors.tolist())), **settings)
    expected = brute_force_dedup(vectors)
    assert all(actual[n][0] <= expected[n][0] for n in expected)
    link_counts = [
        sum(count for count, _ in result.values()) for result in (actual, expected)
    ]
    assert link_counts[0] >= 0.95 * link_counts[1] > 2000


def test_cell_count_scales_beyond_sample_limit_for_high_dimensional_vectors(spark):
    def measure_cost_and_recall(num_pairs: int) -> tuple[float, float]:
        rng = np.random.default_rng(3)
        base = rng.normal(size=(num_pairs, 768))
        vectors = np.vstack([base, base + 0.47 * rng.normal(size=base.shape)])
        columns = {
            "node": range(2 * num_pairs),
            "copies": [1] * 2 * num_pairs,
            "embedding": list(vectors),
        }
        assigned_df = assign_cells(
            spark.createDataFrame(pa.table(columns)), 6, 768 * 800
        )
        cells = [
            set(row.cells)
            for row in assigned_df.select("node", "cells").sort("node").collect()
        ]
        cell_sizes = Counter(cell for node_cells in cells for cell in node_cells)
        shares_cell = [bool(a & b) for a, b in zip(cells, cells[num_pairs:])]
        return sum(size**2 for size in cell_sizes.values()) / num_pairs, np.mean(
            shares_cell
        )

    (small_cost, small_recall), (large_cost, large_recall) = map(
        measure_cost_and_recall, (1500, 6000)
    )
    assert large_cost < 2.6 * small_cost and min(small_recall, large_recall) >= 0.95


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (10, [1.0, 2.0]),
        (11, [1e300, 2e300]),
        (12, [1e-310, 2e-310]),
        (13, [-1.0, -2.0]),
    ]
    rows += [
        (14, [1.0, 2.0, 0.0]),
        (15, [2.0, 4.0, 0.0]),
        (10, [1.0, 2.0]),
        (13, None),
        (None, [1.0, 2.0]),
    ]
    rows += [(20 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    expected = {
        10: (2, 10),
        11: (2, 10),
        12: (2, 10),
        13: (0, 13),
        14: (1, 14),
        15: (1, 14),
    }
    assert run_embedding_dedup(spark, rows) == expected | {
        n: (0, n) for n in range(20, 32)
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_tables_without_pairs(spark, rows):
    assert run_embedding_dedup(spark, rows) == {n: (0, n) for n, _ in rows}
