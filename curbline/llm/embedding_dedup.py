"""Find near-duplicate embeddings within spherical k-means cells (as in SemDeDup).

Similar vectors can fall on opposite sides of a cell boundary, so each vector is assigned to several
of its nearest cells, and a pair is counted only in the first cell they share. If one bounded sample
is too small to fit the required number of cells, each cell is subdivided by its own k-means, fitted
in an executor task.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from curbline.llm.arrays import (
    Batches,
    iter_groups,
    flatten_lists,
    union_components,
    to_list_array,
    concat_ranges,
    run_bounds,
    task,
    rebatch_by_key,
)
from curbline.llm.frames import (
    grouped_by,
    explode_block_pairs,
    deduplicate_by_id,
    working_space,
)
from curbline.operators.graph import connected_components
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_CELL = 16
_ASSIGN_BLOCK_SIZE = 4096
# Score vectors against centroids in tiles of this many dot products, so each tile fits in cache.
_MAX_TILE_PRODUCTS = 2**18


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    probes: int = 6,
    block_vectors: int = 1024,
    max_sample_values: int = 2**23,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two vectors are linked if they share one of their ``probes`` nearest cells and their
    double-precision cosine similarity is at least ``threshold``. Each connected component is
    identified by its smallest id, which is the vector kept. Centroids, including those that
    subdivide a cell, are fitted on a deterministic sample of at most ``max_sample_values`` values,
    which also bounds their size; every vector is then assigned. Exact duplicates are compared only
    once, and cells with more than ``block_vectors`` vectors are compared block by block.

    A vector that is null, empty or all zeros, or contains a null or non-finite value, has no links
    and is kept. Vectors of different lengths are never linked. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the greatest vector. Other columns are ignored, and
    empty input returns an empty result.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    with working_space(embeddings.sparkSession) as save_result:
        vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
        hash_cols = {
            f"half{seed}": xxhash64(lit(seed), "embedding") for seed in range(2)
        }
        valid_vectors = vectors.filter(is_valid).withColumns(hash_cols)
        unique_vectors = materialize(
            valid_vectors.groupBy(*hash_cols).agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                first("embedding").alias("embedding"),
            )
        )
        assignments = assign_cells(
            unique_vectors.drop(*hash_cols), probes, max_sample_values
        )
        matches = materialize(_compare_in_cells(assignments, threshold, block_vectors))
        edges = (
            matches.filter("node != root")
            .selectExpr("node AS src", "root AS dst")
            .distinct()
        )
        neighbour_counts = matches.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        link_stats = (
            unique_vectors.join(neighbour_counts, "node", "left")
            .join(connected_components(edges), "node", "left")
            .selectExpr(
                *hash_cols,
                "coalesce(neighbours, 0) + copies - 1 AS n_links",
                "coalesce(component, node) AS component_id",
            )
        )
        linked = materialize(link_stats.filter("n_links > 0"))
        result = look_up(
            vectors.withColumns(hash_cols), linked, list(hash_cols), "left"
        )
        # xxhash64 skips nulls, so an invalid vector can have the same hash as a valid one.
        component_id = coalesce(when(is_valid, col("component_id")), "vec_id")
        return save_result(
            result.select(
                "vec_id",
                coalesce(when(is_valid, col("n_links")), lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def assign_cells(vectors: DataFrame, probes: int, max_sample_values: int) -> DataFrame:
    """Add the ids of the nearest ``cells`` to materialized ``vectors`` (node, copies, embedding).

    More cells make assignment more expensive and comparison cheaper; the costs balance at roughly
    ``probes`` times the square root of the vector count. Centroids use the most common vector
    length.
    """
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 1)
    target_cells = math.ceil(probes * math.sqrt(count) / 2)
    max_samples = max(max_sample_values // length, 1)
    sample_size = min(target_cells * _SAMPLES_PER_CELL, count, max_samples)
    sample_key = pmod(xxhash64("node"), lit(count))
    oversampled = vectors.filter(
        (F.size("embedding") == length) & (sample_key < 1.1 * sample_size + 10)
    )
    sample = (
        oversampled.orderBy(sample_key, "node")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    centroids = _spherical_k_means(sample["embedding"].combine_chunks(), length)

    assign_batches = partial(
        _assign_cell_batches, centroids, min(probes, len(centroids))
    )
    schema = "node long, copies long, embedding array<double>, cells array<int>"
    assignments = materialize(
        vectors.select("node", "copies", "embedding").mapInArrow(assign_batches, schema)
    )
    if 2 * max_samples > min(target_cells * _SAMPLES_PER_CELL, count):
        return assignments
    # Smaller cells separate more similar pairs, so double the number of probes.
    return materialize(
        _subdivide_cells(assignments, length, 2 * probes, 4 * target_cells, max_samples)
    )


def _subdivide_cells(
    assignments: DataFrame,
    length: int,
    probes: int,
    target_subcells: int,
    max_samples: int,
) -> DataFrame:
    """Split the cells into ``target_subcells`` in total and assign vectors to the nearest ones."""
    members = assignments.select("node", "embedding", explode("cells").alias("cell"))
    cell_sizes = materialize(members.groupBy("cell").agg(F.count("*").alias("size")))
    sample_fraction = (
        target_subcells * _SAMPLES_PER_CELL / cell_sizes.agg(F.sum("size")).first()[0]
    )
    members = look_up(members, cell_sizes, ["cell"], "inner")

    members = members.withColumn("lot", pmod(xxhash64("cell", "node"), "size"))
    sample = members.filter(
        col("lot") < least(sample_fraction * col("size"), lit(max_samples))
    )
    fit_batches = partial(_fit_cell_centroids, length, max_samples)
    cell_centroids = grouped_by(sample, "cell", "lot", "node").mapInArrow(
        fit_batches, "cell int, centroids binary"
    )

    # Prefix each block of a cell's members with a header row containing that cell's centroids.
    last_block = expr(f"(size - 1) div {_ASSIGN_BLOCK_SIZE}")
    headers = cell_sizes.join(materialize(cell_centroids), "cell", "left")
    headers = headers.withColumn("block", explode(sequence(lit(0), last_block)))
    members = members.withColumn("block", expr(f"lot div {_ASSIGN_BLOCK_SIZE}"))
    combined = headers.unionByName(members, allowMissingColumns=True)
    blocks = grouped_by(
        combined.withColumn("task", xxhash64("cell", "block")), "task", "node"
    )
    score_batches = partial(
        _score_subcells, length, probes, math.ceil(max_samples / _SAMPLES_PER_CELL)
    )
    scores = blocks.mapInArrow(score_batches, "node long, part long, cosine float")
    ranked_subcells = sort_array(collect_list(struct("cosine", "part")), asc=False)[
        "part"
    ]
    nearest_subcells = scores.groupBy("node").agg(
        F.slice(ranked_subcells, 1, probes).alias("cells")
    )
    return assignments.drop("cells").join(nearest_subcells, "node")


def _spherical_k_means(embeddings: pa.ListArray, length: int) -> np.ndarray:
    """Fit unit-norm centroids to a shuffled sample, one per ``_SAMPLES_PER_CELL`` vectors."""
    if not len(embeddings):
        return np.zeros((1, length), np.float32)
    sample = _normalize_embeddings(embeddings, length).astype(np.float32)
    centroids = sample[: math.ceil(len(sample) / _SAMPLES_PER_CELL)].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _compare_in_cells(
    assignments: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return each linked vector's ``neighbours`` count and component ``root`` per block pair."""
    members = assignments.select(
        "*", F.size("embedding").alias("length"), explode("cells").alias("cell")
    )
    num_blocks = ceil(F.count("*") / block_vectors).alias("blocks")
    block_counts = materialize(members.groupBy("length", "cell").agg(num_blocks))
    members = look_up(members, block_counts, ["length", "cell"], "inner")
    block_id = pmod(xxhash64("node"), "blocks")
    block_pairs = explode_block_pairs(members, block_id, col("blocks"), col("blocks"))
    tasks = block_pairs.withColumn("task", xxhash64("length", "cell", "low", "high"))
    return grouped_by(tasks, "task", "node").mapInArrow(
        partial(_compare_batches, threshold), "node long, root long, neighbours long"
    )


def _normalize_embeddings(embeddings: pa.ListArray, length: int) -> np.ndarray:
    """Truncate or pad vectors to ``length`` and L2-normalize, scaling first to avoid overflow."""
    values, offsets = flatten_lists(embeddings)
    counts = np.minimum(np.diff(offsets), length)
    matrix = np.zeros((len(counts), length))
    matrix[np.arange(length) < counts[:, None]] = values.to_numpy()[
        concat_ranges(offsets[:-1], counts)
    ]
    matrix /= np.maximum(
        np.abs(matrix).max(1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _nearest_cells(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    tile_rows = max(_MAX_TILE_PRODUCTS // len(centroids), 1)
    cells = []
    for start in range(0, len(vectors), tile_rows):
        scores = (
            vectors[start : start + tile_rows].astype(centroids.dtype) @ centroids.T
        )
        nearest = (
            scores.argmax(1)[:, None] if k == 1 else np.argpartition(-scores, k - 1)
        )
        cells.append(nearest[:, :k].astype(np.int32))
    return np.concatenate(cells)


@task
def _assign_cell_batches(
    centroids: np.ndarray, probes: int, batches: Batches
) -> Batches:
    for batch in batches:
        cells = _nearest_cells(
            _normalize_embeddings(batch["embedding"], centroids.shape[1]),
            centroids,
            probes,
        )
        yield batch.append_column(
            "cells", to_list_array(cells.ravel(), probes * np.arange(len(batch) + 1))
        )


@task
def _fit_cell_centroids(length: int, max_samples: int, batches: Batches) -> Batches:
    for sample in iter_groups(batches, "cell"):
        centroids = _spherical_k_means(sample["embedding"][:max_samples], length)
        yield pa.record_batch(
            {"cell": sample["cell"][:1], "centroids": [centroids.tobytes()]}
        )


@task
def _score_subcells(
    length: int, probes: int, max_subcells: int, batches: Batches
) -> Batches:
    for block in iter_groups(batches, "task"):
        (header,), members = block[:1].to_pylist(), block[1:]
        if not members.num_rows:
            continue
        # A cell with no sampled vectors is not subdivided.
        centroid_bytes = header["centroids"] or bytes(4 * length)
        centroids = np.frombuffer(centroid_bytes, np.float32).reshape(-1, length)
        unit_vectors = _normalize_embeddings(members["embedding"], length).astype(
            np.float32
        )
        for subcells in _nearest_cells(
            unit_vectors, centroids, min(probes, len(centroids))
        ).T:
            yield pa.record_batch(
                {
                    "node": members["node"],
                    "part": header["cell"] * max_subcells + subcells.astype(np.int64),
                    "cosine": np.einsum("ij,ij->i", unit_vectors, centroids[subcells]),
                }
            )


@task
def _compare_batches(threshold: float, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "task"):
        bounds = pairwise(run_bounds(batch["task"].to_numpy()))
        yield pa.concat_batches(
            [_compare_blocks(batch[start:end], threshold) for start, end in bounds]
        )


def _compare_blocks(members: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Compare all vector pairs within one block or between two blocks."""
    length, cell, low, high = (
        members[name][0].as_py() for name in ("length", "cell", "low", "high")
    )
    unit_vectors = _normalize_embeddings(members["embedding"], length)
    block_ids = members["block"].to_numpy()
    low_indices = np.flatnonzero(block_ids == low)
    high_indices = np.flatnonzero(block_ids == high)
    is_similar = unit_vectors[low_indices] @ unit_vectors[high_indices].T >= threshold
    left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    left = low_indices[left]
    right = high_indices[right]

    cells = members["cells"].flatten().to_numpy().reshape(len(members), -1)
    for earlier_cells in np.where(cells < cell, cells, -1).T:
        is_first_shared_cell = (cells[right] != earlier_cells[left, None]).all(1)
        left = left[is_first_shared_cell]
        right = right[is_first_shared_cell]

    ids = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    size = len(members)
    neighbour_counts = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    roots = union_components(np.arange(size), left, right)
    is_linked = neighbour_counts > 0
    return pa.record_batch(
        {
            "node": ids[is_linked],
            "root": ids[roots[is_linked]],
            "neighbours": neighbour_counts[is_linked].astype(np.int64),
        }
    )
