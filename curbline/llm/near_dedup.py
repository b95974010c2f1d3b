"""Find near-duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Compute a MinHash signature of each document's shingle set, and deduplicate identical sets.
2. Build independent trees that split documents on selected MinHash values until nodes are small.
3. Compare all sketches within each small node, and group similar documents into candidate clusters.
4. Split dense clusters that MinHash cannot separate, such as pages from one template, on their
   rarest shingles (prefix filtering).
5. Verify candidates within each cluster on the full sets. Tasks emit only spanning forest edges.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbline.llm.arrays import (
    Batches,
    to_binary_array,
    flat_bytes,
    hash_ngrams,
    hashed_words,
    union_components,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    spanning_edges,
    task,
    rebatch_by_bytes,
    rebatch_by_key,
)
from curbline.llm.frames import (
    grouped_by,
    explode_block_pairs,
    select_unique_texts,
    working_space,
)
from curbline.operators.graph import connected_components
from curbline.operators.joins import look_up, union_all
from curbline.sources.scratch import materialize

_NUM_HASHES = 128
_MAX_TREE_DEPTH = 6
# Splitting would barely shrink a large node whose mean pairwise similarity is at least this high.
_DENSITY_THRESHOLD = 0.5
_DENSITY_BITS = 32
# Approximate shingle limit per candidate block, and the tile width for its matrix multiplication.
_BLOCK_SHINGLES = 500_000
_TILE_SIZE = 8192
# Clusters with more blocks of unresolved documents than this are split before comparison.
_SMALL_CLUSTER_BLOCKS = 2

_EDGE_SCHEMA = "src long, dst long"
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_hash binary, signature array<int>, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.999,
    node_docs: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Each connected component is identified by its smallest id, which is the document kept. A pair
    exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. Every link is verified on the full sets of 64-bit shingle hashes. About
    ``node_docs`` documents are compared at once.

    A text shorter than a shingle counts as one shingle. A null or empty text has no shingles,
    matches nothing and is kept; a very long one is compared on all of its shingles. Rows with a
    null id are dropped, and rows that share an id are deduplicated, keeping the greatest text.
    Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    # Split the false negative budget evenly between the trees and the sketch comparison.
    miss_rate = (1 - recall) / 2
    with working_space(docs.sparkSession) as persist_result:
        texts = select_unique_texts(docs)
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signatures, shingle_words), _SIGNATURE_SCHEMA
            )
        )
        non_empty = signatures.filter("n_shingles > 0")
        duplicates = _copies(non_empty)
        distinct = look_up(non_empty, duplicates.select("doc_id"), ["doc_id"], "anti")

        leaves, dense_edges = _build_trees(
            distinct,
            non_empty,
            threshold,
            required_tree_count(threshold, miss_rate),
            node_docs,
        )
        std_error = math.sqrt(threshold * (1 - threshold) / _NUM_HASHES)
        min_matches = math.floor(
            _NUM_HASHES * (threshold + NormalDist().inv_cdf(miss_rate) * std_error)
        )
        leaf_sketches = grouped_by(
            leaves.join(non_empty.select("doc_id", "sketch"), "doc_id"),
            "node",
            "doc_id",
        )
        candidate_edges = leaf_sketches.mapInArrow(
            partial(_compare_sketches, min_matches), _EDGE_SCHEMA
        )
        clusters = connected_components(
            candidate_edges.unionByName(dense_edges).distinct()
        )

        members = clusters.selectExpr("node AS doc_id", "component AS cluster")
        members = materialize(
            members.join(non_empty.select("doc_id", "n_shingles"), "doc_id")
        )
        components = _find_verified_components(
            members, texts, shingle_words, threshold, node_docs
        )

        doc_nodes = signatures.join(duplicates, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("node")
        )
        doc_nodes = look_up(materialize(doc_nodes), components, ["node"], "left")
        component = coalesce("component", "node")
        is_kept = (col("doc_id") == component).alias("kept")
        return persist_result(
            doc_nodes.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def required_tree_count(threshold: float, miss_rate: float) -> int:
    """Return the number of trees needed to miss a pair at the threshold with at most ``miss_rate``."""
    min_branches, extra_prob = divmod(1 / threshold, 1)
    miss_prob = 1 - threshold
    for _ in range(_MAX_TREE_DEPTH - 1):
        miss_prob = (
            1
            - threshold
            + threshold
            * miss_prob**min_branches
            * (1 - extra_prob + extra_prob * miss_prob)
        )
    return math.ceil(math.log(miss_rate) / math.log(miss_prob)) if miss_prob else 1


def _copies(signatures: DataFrame) -> DataFrame:
    """Return documents with a duplicate shingle set, with the set's smallest id as ``original``."""
    hash_cols = {f"half{n}": xxhash64(lit(n), "set_hash") for n in range(2)}
    set_hashes = signatures.withColumns(hash_cols).select("doc_id", *hash_cols)
    groups = set_hashes.groupBy(*hash_cols).agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicates = look_up(
        set_hashes,
        materialize(groups.filter("n > 1").drop("n")),
        list(hash_cols),
        "inner",
    )
    return materialize(
        duplicates.filter("doc_id != original").select("doc_id", "original")
    )


def _build_trees(
    distinct: DataFrame,
    signatures: DataFrame,
    threshold: float,
    num_trees: int,
    node_docs: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the members (node, doc_id) of small nodes, and edges that cluster each dense node.

    A node has ``1 / threshold`` children on average, so a pair at the threshold is expected to stay
    together in one of them. Large nodes at the maximum depth are also treated as dense
    (``is_crowd``).
    """
    tree = explode(sequence(lit(0), lit(num_trees - 1))).alias("tree")
    minhash = col("signature")[col("tree") % _NUM_HASHES]
    frontier = distinct.select("doc_id", "signature", tree)
    frontier = frontier.select(xxhash64("tree", minhash).alias("node"), "doc_id")
    leaves = []
    dense_edges = [frontier.selectExpr("doc_id AS src", "doc_id AS dst").limit(0)]
    for depth in range(1, _MAX_TREE_DEPTH + 1):
        nodes = frontier.groupBy("node").agg(
            count("*").alias("size"), F.min("doc_id").alias("first")
        )
        members = materialize(
            look_up(frontier, materialize(nodes.filter("size > 1")), ["node"], "inner")
        )
        leaves.append(members.filter(col("size") <= node_docs).select("node", "doc_id"))
        oversized = members.filter(col("size") > node_docs)
        if oversized.isEmpty():
            break
        oversized = oversized.join(signatures.select("doc_id", "signature"), "doc_id")
        is_dense = (_estimate_mean_similarity() >= _DENSITY_THRESHOLD) | lit(
            depth == _MAX_TREE_DEPTH
        )
        dense_flags = materialize(
            oversized.groupBy("node").agg(is_dense.alias("is_crowd"))
        )
        oversized = look_up(oversized, dense_flags, ["node"], "inner")
        dense_edges.append(
            oversized.filter("is_crowd").selectExpr("doc_id AS src", "first AS dst")
        )
        frontier = materialize(
            _split_nodes(oversized.filter("NOT is_crowd"), threshold)
        )
    return union_all(leaves), union_all(dense_edges).filter("src != dst")


def _estimate_mean_similarity() -> Column:
    """Estimate mean similarity from MinHash bits, which match with probability (1 + similarity) / 2."""
    bit_terms = (
        f"pow(avg((signature[{_NUM_HASHES - 1 - n}] & 2) - 1), 2)"
        for n in range(_DENSITY_BITS)
    )
    return expr(f"({' + '.join(bit_terms)}) / {_DENSITY_BITS}")


def _split_nodes(members: DataFrame, threshold: float) -> DataFrame:
    uniform = pmod(xxhash64("node"), lit(2**20)) / 2**20
    branch = explode(sequence(lit(1), floor(1 / threshold + uniform))).alias("branch")
    minhash = col("signature")[
        pmod(xxhash64("node", "branch"), lit(_NUM_HASHES)).cast("int")
    ]
    branched = members.select("node", "doc_id", "signature", branch)
    return branched.select(xxhash64("node", "branch", minhash).alias("node"), "doc_id")


def _find_verified_components(
    members: DataFrame, texts: DataFrame, width: int, threshold: float, block_docs: int
) -> DataFrame:
    """Return (node, component) for documents linked by exact similarity within their clusters.

    A large cluster is first hash-partitioned into blocks twice, which connects almost all of a
    group of near-duplicates at linear cost. Documents outside its largest component are then
    compared with the whole cluster, block by block, so no edge that could join two components is
    missed. If there are many, the cluster is first split by prefix filtering, which is also lossless.
    """
    verify = partial(_verify_candidates, width, threshold)
    is_unresolved = col("component") != col("largest")

    def count_blocks(condition: Column) -> Column:
        num_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
        return ceil(
            greatest(count_if(condition) / block_docs, num_shingles / _BLOCK_SHINGLES)
        )

    def find_edges(assignments: DataFrame) -> DataFrame:
        tasks = materialize(
            assignments.groupBy("doc_id").agg(collect_set("task").alias("tasks"))
        )
        ids = tasks.select("doc_id")
        candidate_texts = look_up(texts, ids, ["doc_id"], "semi").join(tasks, "doc_id")
        task_texts = candidate_texts.select(
            explode("tasks").alias("task"), "doc_id", "text"
        )
        return materialize(
            grouped_by(task_texts, "task", "doc_id").mapInArrow(verify, _EDGE_SCHEMA)
        )

    def find_unresolved_clusters(labelled: DataFrame) -> DataFrame:
        """Return multi-component clusters' members, with block counts outside and in the largest."""
        counts = labelled.groupBy("cluster", "component").count().groupBy("cluster")
        largest = counts.agg(
            max_by("component", struct("count", "component")).alias("largest")
        )
        labelled = look_up(labelled, materialize(largest), ["cluster"], "inner")
        block_counts = labelled.groupBy("cluster").agg(
            count_blocks(is_unresolved).alias("open"),
            count_blocks(~is_unresolved).alias("closed"),
        )
        block_counts = materialize(block_counts.filter("open > 0"))
        return materialize(look_up(labelled, block_counts, ["cluster"], "inner"))

    block_counts = materialize(
        members.groupBy("cluster").agg(count_blocks(lit(True)).alias("blocks"))
    )
    block_ids = (pmod(xxhash64(lit(salt), "doc_id"), "blocks") for salt in range(2))
    partitioned = look_up(members, block_counts, ["cluster"], "inner").withColumn(
        "block", explode(array(*block_ids))
    )
    edges = find_edges(partitioned.withColumn("task", xxhash64("cluster", "block")))
    components = connected_components(edges)

    multi_block = look_up(
        members,
        block_counts.filter("blocks > 1").select("cluster"),
        ["cluster"],
        "semi",
    )
    labelled = multi_block.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    unresolved = find_unresolved_clusters(labelled)
    oversized = unresolved.filter(col("open") > _SMALL_CLUSTER_BLOCKS).select(
        "doc_id", "cluster"
    )
    if not oversized.isEmpty():
        subclusters = _split_by_prefix_filter(oversized, texts, width, threshold)
        reclustered = find_unresolved_clusters(
            materialize(labelled.drop("cluster").join(subclusters, "doc_id"))
        )
        unresolved = unresolved.filter(
            col("open") <= _SMALL_CLUSTER_BLOCKS
        ).unionByName(reclustered)
    if unresolved.isEmpty():
        return components
    doc_hash = xxhash64("doc_id")
    block = when(is_unresolved, pmod(doc_hash, "open")).otherwise(
        col("open") + pmod(doc_hash, "closed")
    )
    block_pairs = explode_block_pairs(
        unresolved, block, expr("open + closed"), col("open")
    )
    extra_edges = find_edges(
        block_pairs.withColumn("task", xxhash64("cluster", "low", "high"))
    )
    return connected_components(edges.unionByName(extra_edges).distinct())


def _split_by_prefix_filter(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Assign a smaller ``cluster``, by prefix filtering, to each member that could have a match.

    Order a cluster's shingles from rare to common. Two documents have no overlap before their first
    shared shingle, so the shingles from that one on must be enough to reach the threshold. This
    bounds the size of a matching document (``room``) and rules out any match at template shingles.
    """
    join_keys = ["cluster", "shingle"]
    schema = "doc_id long, cluster long, shingles array<long>"
    doc_shingles = look_up(texts, members, ["doc_id"], "inner")
    doc_shingles = materialize(
        doc_shingles.mapInArrow(partial(_list_shingles, width), schema)
    ).selectExpr(
        "doc_id", "cluster", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        doc_shingles.groupBy(join_keys).count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    max_match_size = (
        row_number().over(frequency_window) * (1 + 1 / threshold) - col("size") + 1e-6
    )
    postings = look_up(doc_shingles, shared_shingles, join_keys, "inner").withColumn(
        "room", max_match_size
    )
    postings = materialize(postings.filter(col("room") >= threshold * col("size")))
    # The smaller document of a matching pair has a size bound of at least its own size.
    agg_exprs = ("min(doc_id) AS hub", "min(size) AS least", "max(room) AS most")
    hubs = postings.filter("room >= size").groupBy(join_keys).agg(*map(expr, agg_exprs))
    candidates = look_up(postings, materialize(hubs), join_keys, "inner")
    candidates = candidates.filter("least <= room AND size <= most AND doc_id != hub")
    subclusters = connected_components(
        candidates.selectExpr("doc_id AS src", "hub AS dst").distinct()
    )
    return subclusters.selectExpr("node AS doc_id", "component AS cluster")


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the offset of each set."""
    words, offsets = hashed_words(texts)
    counts = np.diff(offsets)
    counts = np.where(counts >= width, counts - width + 1, counts > 0)
    shingles = hash_ngrams(words, offsets, width)[concat_ranges(offsets[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    unique_idx = run_bounds(shingles, np.repeat(np.arange(len(counts)), counts))[:-1]
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


@task
def _list_shingles(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, offsets = _build_shingle_sets(batch["text"], width)
        members = batch.select(["doc_id", "cluster"])
        yield members.append_column(
            "shingles", to_list_array(shingles.view(np.int64), offsets)
        )


@task
def _compute_signatures(width: int, batches: Batches) -> Batches:
    multipliers = mix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, offsets = _build_shingle_sets(batch["text"], width)
        has_shingles = np.diff(offsets) > 0
        starts, tokens = offsets[:-1][has_shingles], (shingles >> np.uint64(32)).astype(
            np.uint32
        )
        signatures = np.zeros((len(batch), _NUM_HASHES), np.uint32)
        signatures[has_shingles] = np.column_stack(
            [
                np.minimum.reduceat(tokens * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        set_hashes = np.zeros((len(batch), 2), np.uint64)
        set_hashes[has_shingles] = np.column_stack(
            [np.add.reduceat(x, starts) for x in (shingles, mix64(shingles))]
        )
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "set_hash": to_binary_array(set_hashes.ravel(), 2 * row_offsets),
                "signature": to_list_array(
                    signatures.ravel().view(np.int32), _NUM_HASHES * row_offsets
                ),
                "sketch": to_binary_array(
                    signatures.ravel().astype(np.uint8), _NUM_HASHES * row_offsets
                ),
            }
        )


@task
def _compare_sketches(least: int, batches: Batches) -> Batches:
    """Link rows of a node whose sketches match in ``least`` or more positions, for all nodes at once."""
    for batch in rebatch_by_key(batches, "node"):
        nodes = batch["node"].to_numpy()
        ids = batch["doc_id"].to_numpy()
        sketches = flat_bytes(batch["sketch"])[0].reshape(-1, _NUM_HASHES)
        root = np.arange(len(ids))
        left = np.arange(len(ids))
        distance = 0
        while len(left):
            distance += 1
            left = left[left + distance < len(ids)]
            left = left[nodes[left] == nodes[left + distance]]
            matches = left[
                (sketches[left] == sketches[left + distance]).sum(1, np.uint8) >= least
            ]
            root = union_components(root, matches, matches + distance)
        yield spanning_edges(ids, root)


@task
def _verify_candidates(width: int, threshold: float, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "task"):
        root = np.arange(len(batch))
        for start, end in pairwise(run_bounds(batch["task"].to_numpy())):
            shingles, offsets = _build_shingle_sets(batch["text"][start:end], width)
            sizes = np.diff(offsets)
            intersections = _count_intersections(shingles, offsets)
            is_match = (
                intersections
                >= threshold * (sizes[:, None] + sizes - intersections) - 1e-9
            )
            root[start:end] = start + union_components(
                np.arange(end - start), *np.nonzero(is_match)
            )
        yield spanning_edges(batch["doc_id"].to_numpy(), root)


def _count_intersections(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes between shingle sets, valid off the diagonal only."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    set_idx = np.repeat(np.arange(num_sets), np.diff(offsets))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = counts_to_offsets(doc_freqs)
    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(doc_freqs), _TILE_SIZE):
        tile_freqs = doc_freqs[start : start + _TILE_SIZE]
        tile = np.zeros((num_sets, len(tile_freqs)), np.float32)
        rows = set_idx[bounds[start] : bounds[start + len(tile_freqs)]]
        tile[rows, np.repeat(np.arange(len(tile_freqs)), tile_freqs)] = 1
        intersections += tile @ tile.T
    return intersections
