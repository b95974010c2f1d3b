"""Connected components and PageRank over an edge list with ``src`` and ``dst`` columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from curbline.operators.joins import look_up
from curbline.sources.scratch import IterationState, materialize, materialize_with_count

# Maximum number of edges held in memory by a single process.
MAX_EDGES_IN_MEMORY = 200_000


def connected_components(
    edges_df: DataFrame,
    locality_col: str | None = None,
    edges_per_task: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the smallest node ID in it.

    Each pass contracts bounded chunks of edges to their smallest nodes. Nodes shared between chunks
    link their local components, and those links form the graph for the next pass. If node IDs are
    hashes, even a single long chain shrinks by a constant factor per pass. ``locality_col`` may name
    a column that co-locates likely adjacent edges, so the first pass resolves most components.
    """
    node_type = edges_df.schema["src"].dataType.simpleString()
    levels = []
    while True:
        edges_df, num_edges = materialize_with_count(edges_df)
        num_partitions = math.ceil(num_edges / edges_per_task)
        partition_cols = (
            [locality_col] if locality_col and not levels else ["src", "dst"]
        )
        partitioned_df = (
            edges_df.repartition(num_partitions, *partition_cols)
            if num_partitions > 1
            else edges_df.coalesce(1)
        )
        roots_df = materialize(
            partitioned_df.select("src", "dst").mapInArrow(
                _make_contraction_fn(edges_per_task),
                f"node {node_type}, component {node_type}",
            )
        )
        if num_partitions <= 1:
            break
        parents_df = materialize(
            roots_df.groupBy("node").agg(F.min("component").alias("parent"))
        )
        levels.append(parents_df)
        links_df = roots_df.join(parents_df, "node").filter("component != parent")
        edges_df = links_df.selectExpr("component AS src", "parent AS dst").distinct()

    for parents_df in reversed(levels):
        resolved_df = look_up(
            parents_df, roots_df.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        roots_df = materialize(
            resolved_df.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return roots_df


def _make_contraction_fn(
    max_edges: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        import pyarrow.compute as pc

        edges = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("src", "dst")
        )
        root = np.arange(len(nodes))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
            is_unmerged = root[src] != root[dst]
            src = root[src[is_unmerged]]
            dst = root[dst[is_unmerged]]
        return pa.record_batch({"node": nodes, "component": nodes.take(root)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            if chunk and num_edges + batch.num_rows > max_edges:
                yield find_roots(chunk)
                chunk, num_edges = [], 0
            chunk.append(batch)
            num_edges += batch.num_rows
        if num_edges:
            yield find_roots(chunk)

    return contract_partition


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and converged PageRank ``score``.

    ``edges_df`` must have one row per node pair, with a positive ``weight``. The score of a dangling
    node (one with no outgoing edges) is redistributed evenly across all nodes. Each iteration is
    one join, and only the latest scores are retained.
    """
    edges_df = materialize(edges_df.select("src", "dst", "weight"))
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(src AS node, weight AS leaving, 0 * weight AS arriving),"
        " struct(dst AS node, 0 * weight AS leaving, weight AS arriving)))"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.sum("leaving").alias("weight_out"), F.sum("arriving").alias("weight_in")
    )
    if edges_df.isEmpty():
        return nodes_df.withColumn("score", lit(None).cast("double"))
    return _page_rank_with_joins(edges_df, materialize(nodes_df), damping, tolerance)


def _iteration_range(damping: float, tolerance: float) -> range:
    """Return enough iterations for any graph to converge; each scales the error by ``damping``."""
    return range(math.ceil(math.log(tolerance / 2) / math.log(damping)))


def _page_rank_with_joins(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    num_nodes = nodes_df.count()
    state = IterationState()
    scores_df = nodes_df.withColumn("score", lit(1 / num_nodes))
    dangling_mass = nodes_df.filter("weight_out = 0").count() / num_nodes
    for _ in _iteration_range(damping, tolerance):
        sources_df = scores_df.filter("weight_out > 0").selectExpr(
            "node AS src", "score / weight_out AS rate"
        )
        contributions_df = (
            edges_df.join(sources_df, "src")
            .groupBy(col("dst").alias("node"))
            .agg(expr("sum(rate * weight) AS received"))
        )
        base_score = (1 - damping + damping * dangling_mass) / num_nodes
        updated_df = (
            scores_df.withColumnRenamed("score", "before")
            .join(contributions_df, "node", "left")
            .withColumn("score", base_score + damping * coalesce("received", lit(0.0)))
        )
        observation = Observation()
        updated_df = updated_df.observe(
            observation,
            expr("sum(abs(score - before)) AS change"),
            expr("sum(IF(weight_out = 0, score, 0)) AS stranded"),
        )
        scores_df = state.advance(updated_df.drop("before", "received"))
        dangling_mass = observation.get["stranded"]
        if observation.get["change"] < tolerance:
            break
    return scores_df
