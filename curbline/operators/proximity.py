"""Exact grid-based clustering of nearby points, without pairwise comparisons.

Two points with the same blocking key are linked if they are at most ``max_distance`` apart in both
``x`` and ``y``. The plane is divided into square cells with that side length. All points in a cell
are then linked, and any other link leads to one of the eight adjacent cells, so it is enough to
find the connected components of the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from curbline.functions.times import floor_div
from curbline.operators.graph import MAX_EDGES_IN_MEMORY, connected_components
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

# Edges are undirected, so only one of each pair of opposite offsets is needed.
_NEIGHBOR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))

# Side length of a square tile, in cells. Edges within a tile are contracted together.
_TILE_SIZE = 128


def filter_neighbor_candidates(
    df: DataFrame, block_keys: Sequence[str], x: Column, max_distance: int
) -> DataFrame:
    """Keep points that have a neighbor in ``x`` within their block, allowing false positives.

    Most points are isolated, and counting compact hashes rules them out far more cheaply than
    clustering would.
    """
    cells_df = df.withColumns(
        {"_block": xxhash64(*block_keys), "_cell": floor_div(x, max_distance)}
    )
    cell_pairs_df = cells_df.selectExpr(
        "_block", "explode(array(_cell, _cell + 1)) AS _right"
    )
    candidate_cells_df = (
        cell_pairs_df.groupBy("_block", "_right")
        .count()
        .filter("count > 1")
        .selectExpr("_block", "explode(array(_right - 1, _right)) AS _cell")
    )
    join_keys = ["_block", "_cell"]
    return look_up(cells_df, materialize(candidate_cells_df), join_keys, "semi").drop(
        *join_keys
    )


def find_proximity_groups(
    df: DataFrame,
    id_col: str,
    block_keys: Sequence[str],
    x: Column,
    y: Column,
    max_distance: int,
    edges_per_task: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Group transitively linked points and return each with its ``group_id`` and ``group_size``.

    Isolated points are omitted. ``id_col`` identifies a point, which may appear more than once;
    ``group_id`` is the smallest ID in the group. Coordinates must be integers. ``block_keys`` are
    compared with null-safe equality.
    """
    points_df = df.select(id_col, *block_keys, x.alias("x"), y.alias("y")).distinct()
    cells_df = materialize(
        points_df.select(
            id_col,
            unhex(md5(to_json(struct(*block_keys)))).alias("block"),
            floor_div("x", max_distance).alias("cell_x"),
            floor_div("y", max_distance).alias("cell_y"),
            pmod("x", lit(max_distance)).alias("offset_x"),
            pmod("y", lit(max_distance)).alias("offset_y"),
        )
    )
    components_df = connected_components(
        _build_cell_edges(cells_df), "tile", edges_per_task
    )
    nodes_df = cells_df.select(id_col, _cell_id("cell_x", "cell_y").alias("node"))
    members_df = look_up(nodes_df, components_df, ["node"], "left").select(
        id_col, coalesce("component", "node").alias("component")
    )
    groups_df = members_df.groupBy("component").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    groups_df = materialize(groups_df.filter("group_size > 1"))
    return look_up(members_df, groups_df, ["component"], "inner").drop("component")


def _build_cell_edges(cells_df: DataFrame) -> DataFrame:
    """Return one edge for each pair of adjacent cells that contains a linked pair of points.

    In-cell offsets are measured in the direction from the near cell to the far cell. A far point
    is then within range of a near point if and only if neither of its offsets is greater. A sweep
    ordered by the first offset, with a running minimum of the second, finds such a pair. It sees at
    most ``max_distance`` distinct offsets, regardless of how many points the cells contain.
    """
    side_structs = [
        f"struct(cell_x - {far * dx} AS near_x, cell_y - {far * dy} AS near_y,"
        f" {dx} AS dx, {dy} AS dy, {bool(far)} AS far,"
        f" {dx} * offset_x AS along, {dy} * offset_y AS across)"
        for dx, dy in _NEIGHBOR_OFFSETS
        for far in (0, 1)
    ]
    edge_keys = ["block", "near_x", "near_y", "dx", "dy"]
    offsets_df = (
        cells_df.selectExpr("block", f"inline(array({', '.join(side_structs)}))")
        .groupBy(*edge_keys, "along")
        .agg(
            expr("max(IF(far, NULL, across)) AS near_across"),
            expr("min(IF(far, across, NULL)) AS far_across"),
        )
    )
    window = (
        Window.partitionBy(*edge_keys)
        .orderBy("along")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    edges_df = (
        offsets_df.withColumn("least", F.min("far_across").over(window))
        .filter("least <= near_across")
        .select(*edge_keys)
        .distinct()
    )
    return edges_df.select(
        _cell_id("near_x", "near_y").alias("src"),
        _cell_id("near_x + dx", "near_y + dy").alias("dst"),
        expr(
            f"xxhash64(block, near_x div {_TILE_SIZE}, near_y div {_TILE_SIZE}) AS tile"
        ),
    )


def _cell_id(x: str, y: str) -> Column:
    coords_sql = f"encode(concat_ws(' ', string({x}), string({y})), 'UTF-8')"
    return expr(f"unhex(md5(block || {coords_sql}))")
