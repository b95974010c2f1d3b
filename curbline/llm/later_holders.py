"""Find source documents that are rarely the first occurrence of the seeds a copy shares with them.

Such a source is a composite (``patchwork``) of fragments from earlier documents, each too short to
count as a passage, and its copy has chains to the same fragments. The fragments are therefore used
as second-level seeds: each one, alone and paired with each neighbour, is a join key to the earliest
composite document that contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    arrays_zip,
    col,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lead,
    least,
    sequence,
    struct,
    transform,
    xxhash64,
)

from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize, materialize_with_count

# Fragments from the same source match if they overlap the same bucket of this many words.
_CELL_WORDS = 16
_NEIGHBOURS = 3


def find_later_source_anchors(
    chained: DataFrame, min_words: int, seed_words: int, slack: int
) -> DataFrame:
    """Return anchors (doc_id, x, source_id, y) from short chains to composites that share them.

    Neighbouring fragments may be shifted relative to each other by ``slack`` words due to edits.
    """
    fragments = materialize(_find_fragments(chained, min_words, seed_words, slack))
    keyed = fragments.withColumn("key", explode("keys")).drop("keys")
    earliest = F.min(struct("doc_id", "longest")).alias("patchwork")
    composites, num_keys = materialize_with_count(
        keyed.filter("in_patchwork").groupBy("key").agg(earliest)
    )
    matched = look_up(keyed, composites, ["key"], "inner", num_keys).filter(
        "patchwork.doc_id < doc_id"
    )
    runs = matched.selectExpr("doc_id", "patchwork", "inline(runs)").distinct()

    doc_run = struct("y", "length")
    source_run = col("patchwork.longest")
    first_seed = greatest(doc_run.y, source_run.y)
    last_seed = (
        least(doc_run.y + doc_run.length, source_run.y + source_run.length) - seed_words
    )
    shared_seeds = runs.filter(first_seed <= last_seed).withColumn(
        "seed", explode(array(first_seed, last_seed))
    )
    return shared_seeds.select(
        "doc_id",
        expr("x + seed - y AS x"),
        col("patchwork.doc_id").alias("source_id"),
        (source_run.x + col("seed") - source_run.y).alias("y"),
    )


def _find_fragments(
    chained: DataFrame, min_words: int, seed_words: int, slack: int
) -> DataFrame:
    """Return short chains with their join ``keys``, flagging those that jointly span ``min_words``."""
    runs = arrays_zip("length", "x", "y")
    short_chains = chained.select(
        "doc_id",
        "source_id",
        runs.alias("runs"),
        array_max(runs).alias("longest"),
        expr("x[0] AS start"),
        expr("element_at(x, -1) + element_at(length, -1) AS end"),
    ).filter(f"end - start < {min_words}")

    doc_window = Window.partitionBy("doc_id").orderBy("start", "source_id", "longest")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fragment = struct("source_id", "start", expr("longest.x - longest.y AS diagonal"))
    next_fragments = [
        lead(fragment, i + 1).over(doc_window) for i in range(_NEIGHBOURS)
    ]
    segmented = short_chains.withColumns(
        {
            "is_apart": col("start") >= prev_max_end + seed_words,
            "neighbours": array(*next_fragments),
        }
    ).withColumn("patch", count_if("is_apart").over(doc_window))
    segment_window = Window.partitionBy("doc_id", "patch")
    segment_words = F.max("end").over(segment_window) - F.min("start").over(
        segment_window
    )

    def hash_neighbour(neighbour: Column) -> Column:
        shift = neighbour.diagonal - fragment.diagonal
        shift_buckets = (floor((shift + offset) / (slack + 1)) for offset in (0, slack))
        return array(
            *(xxhash64(neighbour.source_id, bucket) for bucket in shift_buckets)
        )

    nearby = F.filter(
        "neighbours", lambda neighbour: neighbour.start < col("start") + min_words
    )
    contexts = array_union(
        expr("array(0L)"), flatten(transform(nearby, hash_neighbour))
    )
    endpoints = ("longest.y", "longest.y + longest.length - 1")
    buckets = sequence(*(expr(f"({end}) div {_CELL_WORDS}") for end in endpoints))

    def build_join_keys(context: Column) -> Column:
        return transform(buckets, lambda bucket: xxhash64("source_id", bucket, context))

    return segmented.select(
        "doc_id",
        "runs",
        "longest",
        (segment_words >= min_words).alias("in_patchwork"),
        flatten(transform(contexts, build_join_keys)).alias("keys"),
    )
