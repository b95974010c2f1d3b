"""Deterministic random sampling that is independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, row_number

from curbline.functions.keys import fingerprint
from curbline.operators.joins import null_safe_join, look_up
from curbline.sources.scratch import materialize


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, adding the count ``group_rows``.

    Each row gets an exponential arrival time derived from a hash of its values, and the earliest
    arrivals are selected. Duplicates would all get the same time, so a row that occurs m times is
    treated as m independent draws. Only the earliest of those can be selected, and they are
    generated from their inter-arrival gaps: the i-th gap is exponential with rate m - i + 1.

    Only the hashes are shuffled to count duplicates; the sampled rows are fetched in a second
    scan.
    """
    hashed_df = df.withColumn("_hash", fingerprint(df.columns, seed))
    sampled_hashes_df = materialize(sample_row_hashes(hashed_df, keys, size))
    matched_df = look_up(
        hashed_df, sampled_hashes_df.select("_hash"), ["_hash"], "semi"
    ).distinct()
    sampled_df = matched_df.join(sampled_hashes_df.drop(*keys), "_hash")
    return sampled_df.select(*df.columns, "group_rows")


def sample_row_hashes(
    hashed_df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Return each sampled row's ``_hash``, once per draw, with its ``keys`` and ``group_rows``.

    Spark pushes a rank limit of up to 1,000 below the shuffle, so a single task never receives all
    the rows of a large group.
    """
    counts_df = hashed_df.groupBy(*keys, "_hash").agg(count("*").alias("_copies"))
    gap_sql = (
        "-ln((shiftrightunsigned(xxhash64(_hash, {0}), 11) + 1) / 9007199254740992D)"
    )
    gap_sql = (gap_sql + " / (_copies - {0} + 1)").format

    def take_earliest(draws_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("_time", "_hash")
        ranked_df = draws_df.withColumn("_place", row_number().over(window))
        return ranked_df.filter(col("_place") <= size).drop("_place")

    candidates_df = take_earliest(counts_df.withColumn("_time", expr(gap_sql(1))))
    exploded_df = candidates_df.withColumn(
        "_copy", expr(f"explode(sequence(1, CAST(least(_copies, {size}) AS int)))")
    )
    arrival_time = expr(
        f"aggregate(sequence(1, _copy), 0D, (time, i) -> time + {gap_sql('i')})"
    )
    sampled_df = take_earliest(exploded_df.withColumn("_time", arrival_time)).select(
        *keys, "_hash"
    )
    group_sizes_df = hashed_df.groupBy(*keys).agg(count("*").alias("group_rows"))
    return null_safe_join(sampled_df, group_sizes_df, keys, "inner")
