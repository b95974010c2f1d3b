"""Approximate aggregates from mergeable sketches: one scan, shuffle size independent of row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

from curbline.functions.keys import fingerprint

# A HyperLogLog sketch of 2 ** 16 registers has a standard error of 0.4%.
_REGISTER_BITS = 16

# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 64


def approx_distinct_counts(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return exact ``n_rows`` and an approximate distinct count of ``columns`` per ``group_col``.

    A grand total row, flagged by ``overall``, is included even if the table is empty.
    """
    groups_df = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(fingerprint(columns), _REGISTER_BITS).alias("sketch"),
    )
    overall_df = groups_df.agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined_df = groups_df.withColumn("overall", lit(False)).unionByName(
        overall_df.withColumn("overall", lit(True)), allowMissingColumns=True
    )
    estimate = least(hll_sketch_estimate("sketch"), "n_rows")
    return combined_df.select(
        "overall", group_col, "n_rows", estimate.alias("approx_keys")
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``n_values`` and approximate ``quantiles`` per group and column with non-null values.

    Each estimate is a value from the group, within ``rank_error * n_values`` of the exact rank.
    """
    probabilities = list(quantiles.values())
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            percentile_approx(
                F.col(name).cast("double"), probabilities, accuracy
            ).alias("at"),
        )
        for name in columns
    ]
    summaries_df = df.groupBy(*keys).agg(array(*summaries).alias("summaries"))
    return (
        summaries_df.select(*keys, inline("summaries"))
        .filter("n_values > 0")
        .select(
            *keys,
            "column_name",
            "n_values",
            *(F.col("at")[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], share: float
) -> DataFrame:
    """For each named expression, find every non-null ``value`` in at least ``share`` of the rows.

    ``approx_rows`` never undercounts, and overcounts by less than ``share / 2`` of the rows. There
    are therefore no false negatives, and no value with a frequency below ``share / 2`` is returned.
    """
    # The sketch overcounts by at most 3.5 / max_tracked of the rows.
    max_tracked = math.ceil(10 / share)
    top_k = math.ceil(2 / share)
    string_cols = [
        col.cast("string").alias(f"c{i}") for i, col in enumerate(columns.values())
    ]
    indices = range(len(columns))
    partial_df = (
        df.select(
            *string_cols, pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("task")
        )
        .groupBy("task")
        .agg(
            count("*").alias("n"),
            *(
                expr(f"approx_top_k_accumulate(c{i}, {max_tracked}) AS c{i}")
                for i in indices
            ),
        )
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(c{{}}, {max_tracked}), {top_k})"
    )
    top_k_structs = [
        struct(lit(name).alias("column_name"), expr(top_k_sql.format(i)).alias("top"))
        for i, name in enumerate(columns)
    ]
    # Group by a constant so that an empty table yields no row: the merge cannot handle empty input.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("n").alias("n"), array(*top_k_structs).alias("tops")
    )
    return (
        merged_df.select("n", inline("tops"))
        .select("n", "column_name", inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("n") * (share * (1 - 1e-9)))
        )
        .selectExpr("column_name", "item AS value", "count AS approx_rows")
    )
