"""Window functions for groups that may be too large for a single task.

Spark sorts each window partition in one task. To avoid that, large groups are first
range-partitioned into slices that are contiguous in sort order. Window functions then run within
each slice, and a one-row summary per slice carries state across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from curbline.operators.joins import fits_broadcast, null_safe_join, look_up
from curbline.sources.scratch import materialize

MAX_GROUP_ROWS = 50_000

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``. Tied rows must be exact duplicates."""

    keys: Sequence[str]
    order: Sequence[str]
    max_group_rows: int = MAX_GROUP_ROWS

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run ``transform``, which may call the ``with_*`` methods, on small and large groups.

        All rows are processed. In large groups, the input partition ID breaks ties so duplicates
        can be split across slices. For small groups the slice is a null literal, so Spark prunes
        all cross-slice work from the plan.
        """
        null_slice = lit(None).cast("int")
        group_sizes_df = df.groupBy(*self.keys).agg(F.count("*").alias("_rows"))
        large_groups_df = materialize(
            group_sizes_df.filter(col("_rows") > self.max_group_rows)
        )
        (large_row_count,) = large_groups_df.agg(F.sum("_rows")).first()
        if not large_row_count:
            return transform(df.withColumn(_SLICE_COLUMN, null_slice)).drop(
                _SLICE_COLUMN
            )
        num_slices = math.ceil(large_row_count / self.max_group_rows)
        unsliced_df = look_up(df, large_groups_df, self.keys, "anti").withColumn(
            _SLICE_COLUMN, null_slice
        )
        # Range boundaries come from a sample, so materialize to keep slice assignments stable.
        sliced_df = materialize(
            look_up(df, large_groups_df, self.keys, "semi")
            .withColumn(_SLICE_COLUMN, spark_partition_id())
            .repartitionByRange(num_slices, *self.keys, *self.order, _SLICE_COLUMN)
            .withColumn(_SLICE_COLUMN, spark_partition_id())
        ).withMetadata(_SLICE_COLUMN, {"slices": num_slices})
        return (
            transform(unsliced_df).unionByName(transform(sliced_df)).drop(_SLICE_COLUMN)
        )

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, which must be non-null. The first row gets null."""
        return self._with_neighbour(df, output_col, value, lag, max_by)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, which must be non-null. The last row gets null."""
        return self._with_neighbour(df, output_col, value, lead, min_by)

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the group's running sum of the non-null ``value``, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        summed_df = df.withColumn(output_col, F.sum(value).over(running_window))
        carry_df = self._carried(
            df, F.sum(value), F.sum(_CARRY_COLUMN).over(prior_slices_window)
        )
        total = col(output_col) + coalesce(_CARRY_COLUMN, lit(0))
        return self._attach(summed_df, carry_df, output_col, total)

    def with_group_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the sum of ``value`` over the whole group."""
        summed_df = df.withColumn(
            output_col, F.sum(value).over(Window.partitionBy(*self.keys, _SLICE_COLUMN))
        )
        group_window = Window.partitionBy(*self.keys)
        carry_df = self._carried(
            df, F.sum(value), F.sum(_CARRY_COLUMN).over(group_window)
        )
        return self._attach(
            summed_df, carry_df, output_col, coalesce(_CARRY_COLUMN, output_col)
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        shifted_df = df.withColumn(
            output_col, offset_fn(value).over(self._within_slice())
        )
        boundary_value = boundary_fn(value, struct(*self.order))
        carry_df = self._carried(
            df, boundary_value, offset_fn(_CARRY_COLUMN).over(self._across_slices())
        )
        return self._attach(
            shifted_df, carry_df, output_col, coalesce(output_col, _CARRY_COLUMN)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _carried(
        self, df: DataFrame, slice_agg: Column, carry_expr: Column
    ) -> DataFrame:
        """Compute each slice's carry-over value for groups that span multiple slices.

        Each slice boundary splits at most one group, so there are fewer than two rows per slice.
        """
        grouped = df.filter(col(_SLICE_COLUMN).isNotNull()).groupBy(
            *self.keys, _SLICE_COLUMN
        )
        is_split = F.count("*").over(Window.partitionBy(*self.keys)) > 1
        summaries_df = grouped.agg(slice_agg.alias(_CARRY_COLUMN))
        carry_df = summaries_df.withColumns(
            {_CARRY_COLUMN: carry_expr, "_cut": is_split}
        )
        carry_df = carry_df.filter("_cut").drop("_cut")
        max_rows = 2 * df.schema[_SLICE_COLUMN].metadata.get("slices", 0)
        return (
            broadcast(carry_df)
            if fits_broadcast(max_rows, len(carry_df.columns))
            else carry_df
        )

    def _attach(
        self, df: DataFrame, carry_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        joined_df = null_safe_join(df, carry_df, [*self.keys, _SLICE_COLUMN], "left")
        return joined_df.withColumn(output_col, value).drop(_CARRY_COLUMN)


def quantile_rank(numerator: int, denominator: int) -> Column:
    """Return a quantile's rank among a group's ``n`` values, using exact ceiling division."""
    return expr(f"(n * {numerator} + {denominator - 1}) div {denominator}")


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each group's non-null count ``n`` and the exact values at the given ``ranks``.

    Ranks are 1-based in ascending order and may reference ``n`` and the keys; an out-of-range rank
    yields null. ``sums`` are aggregated over the same rows in the same scan. Only the histogram of
    distinct values is sorted.
    """
    sums = sums or {}
    histogram_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(
            F.count("*").alias("_count"),
            *(F.sum(sums[name]).alias(name) for name in sums),
        )
    )
    ordering = Ordering(keys, [value_col], max_group_rows)
    count = col("_count")

    def with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
        counts_df = ordering.with_running_sum(counts_df, "_last", count)
        return ordering.with_group_sum(counts_df, "n", count)

    first_rank = expr("_last - _count + 1")
    last_rank = col("_last")
    rank_aggs = [
        F.max(when(rank.between(first_rank, last_rank), col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    ranked_df = ordering.apply(histogram_df, with_cumulative_counts)
    return ranked_df.groupBy(*keys).agg(F.sum(count).alias("n"), *rank_aggs, *sum_aggs)
