"""Per-key gap detection and peak concurrency, computed from pre-aggregated time buckets.

The data can be heavily skewed toward one vendor, so no window function runs over a key's raw rows.
Each runs over aggregates whose number is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    expr,
    inline,
    lag,
    lit,
    struct,
)

from curbline.functions import times

# A slot of this width has at most ten million distinct timestamps, and a day has 8,640 slots.
_BASE_SLOT_MICROS = 10 * times.SECOND


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold_micros: int
) -> DataFrame:
    """Find gaps longer than ``threshold_micros`` between each key's consecutive timestamps.

    Such a gap cannot fit inside a slot of that width, so only each slot's min and max are needed.
    """
    events_df = df.filter(col(time_col).isNotNull()).withColumn(
        "at", times.epoch_micros(time_col)
    )
    slots_df = events_df.groupBy(
        *keys, times.floor_div("at", threshold_micros).alias("slot")
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    previous_ts = lag("last").over(Window.partitionBy(*keys).orderBy("slot"))
    gap_micros = col("first") - col("previous")
    return (
        slots_df.withColumn("previous", previous_ts)
        .filter(gap_micros > threshold_micros)
        .select(
            *keys,
            times.from_micros("previous").alias("gap_start"),
            times.from_micros("first").alias("gap_end"),
            times.floor_div(gap_micros, times.SECOND).alias("gap_seconds"),
        )
    )


def compute_daily_peak_concurrency(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count interval starts and the peak concurrency at any start, per key and ``date``.

    Intervals are half-open, ``[start, end)``; empty ones are ignored. The result has ``starts``,
    ``peak`` and ``peak_at``, the earliest start at which the peak is reached.

    Each time span is summarized by its net change and its peak relative to the start of the span.
    Timestamps are rolled up into slots and slots into days, in one scan and without a join.
    """
    events = array(
        struct(times.epoch_micros(start_col).alias("slot"), lit(1).alias("change")),
        struct(times.epoch_micros(end_col).alias("slot"), lit(-1).alias("change")),
    )
    deltas_df = (
        df.filter(col(end_col) > col(start_col))
        .select(*keys, inline(events))
        .groupBy(*keys, "slot")
        .agg(F.sum("change").alias("net"), expr("count_if(change > 0)").alias("starts"))
        .selectExpr("*", "IF(starts > 0, net, NULL) AS peak", "slot AS peak_at")
    )
    slots_df = _merge_spans(deltas_df, keys, _BASE_SLOT_MICROS)
    daily_df = _merge_spans(slots_df, keys, times.DAY // _BASE_SLOT_MICROS)
    return (
        _add_carryover_to_peaks(daily_df, keys)
        .filter("starts > 0")
        .select(
            *keys,
            date_from_unix_date(col("slot").cast("int")).alias("date"),
            "starts",
            "peak",
            times.from_micros("peak_at").alias("peak_at"),
        )
    )


def _add_carryover_to_peaks(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each span's peak the number of intervals still open from its group's earlier spans."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return spans_df.withColumn("peak", F.sum("net").over(window) + expr("peak - net"))


def _merge_spans(
    spans_df: DataFrame, keys: Sequence[str], slots_per_parent: int
) -> DataFrame:
    spans_df = spans_df.withColumn("parent", times.floor_div("slot", slots_per_parent))
    merged_df = (
        _add_carryover_to_peaks(spans_df, [*keys, "parent"])
        .groupBy(*keys, "parent")
        .agg(
            F.sum("net").alias("net"),
            F.sum("starts").alias("starts"),
            F.max("peak").alias("peak"),
            expr("max_by(peak_at, struct(peak, -peak_at))").alias("peak_at"),
        )
    )
    return merged_df.withColumnRenamed("parent", "slot")
