"""Validity periods and a point-in-time range join against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from curbline.functions.names import quoted
from curbline.functions.times import epoch_micros
from curbline.operators.joins import look_up
from curbline.operators.ordered import MAX_GROUP_ROWS, Ordering
from curbline.sources.scratch import materialize

# Ratio between consecutive time bucket widths.
_GROWTH_FACTOR = 4


def with_validity_periods(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``, dropping rows whose validity period is empty.

    A row is valid from its value of the first ``order_by`` column until the next row's value for
    the same key. A null ``valid_to`` means the period is open-ended. Rows that tie on ``order_by``
    must be exact duplicates. Hot keys are sorted in slices.
    """
    ordering = Ordering([key], order_by, max_group_rows)
    start = col(order_by[0])
    periods_df = ordering.apply(
        df, lambda ordered: ordering.with_next(ordered, "valid_to", start)
    )
    return periods_df.withColumn("valid_from", start).filter(
        "NOT valid_from <=> valid_to"
    )


def point_in_time_join(periods_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Join each period to every timestamp in ``[valid_from, valid_to)``.

    ``times_df`` has a single date or wall-clock timestamp column; nulls and duplicates are ignored.
    A null ``valid_to`` is open-ended. Both tables may be large, and periods may have any length.

    Spark would plan this range condition as a nested loop join, so it is rewritten as an equi-join
    on time buckets of several widths. Each period uses the smallest width that exceeds its length,
    so it spans at most two buckets, and each timestamp is exploded to one bucket per width.
    """
    (time_col,) = times_df.columns
    times_df = materialize(times_df.toDF("_moment").dropna().distinct())
    ts = _to_epoch_micros("_moment")
    n_times, min_ts, max_ts = times_df.agg(count("*"), F.min(ts), F.max(ts)).first()
    min_ts, max_ts = (min_ts, max_ts) if n_times else (0, 0)
    widths = [(max_ts - min_ts) // max(n_times, 1) + 1]
    while widths[-1] <= max_ts - min_ts:
        widths.append(widths[-1] * _GROWTH_FACTOR)

    def get_bucket(micros: Column) -> Column:
        return call_function("div", micros - min_ts, col("_width"))

    first, last = col("_first"), col("_last")
    clipped_df = periods_df.filter("valid_from IS NOT NULL").withColumns(
        {
            "_first": greatest(_to_epoch_micros("valid_from"), lit(min_ts)),
            "_last": least(_to_epoch_micros("valid_to") - 1, lit(max_ts)),
        }
    )
    width_cols = [lit(width).cast("bigint") for width in widths]
    bucketed_df = (
        clipped_df.filter(first <= last)
        .withColumn(
            "_width", coalesce(*(when(last - first < w, w) for w in width_cols))
        )
        .withColumn("_bucket", explode(sequence(get_bucket(first), get_bucket(last))))
    )
    exploded_df = times_df.withColumn("_width", explode(array(*width_cols)))
    exploded_df = exploded_df.withColumn("_bucket", get_bucket(ts))
    joined_df = look_up(
        bucketed_df, exploded_df, ["_width", "_bucket"], "inner", n_times * len(widths)
    )
    matched_df = joined_df.filter(ts.between(first, last))
    return matched_df.select(
        col("_moment").alias(time_col), *map(quoted, periods_df.columns)
    )


def _to_epoch_micros(column: str) -> Column:
    return epoch_micros(col(column).cast("timestamp_ntz"))
