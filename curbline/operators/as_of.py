"""As-of join: match each row to the nearest preceding or following event with the same key.

An equi-join on the key would first pair every row with every event for that key. Instead, both
tables are unioned and sorted, and events are forward-filled onto the rows. A hot key is sorted in
slices, and only one event per slice is carried over to the next. Slice boundaries are computed up
front, so both tables are shuffled once and never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from curbline.functions.names import quoted
from curbline.functions.times import epoch_micros
from curbline.operators.joins import look_up
from curbline.operators.ordered import MAX_GROUP_ROWS
from curbline.sources.scratch import materialize

# Approximate maximum number of rows per task, small enough to sort in memory.
ROWS_PER_TASK = 1_000_000

_SAMPLES_PER_SLICE = 50


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    within: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Left join each row of ``df`` to the latest event with the same key at or before its time.

    With ``forward``, match the earliest event at or after that time instead. ``strict`` excludes
    exact timestamp matches, and ``within`` sets the maximum gap in microseconds. Both time columns
    hold wall-clock timestamps. Ties on key and time are broken by comparing the event columns in
    order: the greatest event is chosen, or the least with ``forward``.

    Duplicate input rows are preserved. Unmatched rows, including those with a null time or key, get
    null event columns. The tables must not share any column names other than the join keys.
    Both inputs are scanned more than once, so materialize them if they are expensive to compute.
    """
    if not keys:
        raise ValueError("an as-of join needs a key, if only a constant one")
    event_cols = [name for name in events_df.columns if name not in keys]
    if shared_cols := {name.lower() for name in event_cols} & {
        name.lower() for name in df.columns
    }:
        raise ValueError(
            f"both tables have the columns {sorted(shared_cols)}; rename them in one"
        )
    key_aliases = [f"_key_{i}" for i in range(len(keys))]

    def prepare_side(
        side_df: DataFrame, time_col: str, columns: Sequence[str], struct_col: str
    ) -> DataFrame:
        return side_df.filter(_all_not_null(*keys, time_col)).select(
            *(col(quoted(key)).alias(alias) for key, alias in zip(keys, key_aliases)),
            (epoch_micros(col(quoted(time_col))) * (-1 if forward else 1)).alias("_at"),
            struct(*map(quoted, columns)).alias(struct_col),
        )

    left_df = prepare_side(df, row_time_col, df.columns, "_row")
    right_df = prepare_side(events_df, event_time_col, event_cols, "_event")
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    union_df = union_df.withColumn(
        "_goes_second", col("_event" if strict else "_row").isNotNull()
    )
    tiebreak_agg = (F.min if forward else F.max)("_event")
    sliced_df = _split_into_slices(union_df, key_aliases, tiebreak_agg, max_group_rows)
    tiebreak_order = desc("_event") if forward else asc("_event")
    window = Window.partitionBy(*key_aliases, "_slice").orderBy(
        "_at", "_goes_second", tiebreak_order
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = when(
        col("_event").isNotNull(), struct("_at", col("_event").alias("columns"))
    )
    filled_df = sliced_df.withColumn(
        "_met", last(event, ignorenulls=True).over(running_window)
    )

    in_tolerance = (
        lit(True) if within is None else col("_at") - col("_met._at") <= within
    )
    matched_df = filled_df.filter("_row IS NOT NULL").select(
        "_row", when(in_tolerance, col("_met.columns")).alias("_event")
    )
    unjoinable_df = df.filter(~_all_not_null(*keys, row_time_col))
    return matched_df.select("_row.*", "_event.*").unionByName(
        unjoinable_df, allowMissingColumns=True
    )


def _split_into_slices(
    union_df: DataFrame, keys: Sequence[str], tiebreak_agg: Column, rows_per_slice: int
) -> DataFrame:
    """Assign each row a ``_slice`` and seed each slice with the last event from earlier slices.

    Sampling only determines the split points, which do not affect the matches. The input partition
    ID breaks ties between rows with the same timestamp, so duplicates can be split across slices.
    """
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    keyed_df = _with_sort_key(union_df, spark_partition_id())
    sample_df = keyed_df.select(*keys, "_place").sample(step / rows_per_slice, seed=0)
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    split_points = collect_list(when(col("_rank") % step == 0, col("_place")))
    grouped = sample_df.withColumn("_rank", rank).groupBy(*keys)
    splits_df = materialize(
        grouped.agg(sort_array(split_points).alias("_cuts"), count("*").alias("_rows"))
    )
    sample_size, num_splits, max_splits = splits_df.selectExpr(
        "sum(_rows)", "sum(size(_cuts))", "max(size(_cuts))"
    ).first()

    if num_splits:
        splits_df = splits_df.filter("size(_cuts) > 0").drop("_rows")
        events_df = union_df.filter("_event IS NOT NULL").drop("_row")
        # Assign all events with the same timestamp to the first slice any of them could fall in.
        event_splits_df = look_up(
            _with_sort_key(events_df, lit(-1)), splits_df, keys, "inner", num_splits
        )
        carry_df = _carried(
            events_df,
            _with_slice_index(event_splits_df, max_splits),
            keys,
            tiebreak_agg,
            num_splits,
        )
        sliced_df = _with_slice_index(
            look_up(keyed_df, splits_df, keys, "left", num_splits), max_splits
        )
        sliced_df = sliced_df.drop("_place", "_cuts").unionByName(
            carry_df, allowMissingColumns=True
        )
    else:
        sliced_df = union_df.withColumn("_slice", lit(0))
    num_partitions = math.ceil(
        (sample_size or 0) * rows_per_slice / step / ROWS_PER_TASK
    )
    if num_partitions > int(
        union_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return sliced_df.repartition(num_partitions, *keys, "_slice")
    return sliced_df


def _with_sort_key(df: DataFrame, partition_id: Column) -> DataFrame:
    return df.withColumn(
        "_place", struct("_at", "_goes_second", partition_id.alias("_task"))
    )


def _with_slice_index(df: DataFrame, max_splits: int) -> DataFrame:
    """Add ``_slice`` by binary search over each row's ``_cuts`` (at most ``max_splits`` long)."""
    df = df.withColumn("_slice", lit(0))
    for power in reversed(range(max_splits.bit_length())):
        is_reached = f"get(_cuts, _slice + {2**power - 1}) <= _place"
        df = df.withColumn("_slice", expr(f"_slice + IF({is_reached}, {2**power}, 0)"))
    return df


def _carried(
    events_df: DataFrame,
    sliced_df: DataFrame,
    keys: Sequence[str],
    tiebreak_agg: Column,
    num_splits: int,
) -> DataFrame:
    """Replicate each slice's last event to later slices, through the next one that has events.

    The latest timestamp is found first and joined back to get the event columns, because taking
    the maximum of a struct would sort all events.
    """
    non_final_df = sliced_df.withColumn("_last_slice", size("_cuts")).filter(
        "_slice < _last_slice"
    )
    max_times_df = non_final_df.groupBy(*keys, "_slice", "_last_slice").agg(
        F.max("_at").alias("_at")
    )
    candidates_df = look_up(
        events_df, materialize(max_times_df), [*keys, "_at"], "inner", num_splits
    )
    last_events_df = candidates_df.groupBy(*max_times_df.columns, "_goes_second").agg(
        tiebreak_agg.alias("_event")
    )
    next_slice = lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    ranges_df = last_events_df.withColumn(
        "_last_slice", coalesce(next_slice, "_last_slice")
    )
    target_slice = explode(sequence(col("_slice") + 1, "_last_slice"))
    return ranges_df.withColumn("_slice", target_slice).drop("_last_slice")


def _all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
