"""Test the as-of join against a brute-force scan and its reports against hand-computed results."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from curbline.functions import times
from curbline.operators import as_of
from curbline.operators.as_of import as_of_join
from curbline.plans import successions, trips
from tests.building import (
    FEED_ARROW_SCHEMA,
    at,
    make_delivery,
    df_from_dicts,
    make_trip,
    df_from_tuples,
)
from tests.comparing import to_sorted_rows

ROW_COLUMNS = "id int, key int, asked timestamp_ntz"
EVENT_COLUMNS = "key int, value int, happened timestamp_ntz"


def brute_force_as_of_join(
    row: tuple, events: list[tuple], forward: bool, strict: bool, within: int | None
) -> tuple:
    _, key, as_of_time = row
    sign, candidates = -1 if forward else 1, []
    for event_key, value, event_time in events:
        if None not in (key, as_of_time, event_time) and event_key == key:
            distance = sign * (as_of_time - event_time).total_seconds() * times.SECOND
            if distance >= strict and (within is None or distance <= within):
                candidates.append((distance, -sign * value, value, event_time))
    return (*row, *min(candidates, default=(None,) * 4)[2:])


@pytest.mark.parametrize(
    "forward, strict, within, max_group_rows",
    [
        (False, False, None, 10_000),
        (False, True, None, 40),
        (True, False, 3 * times.SECOND, 40),
        (True, True, 0, 10_000),
        (False, False, None, 3),
        (True, True, None, 1),
    ],
)
def test_as_of_join_matches_brute_force(spark, forward, strict, within, max_group_rows):
    rng = random.Random(4)
    keys = [None, *range(1, 12), *[0] * 12]
    timestamps = [
        None,
        *(at(days=70, hours=2, seconds=second) for second in range(-30, 30)),
    ]
    rows = [(n, rng.choice(keys), rng.choice(timestamps)) for n in range(400)]
    rows += [(-1, 0, timestamps[40])] * 150
    events = [
        (rng.choice(keys), n % 7, rng.choice(timestamps[::5])) for n in range(60)
    ] * 2
    joined_df = as_of_join(
        df_from_tuples(spark, rows, ROW_COLUMNS).repartition(5),
        df_from_tuples(spark, events, EVENT_COLUMNS),
        ["key"],
        "asked",
        "happened",
        forward=forward,
        strict=strict,
        within=within,
        max_group_rows=max_group_rows,
    )
    expected = [
        brute_force_as_of_join(row, events, forward, strict, within) for row in rows
    ]
    assert sorted(to_sorted_rows(joined_df), key=str) == sorted(expected, key=str)


def test_hot_key_is_split_across_partitions_without_writing_its_rows(
    spark, monkeypatch
):
    written_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path: str) -> None:
        original_parquet(writer, path)
        written_counts.append(spark.read.parquet(path).count())

    def make_timestamp(seconds: str):
        return lit(at()).cast("timestamp_ntz") + expr(
            f"make_dt_interval(0, 0, 0, {seconds})"
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(as_of, "ROWS_PER_TASK", 2000)
    base_df = spark.range(20_000, numPartitions=20).withColumn("key", lit(1))
    left_df = base_df.withColumn("asked", make_timestamp("IF(id % 2 = 0, 700, id)"))
    events_df = base_df.select(
        "key", col("id").alias("value"), make_timestamp("id % 2 * 9000").alias("at")
    )
    joined_df = as_of_join(
        left_df, events_df, ["key"], "asked", "at", max_group_rows=500
    )
    expected = [(n, 19_999 if n % 2 and n >= 9000 else 19_998) for n in range(20_000)]
    assert to_sorted_rows(joined_df.select("id", "value")) == expected
    assert sum(written_counts) < 200
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5000
    )


def test_handles_empty_inputs_and_special_column_names(spark):
    left_df = df_from_tuples(spark, [(1, 2, at())], ROW_COLUMNS).toDF(
        "_row", "a.key", "_at"
    )
    events_df = df_from_tuples(spark, [(2, 3, at())], EVENT_COLUMNS).toDF(
        "a.key", "_event", "the time"
    )

    def run_join(left, right) -> list[tuple]:
        return to_sorted_rows(as_of_join(left, right, ["a.key"], "_at", "the time"))

    assert run_join(left_df, events_df) == [(1, 2, at(), 3, at())]
    assert run_join(left_df, events_df.limit(0)) == [(1, 2, at(), None, None)]
    assert run_join(left_df.limit(0), events_df) == []
    with pytest.raises(ValueError, match="rename"):
        run_join(left_df, events_df.withColumnRenamed("_event", "_ROW"))


def test_time_to_correction_uses_next_valid_delivery(spark):
    zero_distance = make_trip(trip_distance=0.0)
    null_pickup = make_trip(pickup_datetime=None)
    rows = [
        make_trip(),
        zero_distance,
        zero_distance,
        make_trip(),
        make_trip(),
        zero_distance,
        null_pickup,
    ]
    feed = [make_delivery(n, at(minutes=n), row) for n, row in enumerate(rows)]
    corrections_df = successions.compute_time_to_correction(
        df_from_dicts(spark, feed * 2, FEED_ARROW_SCHEMA)
    )
    assert to_sorted_rows(
        corrections_df.select("delivery_id", "mended_by", "wait_seconds")
    ) == [
        (1, 3, 120),
        (2, 3, 60),
        (5, None, None),
        (6, None, None),
    ]


def test_pickup_joins_latest_same_vendor_dropoff_within_one_hour(spark):
    def make_ride(start: float, end: float, **overrides) -> dict:
        return make_trip(
            pickup_datetime=at(minutes=start),
            dropoff_datetime=at(minutes=end),
            **overrides,
        )

    next_route = {"pu_location_id": 200, "do_location_id": 300}
    rides = [
        make_ride(0, 10),
        make_ride(1, 20),
        make_ride(15, 15, pu_location_id=200),
        make_ride(20, 30, **next_route),
    ]
    rides += [
        make_ride(21, 30, vendor_id=1, **next_route),
        make_ride(80, 90, **next_route),
        make_ride(80.5, 90, **next_route),
    ]
    joined_df = successions.join_previous_dropoffs(
        trips.clean_from_source(df_from_dicts(spark, rides))
    )
    idle_seconds = [
        seconds
        for _, seconds in to_sorted_rows(
            joined_df.select("pickup_datetime", "idle_seconds")
        )
    ]
    assert idle_seconds == [None, None, 300, 0, None, 3600, None]
