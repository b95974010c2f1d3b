"""Tests for point-in-time (as-of) queries of trips and totals."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from curbline.operators import joins
from curbline.operators.periods import point_in_time_join, with_validity_periods
from curbline.plans.restatements import compute_daily_totals_as_of, get_trips_as_of
from tests.building import (
    FEED_ARROW_SCHEMA,
    at,
    make_delivery,
    df_from_dicts,
    make_trip,
    trip_on,
    df_from_tuples,
)
from tests.comparing import to_sorted_rows
from tests.test_plans import get_query_plan

PERIOD_COLUMNS = "id int, valid_from timestamp_ntz, valid_to timestamp_ntz"


@pytest.fixture
def feed(spark):
    """A trip corrected twice at one timestamp and later made invalid, plus a late-arriving trip."""
    deliveries = [
        make_delivery(1, at(days=1), make_trip()),
        make_delivery(3, at(days=2, hours=6), make_trip(trip_distance=1.00005)),
        make_delivery(2, at(days=2, hours=6), make_trip(trip_distance=1e9)),
        *[make_delivery(4, at(days=4), make_trip(trip_distance=0.0, fare_amount=1e9))]
        * 2,
        make_delivery(5, at(days=4, microseconds=-1), trip_on(-9, total_amount=None)),
    ]
    return df_from_dicts(spark, deliveries, FEED_ARROW_SCHEMA)


@pytest.mark.parametrize("broadcast", [joins.MAX_BROADCAST_VALUES, 0])
def test_point_in_time_join_matches_brute_force_without_nested_loop(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast)
    rng = random.Random(8)
    timestamps = [
        at(microseconds=rng.randrange(10**digits)) for digits in [*range(1, 16)] * 6
    ]
    timestamps += [datetime(1, 1, 1), datetime(9999, 12, 31), None]
    periods = [
        (n, rng.choice(timestamps), rng.choice([*timestamps, None])) for n in range(400)
    ]
    cutoffs = [*rng.choices(timestamps, k=70), None]
    joined_df = point_in_time_join(
        df_from_tuples(spark, periods, PERIOD_COLUMNS),
        df_from_tuples(spark, [*zip(cutoffs)], "moment timestamp_ntz"),
    )
    assert "NestedLoop" not in get_query_plan(
        joined_df
    ) and "Cartesian" not in get_query_plan(joined_df)
    assert to_sorted_rows(joined_df.select("moment", "id")) == sorted(
        (cutoff, n)
        for cutoff in set(cutoffs) - {None}
        for n, start, end in periods
        if start and start <= cutoff and (end is None or cutoff < end)
    )


def test_hot_key_has_contiguous_validity_periods(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 1000, -1, id) AS key", "id div 2 AS time", "id"
    )
    hot_key_df = with_validity_periods(
        df.union(df), "key", ["time", "id"], max_group_rows=100
    ).filter("key < 0")
    assert to_sorted_rows(hot_key_df.select("id", "valid_from", "valid_to")) == [
        (2 * time + 1, time, time + 1 if time < 499 else None) for time in range(500)
    ]


def test_delivery_is_effective_from_arrival_time(spark, feed):
    cutoffs = [at(), at(days=2, hours=6), at(days=4, microseconds=-1), at(days=400)]
    as_of_df = get_trips_as_of(
        feed, df_from_tuples(spark, [*zip(cutoffs)], "cutoff timestamp_ntz")
    )
    expected = [
        (cutoffs[1], 3),
        (cutoffs[2], 3),
        (cutoffs[2], 5),
        (cutoffs[3], 4),
        (cutoffs[3], 5),
    ]
    assert to_sorted_rows(as_of_df.select("cutoff", "delivery_id")) == expected
    day_df = df_from_tuples(spark, [(date(2023, 1, 3),)], "day date")
    assert to_sorted_rows(get_trips_as_of(feed, day_df).select("delivery_id")) == [(3,)]
    assert get_trips_as_of(feed, day_df.limit(0)).count() == 0


def test_corrections_change_later_totals_only(feed):
    first_trip_date = date(2023, 1, 1)
    late_trip_date = date(2022, 12, 23)
    fare = Decimal("16.50")
    assert to_sorted_rows(compute_daily_totals_as_of(feed)) == [
        (date(2023, 1, 2), first_trip_date, 1, Decimal("2.5"), fare),
        (date(2023, 1, 3), first_trip_date, 1, Decimal("1.0001"), fare),
        (date(2023, 1, 4), late_trip_date, 1, Decimal("2.5"), None),
        (date(2023, 1, 4), first_trip_date, 1, Decimal("1.0001"), fare),
        (date(2023, 1, 5), late_trip_date, 1, Decimal("2.5"), None),
    ]


def test_daily_totals_raise_when_effective_version_overflows(feed):
    with pytest.raises(PySparkException, match="trip_distance does not fit"):
        compute_daily_totals_as_of(feed.filter("delivery_id != 3")).collect()
