"""Tests of ordered-group operators against plain Python, with and without splitting large groups."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from curbline.functions import times
from curbline.operators import timeline, versions
from curbline.operators.ordered import (
    MAX_GROUP_ROWS,
    Ordering,
    quantile_rank,
    get_values_at_ranks,
)
from tests.building import EPOCH, df_from_tuples
from tests.comparing import to_sorted_rows

GROUP_LIMITS = [MAX_GROUP_ROWS, 20]


def draw_skewed_key(rng: random.Random):
    return rng.choice([1, 1, None, rng.randrange(2, 40)])


@pytest.mark.parametrize("limit", GROUP_LIMITS)
def test_running_sum_includes_duplicate_rows(spark, limit):
    ordering = Ordering(["key"], ["value"], limit)
    df = spark.range(0, 200, numPartitions=8).selectExpr("1 AS key", "id % 2 AS value")
    result_df = ordering.apply(
        df, lambda part_df: ordering.with_running_sum(part_df, "n", lit(1))
    )
    assert to_sorted_rows(result_df) == [(1, n // 100, n + 1) for n in range(200)]


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize("limit", GROUP_LIMITS)
def test_values_at_ranks(spark, limit):
    rng = random.Random(1)
    random_values = (rng.choice([None, 7, rng.randrange(-99, 99)]) for _ in range(900))
    rows = [(draw_skewed_key(rng), value) for value in random_values]
    ranks = {
        "median": quantile_rank(1, 2),
        "p90": quantile_rank(9, 10),
        "tenth": lit(10),
    }
    df = df_from_tuples(spark, rows, "key int, value int")
    result_df = get_values_at_ranks(
        df, ["key"], "value", ranks, {"sum": col("value")}, limit
    )
    expected = set()
    for key, group in group_rows(row for row in rows if row[1] is not None).items():
        values = sorted(value for (value,) in group)
        n = len(group)
        tenth = values[9] if n >= 10 else None
        median = values[math.ceil(n / 2) - 1]
        p90 = values[math.ceil(9 * n / 10) - 1]
        expected.add((key, n, median, p90, tenth, sum(values)))
    assert set(to_sorted_rows(result_df)) == expected


@pytest.mark.parametrize("limit", GROUP_LIMITS)
@pytest.mark.parametrize("steadiness", [0.3, 0.98])
def test_version_history(spark, limit, steadiness):
    rng, value, rows = random.Random(2), None, []
    for number in range(600):
        value = value if rng.random() < steadiness else rng.choice([None, "a", "b"])
        rows += [(draw_skewed_key(rng), number // 150, number, value)] * rng.choice(
            [1, 1, 3]
        )
    rng.shuffle(rows)
    deliveries_df = df_from_tuples(
        spark, rows, "key int, time int, id int, value string"
    )
    actual = to_sorted_rows(
        versions.build_version_history(
            deliveries_df, "key", ["time", "id"], ["value"], limit
        )
    )
    expected = set()
    for key, group in group_rows(rows).items():
        sorted_rows = sorted(set(group))
        change_rows = [
            sorted_rows[0],
            *(b for a, b in pairwise(sorted_rows) if a[2] != b[2]),
        ]
        end_times = [*(time for time, _, _ in change_rows[1:]), None]
        for number, (version, end) in enumerate(zip(change_rows, end_times), start=1):
            expected.add((key, number, *version, version[0], end))
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_deduplication_keeps_same_whole_row_for_any_input_order(spark):
    rows = [
        ("k", 1, "z"),
        ("k", 2, "a"),
        ("k", 1, None),
        ("k", 1, None),
        (None, 5, "b"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = df_from_tuples(
            spark, input_rows, "key string, a int, b string"
        ).repartition(3)
        deduplicated_df = versions.deduplicate_by_key(df, "key", "n")
        latest_df = versions.get_latest_per_key(df, "key", ["a"])
        assert to_sorted_rows(deduplicated_df) == [("k", 1, None, 4), (None, 5, "b", 1)]
        assert to_sorted_rows(latest_df) == [("k", 2, "a"), (None, 5, "b")]


def test_time_gaps(spark):
    rng, hour = random.Random(3), timedelta(hours=1)
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(minutes=59),
        timedelta(days=400),
    ]
    rows = [
        (
            draw_skewed_key(rng),
            EPOCH + rng.randrange(-60, 60) * hour + rng.choice(offsets),
        )
        for _ in range(400)
    ]
    df = df_from_tuples(spark, [*rows, (1, None)], "key int, time timestamp_ntz")
    expected = {
        (key, start, end, (end - start) // timedelta(seconds=1))
        for key, group in group_rows(rows).items()
        for (start,), (end,) in pairwise(sorted(group))
        if end - start > hour
    }
    assert (
        set(to_sorted_rows(timeline.find_time_gaps(df, ["key"], "time", times.HOUR)))
        == expected
    )


def test_daily_peak_concurrency(spark):
    rng, rows = random.Random(4), []
    for _ in range(500):
        midnight = EPOCH + timedelta(days=rng.randrange(-1, 3))
        start = midnight + timedelta(seconds=rng.randrange(-60, 60) / 2)
        duration = rng.choice([-1, 0, 0.000001, 0.5, 10, 25, 2 * 86400])
        rows.append((draw_skewed_key(rng), start, start + timedelta(seconds=duration)))
    df = df_from_tuples(spark, rows, "key int, start timestamp_ntz, end timestamp_ntz")
    expected = set()
    for key, intervals in group_rows(row for row in rows if row[2] > row[1]).items():
        for day in {start.date() for start, _ in intervals}:
            starts = sorted(start for start, _ in intervals if start.date() == day)
            counts = [
                sum(a <= timestamp < b for a, b in intervals) for timestamp in starts
            ]
            expected.add(
                (key, day, len(starts), max(counts), starts[counts.index(max(counts))])
            )
    assert (
        set(
            to_sorted_rows(
                timeline.compute_daily_peak_concurrency(df, ["key"], "start", "end")
            )
        )
        == expected
    )
