"""Tests for row-level diffs between two tables."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from curbline.jobs.comparing import compare_tables
from curbline.operators import differences, joins
from curbline.operators.differences import diff_rows
from tests.building import df_from_tuples
from tests.comparing import to_sorted_rows


def test_diff_counts_duplicates_and_leaves_tables_unchanged(spark, warehouse):
    old_rows = [("a", 1)] * 3 + [("b", None), (None, 2), ("A", 1), ("", 0)]
    new_rows = [(1, "a"), (None, "b"), (2, None), (2, None), (1, "a "), (0, None)]
    warehouse.table("old").replace(
        df_from_tuples(spark, old_rows, "`the.sign` string, bucket int")
    )
    warehouse.table("new").replace(
        df_from_tuples(spark, new_rows, "BUCKET int, `the.sign` string")
    )
    files = [warehouse.read(name).inputFiles() for name in ("old", "new")]
    diff = compare_tables(warehouse, "old", "new")
    assert set(map(tuple, diff.differences.collect())) == {
        ("a", 1, 3, 1),
        ("A", 1, 1, 0),
        ("", 0, 1, 0),
        ("a ", 1, 0, 1),
        (None, 0, 0, 1),
        (None, 2, 1, 2),
    }
    assert (diff.rows_gained, diff.rows_lost) == (3, 4)
    assert [warehouse.read(name).inputFiles() for name in ("old", "new")] == files
    self_diff = compare_tables(warehouse, "old", "old")
    assert (
        self_diff.differences.count(),
        self_diff.rows_gained,
        self_diff.rows_lost,
    ) == (0, 0, 0)


@pytest.mark.parametrize(("buckets", "broadcast"), [(1, 10**6), (64, 10**6), (64, 0)])
def test_diff_matches_counter_reference(spark, buckets, broadcast, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast)
    rng = random.Random(buckets)
    old_rows = [
        tuple(rng.choice([None, 0, 1, 2]) for _ in range(4)) for _ in range(900)
    ]
    new_rows = [row[::-1] if rng.random() < 0.03 else row for row in old_rows]
    before = Counter(old_rows)
    after = Counter(new_rows)
    dfs = (
        df_from_tuples(spark, rows, "a int, b int, c int, d int")
        for rows in (old_rows, new_rows)
    )
    assert Counter(to_sorted_rows(diff_rows(*dfs, buckets))) == Counter(
        (*row, before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    )


def test_compares_only_rows_in_mismatched_buckets(spark, monkeypatch):
    compared_dfs = []

    def look_up_spy(*args):
        compared_dfs.append(joins.look_up(*args))
        return compared_dfs[-1]

    monkeypatch.setattr(differences, "look_up", look_up_spy)
    old_df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS id")
    new_df = old_df.withColumn("id", expr("IF(id = 5, 6, id)"))
    assert to_sorted_rows(diff_rows(old_df, new_df)) == [(5, 1, 0), (6, 0, 1)]
    assert compared_dfs[0].count() < 30


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("array(NULL, 1)", "array(1, NULL)"),
        ("map('a', 1)", "map('a', 2)"),
        ("parse_json('{\"a\": 1}')", 'parse_json(\'{"a": "1"}\')'),
        (
            "array(TIMESTAMP_NTZ '2023-01-01')",
            "array(TIMESTAMP_NTZ '2023-01-01 00:00:00.000001')",
        ),
    ],
)
def test_detects_differences_in_nested_values(spark, old, new):
    old_df = spark.sql(f"SELECT explode(array({old}, {old})) AS nested")
    new_df = spark.sql(f"SELECT explode(array({old}, {new})) AS nested")
    assert to_sorted_rows(diff_rows(old_df, new_df).drop("nested")) == [(0, 1), (2, 1)]


def test_rejects_mismatched_schemas(spark):
    with pytest.raises(ValueError, match="id bigint, id int"):
        diff_rows(spark.range(1), spark.range(1).selectExpr("int(id) AS id"))
