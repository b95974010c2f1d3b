"""Tests that broadcast joins and salted joins return the same rows."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from curbline.operators import joins
from curbline.sources.scratch import materialize_with_count
from tests.building import df_from_tuples
from tests.comparing import to_sorted_rows

NUM_ROWS = 24_000


@pytest.fixture
def without_broadcasts(settings, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_skewed_key(row_id: int) -> int | None:
    return {0: 7, 1: 7, 2: None}.get(row_id % 6, row_id)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 6 < 2 THEN 7 WHEN id % 6 > 2 THEN id END AS key"
    return spark.range(0, NUM_ROWS, numPartitions=24).selectExpr("id", key_expr)


@pytest.mark.parametrize("join", [joins.look_up, joins.salted_join])
@pytest.mark.parametrize(
    "names", [{7: "hot", None: "none", 3: "rare", -1: "unused"}, {4: "rare"}]
)
def test_each_join_type_returns_expected_rows(spark, skewed, join, names):
    lookup_df = df_from_tuples(spark, list(names.items()), "key int, name string")
    rows = [(row_id, make_skewed_key(row_id)) for row_id in range(NUM_ROWS)]
    expected_by_join_type = {
        "left": [(*row, names.get(row[1])) for row in rows],
        "inner": [(*row, names[row[1]]) for row in rows if row[1] in names],
        "semi": [row for row in rows if row[1] in names],
        "anti": [row for row in rows if row[1] not in names],
    }
    for how, expected in expected_by_join_type.items():
        assert to_sorted_rows(join(skewed, lookup_df, ["key"], how)) == expected


@pytest.mark.parametrize(
    "condition, wanted", [("true", 3), ("false", 0), ("count > 99", 0)]
)
def test_materialize_with_count_returns_written_row_count(spark, condition, wanted):
    counts_df = spark.range(30).groupBy(expr("id % 3 AS key")).count().filter(condition)
    materialized_df, row_count = materialize_with_count(
        counts_df.join(spark.range(9).toDF("key"), "key")
    )
    assert row_count == materialized_df.count() == wanted


@pytest.mark.usefixtures("without_broadcasts")
def test_large_join_splits_hot_key_across_partitions(spark, skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    joined_df = joins.look_up(
        skewed, spark.range(NUM_ROWS).toDF("key"), ["key"], "left"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) < NUM_ROWS / 4


@pytest.mark.usefixtures("without_broadcasts")
def test_salts_hot_key_with_small_fraction_of_total_rows(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 4_000_000, numPartitions=16).selectExpr(
        "IF(id % 500 = 0, -1, id) AS key"
    )
    joined_df = joins.salted_join(df, spark.range(-1, 9).toDF("key"), ["key"], "inner")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        expr("count_if(key = -1) AS n")
    )
    counts = [row.n for row in partition_counts_df.collect()]
    assert sum(counts) == 8000 and max(counts) <= 5000
