"""Tests that sketches and samples stay within their stated error bounds."""

import math
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from curbline.operators import sampling, sketches
from curbline.plans import trips
from tests.building import df_from_tuples
from tests.comparing import column, run_reference_query, to_sorted_rows

NANOS_PER_DAY = 86_400 * 10**9


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_root, awkward_folder):
    return awkward_folder if request.param == "awkward" else data_root / request.param


def query_staged_columns(folder, *column_names: str) -> list[list]:
    """Return the given columns for all staged rows, computed by the reference SQL queries."""
    staged_table = pa.concat_tables(
        run_reference_query(name, folder) for name in ("keep_valid", "keep_rejected")
    )
    return [staged_table[name].to_pylist() for name in column_names]


def test_finds_frequent_value_spread_across_many_partitions(spark):
    df = spark.range(0, 400_000, numPartitions=70)
    value = when(col("id") % 100 == 0, -1).when(col("id") % 3 > 0, col("id"))
    frequent_df = sketches.find_frequent_values(
        df, {"value": value, "nothing": lit(None)}, share=0.01
    )
    ((column_name, frequent_value, estimate),) = to_sorted_rows(frequent_df)
    assert (column_name, frequent_value) == ("value", "-1")
    assert 4000 <= estimate < 6000


def test_sampling_is_unbiased_for_duplicates_and_order_independent(spark):
    values = [-1] * 30 + [-2] * 3 + list(range(57))
    rows = [(group, value) for group in range(300) for value in values]
    df = df_from_tuples(spark, rows, "group int, value int")
    sample_df = sampling.sample_per_group(df, ["group"], size=10)
    sample_counts = Counter(column(sample_df, "value"))
    assert sample_counts.total() == 3000
    assert sample_counts[-1] == pytest.approx(1000, abs=100)
    assert sample_counts[-2] == pytest.approx(100, abs=40)
    reordered_df = df_from_tuples(
        spark, rows[::-1], "group int, value int"
    ).repartition(5)
    assert to_sorted_rows(
        sampling.sample_per_group(reordered_df, ["group"], size=10)
    ) == to_sorted_rows(sample_df)
    assert to_sorted_rows(
        sampling.sample_per_group(df, ["group"], size=10, seed=1)
    ) != to_sorted_rows(sample_df)
