"""Null-safe and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from curbline.functions.keys import fingerprint
from curbline.sources.scratch import materialize

# Broadcast threshold in values (rows times columns), equivalent to a few tens of megabytes.
MAX_BROADCAST_VALUES = 500_000

# Target number of rows per salt for a hot key, estimated from a sample.
ROWS_PER_SALT = 2_000
_SAMPLE_FRACTION = 0.01
# Any key outside the top N accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, treating nulls as equal."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    size: int | None = None,
) -> DataFrame:
    """Null-safe join of possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    Uses a broadcast join if the table is small and a salted join otherwise. The table is counted
    unless its row count is passed as ``size``, so it should be stored or materialized.
    """
    if fits_broadcast(table.count() if size is None else size, len(table.columns)):
        return null_safe_join(rows, broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def fits_broadcast(row_count: int, column_count: int) -> bool:
    return row_count * column_count <= MAX_BROADCAST_VALUES


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply ``null_safe_join``, salting hot keys to spread their rows across tasks.

    Spark detects join skew by size in bytes, so it misses duplicate rows, which compress to almost
    nothing. Here a hot key's rows are salted by input partition ID, and the table's rows for that
    key are replicated for every salt. Sampling only identifies the hot keys; no rows are dropped.
    """
    dtypes = dict(rows.dtypes)
    key_hash = fingerprint(col(name).try_cast(dtypes[name]) for name in keys)
    hot_keys_df = broadcast(_compute_hot_key_salts(rows, key_hash))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == col("_hot"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = with_salt(rows, spark_partition_id() % num_salts)
    replicated_df = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _compute_hot_key_salts(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of the most frequent keys, limited to a broadcastable number.

    A key is hot based on its absolute row count, not its share of the table. The salt count is
    capped relative to the number of shuffle partitions, since more would add no parallelism.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = (
        rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("_hot")).count()
    )
    required_salts = floor(col("count") / (_SAMPLE_FRACTION * ROWS_PER_SALT)) + 1
    hot_keys_df = (
        key_counts_df.filter(required_salts > 1)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = least(required_salts, lit(4 * num_partitions)).cast("int")
    return materialize(hot_keys_df.select("_hot", num_salts.alias("_salts")))


def filter_new_keys(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``existing_df``, preserving duplicates.

    A key may repeat many times on both sides, so keys are deduplicated before being intersected.
    """
    shared_keys_df = (
        existing_df.select(key)
        .distinct()
        .join(rows.select(key).distinct(), key, "semi")
    )
    return look_up(rows, materialize(shared_keys_df), [key], "anti")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
