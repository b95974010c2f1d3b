"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    when,
)

from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize, new_scratch_path, scratch_scope

_WORKING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since each one sent to Python is held twice in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_col`` for each id.

    Only the ids are shuffled to find duplicates; full rows are shuffled only for duplicate ids.
    """
    df = df.filter(col(id_col).isNotNull())
    duplicate_ids = df.groupBy(id_col).count().filter("count > 1").select(id_col)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    payload = struct(
        order_col, *(name for name in df.columns if name not in (id_col, order_col))
    )
    deduplicated = (
        look_up(df, duplicate_ids, [id_col], "semi")
        .groupBy(id_col)
        .agg(F.max(payload).alias("row"))
    )
    return look_up(df, duplicate_ids, [id_col], "anti").unionByName(
        deduplicated.select(id_col, "row.*")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null text as an empty string."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return deduplicate_by_id(texts, "doc_id", "text")


def explode_block_pairs(
    df: DataFrame, block_id: Column, num_blocks: Column, num_probe_blocks: Column
) -> DataFrame:
    """Replicate each row for every block pair (``low``, ``high``) in which it must be compared.

    A group too large for one task is split into ``num_blocks`` blocks, numbered from 0. The first
    ``num_probe_blocks`` are paired with every block, including themselves; the remaining blocks are
    not paired with each other.
    """
    df = df.withColumn("block", block_id)
    num_partners = when(col("block") < num_probe_blocks, num_blocks).otherwise(
        num_probe_blocks
    )
    paired = df.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    pair_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return paired.withColumns(pair_cols).drop("partner")


def grouped_by(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as ``arrays.rebatch_by_key`` requires."""
    return df.repartition(key).sortWithinPartitions(key, *sort_cols)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope an operator's intermediate tables, and yield a function that saves its single result.

    Every step in the scope is materialized to shared storage, which survives executor loss, so
    shuffle files are cleaned up immediately. All tables except the result are deleted on exit.
    """
    result_path = new_scratch_path(spark)

    def save_result(result: DataFrame) -> DataFrame:
        result.write.parquet(result_path)
        return spark.read.schema(result.schema).parquet(result_path)

    original_conf = {name: spark.conf.get(name) for name in _WORKING_SPARK_CONF}
    try:
        for name, value in _WORKING_SPARK_CONF.items():
            spark.conf.set(name, value)
        with scratch_scope(spark):
            yield save_result
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
