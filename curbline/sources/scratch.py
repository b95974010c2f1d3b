"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of a loop, and has a size that can be
checked before it is broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from curbline.sources.folders import NewFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local mode falls back to the system temp directory; other modes raise.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) ends."""
    return f"{_scope_folder.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return its row count, observed on write to avoid an extra job."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


class IterationState:
    """Materializes a loop's state on each iteration, then deletes the previous iteration's copy."""

    def __init__(self):
        self._folder: NewFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        previous_folder, self._folder = self._folder, NewFolder(
            spark, new_scratch_path(spark)
        )
        df.write.parquet(self._folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        return spark.read.schema(df.schema).parquet(self._folder.path)


def materialize_partitions(
    df: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize ``df`` partitioned by ``column``, returning a DataFrame for each of ``values``."""
    spark, data_df = df.sparkSession, df.drop(column)
    folder = NewFolder(spark, new_scratch_path(spark))
    df.write.partitionBy(column).parquet(folder.path)
    partition_dfs = {}
    for value in values:
        partition_folder = folder.child(f"{column}={value}")
        partition_folder.create()
        partition_dfs[value] = spark.read.schema(data_df.schema).parquet(
            partition_folder.path
        )
    return partition_dfs


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the ``with`` block on exit."""
    folder = NewFolder(spark, new_scratch_path(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = NewFolder(
            spark, f"{get_shared_folder(spark)}/curbline-{uuid.uuid4().hex}"
        )
        folder.remove_at_exit()
        _application_folders[app_id] = folder.path
    return _application_folders[app_id]
