"""Session configuration for writing to multiple partitions without a shuffle or sort."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Each task keeps one file open per output partition. Beyond this limit it falls back to sorting.
MAX_OPEN_FILES = 100

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    Without them, each task sorts its rows by partition, and large tasks spill to disk. The setting
    is never reverted, because that would fail any write another thread has already planned with it.
    """
    if spark.conf.get(_MAX_WRITERS_CONFIG_KEY, None) is None:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, MAX_OPEN_FILES)
