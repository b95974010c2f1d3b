"""SparkSession factory and the configuration that the jobs are tuned for."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark rejects nanosecond timestamps unless read as longs, which is also the raw layer's format.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Skip whole-stage codegen when a generated method is too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse generated code across jobs and micro-batches instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression triples the time to build it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("curbline").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count())
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
