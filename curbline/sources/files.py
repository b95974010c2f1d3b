"""Batch and streaming readers for landed Parquet files."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.sources.folders import Folder

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, or all files in a directory, merging their schemas.

    A column missing from a file is null in that file's rows. Nanosecond timestamps are read as
    epoch nanoseconds, matching the raw layer. ``build_session`` enables this up front; any other
    session has it enabled permanently the first time such a file is read.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise ValueError(
                f"the files in {path} give one column different types"
            ) from error
        if (
            "TIMESTAMP(NANOS" not in str(error)
            or spark.conf.get(_NANOS_AS_LONG) == "true"
        ):
            raise
    spark.conf.set(_NANOS_AS_LONG, "true")
    return read_file(spark, path)


def follow_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = 64 * 2**30,
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, which may also be a single file.

    Each micro-batch is limited to ``files_per_batch`` files if that is set, and otherwise to about
    ``bytes_per_batch`` bytes. If neither is set, a micro-batch processes all available files.
    """
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(
        _to_glob_pattern(path) if Folder(spark, path).is_file() else path
    )


def _to_glob_pattern(file_path: str) -> str:
    """Return a glob matching only this file, since file streams require a directory or a glob."""
    parent, slash, name = file_path.rpartition("/")
    return f"{parent}{slash}{{{name}}}"
