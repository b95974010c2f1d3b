"""Load a landed file into the raw layer."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.operators.columns import encode_raw
from curbline.plans import trips
from curbline.sources.files import read_file
from curbline.sources.releases import Release
from curbline.sources.scratch import materialize_with_count, scratch_scope
from curbline.sources.text_files import read_records
from curbline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RAW_LAYER = "raw"


class LoadError(RuntimeError):
    """Raised when the number of rows written does not match the number read."""


@dataclass(frozen=True)
class LoadReport:
    rows_read: int
    rows_loaded: int
    rows_set_aside: int = 0

    @property
    def counts_match(self) -> bool:
        return self.rows_read == self.rows_loaded + self.rows_set_aside


def raw_table(warehouse: Warehouse, name: str = trips.RAW_TABLE) -> Table:
    return warehouse.table(name, RAW_LAYER)


def malformed_table(warehouse: Warehouse, name: str = trips.RAW_TABLE) -> Table:
    """Return the quarantine table for records that failed to load into the raw table ``name``."""
    return raw_table(warehouse, f"{name}_quarantine")


def load_file(
    warehouse: Warehouse,
    path: str,
    table: str = trips.RAW_TABLE,
    *,
    stamp: str | None = None,
) -> LoadReport:
    """Overwrite a raw table with the file at ``path``, keeping all rows, columns and column names.

    Timestamps are stored as epoch nanoseconds and NaN as null. Rows are counted during the write,
    and again in the written files before they are committed. A failed load raises and leaves the
    table unchanged.
    """
    target = raw_table(warehouse, table)
    observation = Observation()
    source_df = read_file(warehouse.spark, path).observe(
        observation, F.count("*").alias("rows")
    )

    def verify_row_count(written_df: DataFrame) -> None:
        report = LoadReport(
            rows_read=observation.get["rows"], rows_loaded=written_df.count()
        )
        if not report.counts_match:
            raise LoadError(f"{target} does not match {path}: {report}")

    target.replace(encode_raw(source_df), stamp=stamp, verify=verify_row_count)
    report = LoadReport(
        rows_read=observation.get["rows"], rows_loaded=observation.get["rows"]
    )
    log.info("loaded %s into %s: %s", path, target, report)
    return report


def load_text(
    warehouse: Warehouse,
    path: str,
    file_format: str,
    schema: StructType = trips.FILE_SCHEMA,
    table: str = trips.RAW_TABLE,
) -> LoadReport:
    """Like ``load_file``, but for "csv" or "json" files in the formats defined in ``text_files``.

    Valid records overwrite the raw table. Malformed records overwrite its ``malformed_table``, with
    their file, line, parse error and original text. Both tables are updated atomically.
    """
    spark = warehouse.spark
    with scratch_scope(spark), Release(warehouse) as release:
        records_df, count = materialize_with_count(
            read_records(spark, path, file_format, schema)
        )
        valid_df = encode_raw(records_df.filter("fault IS NULL").select("values.*"))
        malformed_df = records_df.filter("fault IS NOT NULL").drop("values")
        report = LoadReport(
            rows_read=count,
            rows_loaded=release.build(raw_table(warehouse, table), valid_df).count(),
            rows_set_aside=release.build(
                malformed_table(warehouse, table), malformed_df
            ).count(),
        )
        if not report.counts_match:
            raise LoadError(f"{table} does not match {path}: {report}")
        release.publish()
    log.info("loaded %s into %s: %s", path, table, report)
    return report
