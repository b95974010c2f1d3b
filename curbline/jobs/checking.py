"""Run data quality checks on stored tables and log per-run quality metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import current_timestamp

from curbline.operators.checks import Check, verdicts
from curbline.plans import balances
from curbline.sources.literals import create_small_dataframe
from curbline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_CHECK_RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class CheckReport:
    """One result per check, in declaration order."""

    verdicts: Sequence[Row]

    @property
    def failed(self) -> list[Row]:
        return [result for result in self.verdicts if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.verdicts, _CHECK_RESULT_SCHEMA)


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check], layer: str | None
) -> CheckReport:
    """Run every check, even if some fail. Unqualified table names are resolved in ``layer``."""

    @cache
    def read_table(name: str) -> DataFrame:
        return warehouse.table(name, layer).read()

    report = CheckReport(verdicts(checks, read_table).collect())
    for result in report.failed:
        log.warning("%s.%s fails the %s check, with %s failures", *result[:4])
    log.info("%d of %d checks failed", len(report.failed), len(checks))
    return report


def quality_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality_runs", "monitoring")


def log_run(warehouse: Warehouse, run_name: str, staged_df: DataFrame) -> None:
    """Log a run's row counts and duplicate keys, pass or fail. A retry overwrites its own entry."""
    summary_df = balances.build_run_summary(staged_df).withColumn(
        "logged_at", current_timestamp()
    )
    quality_log_table(warehouse).replace_partition(summary_df, "run_name", run_name)
