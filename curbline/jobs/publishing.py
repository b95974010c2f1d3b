"""Write-audit-publish: validate a load before it becomes visible to readers.

A refresh overwrites the bronze tables and checks them afterwards, when a bad load is already live.
``offer`` writes candidate tables, runs user-defined checks on their files, and only then publishes.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from curbline.jobs.bronze import Bronze
from curbline.operators.extras import pack_extra_columns
from curbline.operators.joins import union_all
from curbline.operators.sql_checks import (
    ERROR,
    PASS,
    WARN,
    CheckResult,
    SqlCheck,
    evaluate,
)
from curbline.plans import trips
from curbline.sources.literals import create_small_dataframe
from curbline.sources.releases import Release, roll_back_release
from curbline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

ZONES_TABLE = "taxi_zones"

_CHECK_RESULT_SCHEMA = "check_name string, table_name string, rows_checked bigint, failures bigint, status string"

STANDARD_CHECKS = (
    SqlCheck(
        "invalid_trip",
        trips.STAGED_TABLE,
        "SELECT * FROM stg_taxi_trips WHERE reason_flag != 'Valid'",
        warn_above="1%",
        error_above="10%",
    ),
    SqlCheck(
        "unknown_zone",
        trips.CLEAN_TABLE,
        """
        SELECT * FROM stg_taxi_trips_clean
        WHERE pu_location_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM taxi_zones WHERE location_id = pu_location_id)
            OR do_location_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM taxi_zones WHERE location_id = do_location_id)
        """,
        warn_above="1%",
        error_above="10%",
    ),
    SqlCheck(
        "ancient_pickup",
        trips.CLEAN_TABLE,
        "SELECT * FROM stg_taxi_trips_clean WHERE pickup_datetime < TIMESTAMP_NTZ '2000-01-01'",
        warn_above="0%",
        error_above="0.1%",
    ),
)


@dataclass(frozen=True)
class OfferReport:
    source_name: str
    verdicts: Sequence[CheckResult]

    def checks_with(self, status: str) -> list[str]:
        return [
            result.check_name for result in self.verdicts if result.status == status
        ]

    @property
    def passed(self) -> bool:
        return not self.checks_with(ERROR)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.verdicts, _CHECK_RESULT_SCHEMA)


class OfferBlocked(RuntimeError):
    """Raised when a check has error status. The published tables are left unchanged."""

    def __init__(self, report: OfferReport):
        failed_checks = ", ".join(report.checks_with(ERROR))
        super().__init__(
            f"{report.source_name} is not published; checks in error: {failed_checks}"
        )
        self.report = report


def publish_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table("offers", "monitoring")


def failure_log_table(warehouse: Warehouse) -> Table:
    """Return the table of rows that failed ``store_failures`` checks, as variant ``failure``."""
    return warehouse.table("offer_failures", "monitoring")


def offer(
    bronze: Bronze,
    source_name: str,
    source: DataFrame,
    checks: Sequence[SqlCheck] = STANDARD_CHECKS,
    lookups: Mapping[str, DataFrame] | None = None,
) -> OfferReport:
    """Replace all bronze tables from ``source``, or raise ``OfferBlocked`` and replace none.

    Checks refer to the candidate tables and ``lookups`` by unqualified name. A layer-qualified name
    still resolves to the published table, so a check can compare the two. Warnings do not block.
    Either way, results are logged under ``source_name``, overwriting those of any earlier attempt.
    """
    with Release(bronze.warehouse, source_name) as release:
        tables = {**(lookups or {}), **_build_candidate_tables(release, bronze, source)}
        report = OfferReport(source_name, evaluate(checks, tables))
        _log_failures(bronze.warehouse, report, checks, tables)
        if report.passed:
            release.publish()
    _log_publish_attempt(bronze, report)
    if warnings := report.checks_with(WARN):
        log.warning("checks that warn about %s: %s", source_name, ", ".join(warnings))
    if not report.passed:
        raise OfferBlocked(report)
    return report


def audit(
    bronze: Bronze,
    checks: Sequence[SqlCheck] = STANDARD_CHECKS,
    lookups: Mapping[str, DataFrame] | None = None,
) -> OfferReport:
    """Run the checks on the published tables, e.g. after a merge, without modifying anything."""
    published = {table.name: table.read() for table in bronze.tables()}
    return OfferReport(bronze.layer, evaluate(checks, {**(lookups or {}), **published}))


def withdraw(bronze: Bronze, source_name: str) -> None:
    """Roll back the published release of ``source_name``, e.g. after a failed audit.

    All bronze tables are atomically restored to their previous versions. The rollback is rejected
    if the release is not the current one, or if a table has since been rebuilt, appended to or
    merged into. Its check results stay in the log, and marts built from it remain until rebuilt.
    """
    restored = roll_back_release(bronze.staged, source_name)
    log.info("withdrew %s from %s", source_name, ", ".join(map(str, restored)))


def _build_candidate_tables(
    release: Release, bronze: Bronze, source: DataFrame
) -> dict[str, DataFrame]:
    staged_df = release.build(bronze.staged, trips.stage(source))
    if bronze.quarantine.exists():
        release.build(bronze.quarantine, bronze.quarantine.read().limit(0))
    return {
        bronze.staged.name: staged_df,
        bronze.clean.name: release.build(bronze.clean, trips.clean(staged_df)),
        bronze.rejected.name: release.build(bronze.rejected, trips.rejected(staged_df)),
    }


def _log_failures(
    warehouse: Warehouse,
    report: OfferReport,
    checks: Sequence[SqlCheck],
    tables: Mapping[str, DataFrame],
) -> None:
    if not any(check.store_failures for check in checks):
        return
    dfs = [
        warehouse.spark.sql(
            "SELECT '' AS check_name, parse_json('0') AS failure LIMIT 0"
        )
    ]
    for check, result in zip(checks, report.verdicts):
        if check.store_failures and result.failures and result.status != PASS:
            failures_df = pack_extra_columns(
                check.violations(tables), declared=[]
            ).toDF("failure")
            dfs.append(failures_df.withColumn("check_name", lit(check.name)))
    failure_log_table(warehouse).replace_partition(
        union_all(dfs), "source_name", report.source_name
    )


def _log_publish_attempt(bronze: Bronze, report: OfferReport) -> None:
    published_rows = bronze.clean.read().count() if bronze.clean.exists() else 0
    log_df = report.to_frame(bronze.warehouse.spark).withColumns(
        {
            "published": lit(report.passed),
            "published_rows": lit(published_rows).cast("bigint"),
            "logged_at": current_timestamp(),
        }
    )
    table = publish_log_table(bronze.warehouse)
    table.replace_partition(log_df.coalesce(1), "source_name", report.source_name)
