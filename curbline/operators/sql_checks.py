"""User-defined SQL data quality checks with warning and error thresholds."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from curbline.functions.names import quoted

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"

_MAX_CONCURRENT_CHECKS = 8


@dataclass(frozen=True)
class SqlCheck:
    """A data quality check whose ``sql`` query returns one row per failure in ``table``.

    A threshold is a row count or a percentage of the table's rows, such as ``"0.1%"``. It triggers
    only when the failure count is strictly greater; None disables it. With ``store_failures``, a
    job saves the failing rows for inspection whenever a threshold is exceeded.
    """

    name: str
    table: str
    sql: str
    warn_above: int | str | None = 0
    error_above: int | str | None = 0
    store_failures: bool = False

    def __post_init__(self):
        for threshold in (self.warn_above, self.error_above):
            if threshold is not None and not re.fullmatch(
                r"\d+|\d+(\.\d+)?%", str(threshold)
            ):
                raise ValueError(
                    f"{self.name}: {threshold!r} is no number of rows and no percentage"
                )

    @classmethod
    def declare(cls, config: Mapping[str, Any]) -> SqlCheck:
        try:
            return cls(**config)
        except TypeError as error:
            raise ValueError(f"cannot declare {config}: {error}") from error

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the failing rows. The query can reference ``tables`` by name, and the catalog.

        The names are bound as CTEs, so they do not shadow tables for other queries in the session.
        """
        bindings = {f"table{i}": df for i, df in enumerate(tables.values())}
        ctes = (
            f"{quoted(name)} AS (TABLE {{{key}}})"
            for name, key in zip(tables, bindings)
        )
        query = self.sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        spark = tables[self.table].sparkSession
        return spark.sql(
            f"WITH {', '.join(ctes)} SELECT * FROM (\n{query}\n)", **bindings
        )

    def status(self, failures: int, rows_checked: int) -> str:
        def exceeds(threshold: int | str | None) -> bool:
            if threshold is None:
                return False
            number, percent, _ = str(threshold).partition("%")
            return failures > Fraction(number) * (
                Fraction(rows_checked, 100) if percent else 1
            )

        return (
            ERROR
            if exceeds(self.error_above)
            else WARN if exceeds(self.warn_above) else PASS
        )


class CheckResult(NamedTuple):
    check_name: str
    table_name: str
    rows_checked: int
    failures: int | None
    status: str


def evaluate(
    checks: Sequence[SqlCheck], tables: Mapping[str, DataFrame]
) -> list[CheckResult]:
    """Run the checks and return their results in order. Only counts are collected to the driver.

    Checks run concurrently as separate Spark jobs. A check that fails to parse or execute is
    reported as an error with null ``failures`` and does not stop the others.
    """
    if unknown := {check.table for check in checks} - set(tables):
        raise ValueError(
            f"checks are declared on unknown tables: {', '.join(sorted(unknown))}"
        )
    row_counts = {
        name: tables[name].count() for name in {check.table for check in checks}
    }

    def run_check(check: SqlCheck) -> CheckResult:
        n_rows = row_counts[check.table]
        try:
            failures = check.violations(tables).count()
        except (PySparkException, Py4JJavaError) as error:
            log.error(
                "cannot run the check %s: %s",
                check.name,
                str(error).strip().splitlines()[0],
            )
            return CheckResult(check.name, check.table, n_rows, None, ERROR)
        return CheckResult(
            check.name, check.table, n_rows, failures, check.status(failures, n_rows)
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS) as pool:
        return list(pool.map(run_check, checks))
