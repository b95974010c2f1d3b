"""Declarative, read-only data quality checks. A check passes when it finds no violations."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbline.functions.names import quoted, sql_string_literal
from curbline.operators.joins import union_all

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` that occurs more than once, with its ``n_records``."""
    return _count_values(df, column).filter("n_records > 1")


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(f"{quoted(column)} IS NULL")


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted_values``, with its ``n_records``."""
    non_null_values = [value for value in accepted_values if value is not None]
    return _count_values(df.filter(~col(quoted(column)).isin(non_null_values)), column)


def find_orphan_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``value`` with no matching ``parent_key``, with its ``n_records``."""
    parent_keys_df = parent_df.selectExpr(f"{quoted(parent_key)} AS value").distinct()
    return _count_values(df, column).join(parent_keys_df, "value", "anti")


@dataclass(frozen=True)
class Check(ABC):
    """An assertion on one column of a named table."""

    table: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def violations(self, read_table: TableReader) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True)
class Unique(Check):
    name = "unique"

    def violations(self, read_table: TableReader) -> DataFrame:
        return find_duplicate_values(read_table(self.table), self.column)


@dataclass(frozen=True)
class NotNull(Check):
    name = "not_null"

    def violations(self, read_table: TableReader) -> DataFrame:
        return find_null_rows(read_table(self.table), self.column)


@dataclass(frozen=True)
class AcceptedValues(Check):
    values: Sequence
    name = "accepted_values"

    def violations(self, read_table: TableReader) -> DataFrame:
        return find_unexpected_values(read_table(self.table), self.column, self.values)


@dataclass(frozen=True)
class ReferentialIntegrity(Check):
    parent_table: str
    parent_column: str
    name = "known_values"

    def violations(self, read_table: TableReader) -> DataFrame:
        parent_df = read_table(self.parent_table)
        return find_orphan_values(
            read_table(self.table), self.column, parent_df, self.parent_column
        )


_CHECK_TYPES = {
    cls.name: cls for cls in (Unique, NotNull, AcceptedValues, ReferentialIntegrity)
}


def declare(config: Mapping[str, Any]) -> Check:
    """Build a check from a config such as ``{"check": "unique", "table": ..., "column": ...}``."""
    kwargs = dict(config)
    check_type = kwargs.pop("check", None)
    if check_type not in _CHECK_TYPES:
        raise ValueError(
            f"unknown check {check_type!r}; choose from {', '.join(_CHECK_TYPES)}"
        )
    try:
        return _CHECK_TYPES[check_type](**kwargs)
    except TypeError as error:
        raise ValueError(f"cannot declare {dict(config)}: {error}") from error


def verdicts(checks: Sequence[Check], read_table: TableReader) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and whether it ``passed``.

    The checks run in parallel as a single query. Each reads one column, and a not-null check on a
    column without nulls is answered from Parquet statistics. A check that fails analysis, e.g.
    because its column is missing, is reported as failed with null ``failures``; the rest still run.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    result_dfs = [
        _count_failures(check, read_table).selectExpr(
            f"{sql_string_literal(check.table)} AS table_name",
            f"{sql_string_literal(check.column)} AS column_name",
            f"{sql_string_literal(check.name)} AS check_name",
            "failures",
        )
        for check in checks
    ]
    return union_all(result_dfs).selectExpr("*", "failures <=> 0 AS passed")


def _count_failures(check: Check, read_table: TableReader) -> DataFrame:
    df = read_table(check.table)
    try:
        return check.violations(read_table).selectExpr("count(*) AS failures")
    except AnalysisException as error:
        log.error("cannot run %s: %s", check, error.getMessage().splitlines()[0])
        return df.sparkSession.sql("SELECT bigint(NULL) AS failures")


def _count_values(df: DataFrame, column: str) -> DataFrame:
    values_df = df.selectExpr(f"{quoted(column)} AS value").filter("value IS NOT NULL")
    return values_df.groupBy("value").agg(expr("count(*) AS n_records"))
