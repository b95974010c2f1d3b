"""Strict numeric casts.

Values are rounded half away from zero based on their decimal string representation, so 1.005
becomes 1.01. Nulls are preserved. Out-of-range values, including infinity and NaN, raise an error
that names the column, regardless of ANSI mode.

The expressions are deliberately short. Spark generates a single method for all casts in a row,
and the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbline.functions.names import quoted, sql_string_literal

_BIGINT_LIMIT = float(2**63)


def to_decimal(
    column: str, precision: int, scale: int, *, strict: bool = True
) -> Column:
    """Cast a column to ``decimal(precision, scale)``. Overflow returns null unless ``strict``."""
    target_type = f"decimal({precision},{scale})"
    overflows = _exceeds_limit_sql(column, _decimal_limit(precision, scale))
    on_overflow = _overflow_result_sql(column, target_type, strict)
    return expr(
        f"IF({overflows}, {on_overflow}, CAST({quoted(column)} AS {target_type}))"
    )


def to_bigint(column: str, *, strict: bool = True) -> Column:
    """Round a floating-point column to ``bigint``. A plain cast would truncate 1.7 to 1."""
    value = quoted(column)
    return expr(
        f"CASE WHEN abs({value}) < 1e15 AND rint({value}) = {value} THEN floor({value})"
        f" WHEN {_exceeds_limit_sql(column, _BIGINT_LIMIT)} THEN {_overflow_result_sql(column, 'bigint', strict)}"
        f" ELSE CAST(CAST({value} AS decimal(19,0)) AS bigint) END"
    ).cast("bigint")


def overflows_decimal(column: str, precision: int, scale: int) -> Column:
    """Return whether ``to_decimal`` would overflow on the column. Never null."""
    return expr(
        f"({_exceeds_limit_sql(column, _decimal_limit(precision, scale))}) IS TRUE"
    )


def overflows_bigint(column: str) -> Column:
    """Return whether ``to_bigint`` would overflow on the column. Never null."""
    return expr(f"({_exceeds_limit_sql(column, _BIGINT_LIMIT)}) IS TRUE")


def _decimal_limit(precision: int, scale: int) -> float:
    """Return the smallest double that overflows when rounded: 99999999.995 for decimal(10,2)."""
    midpoint = Fraction(2 * 10**precision - 1, 2 * 10**scale)
    limit = float(midpoint)
    return (
        limit if Decimal(repr(limit)) >= midpoint else math.nextafter(limit, math.inf)
    )


def _exceeds_limit_sql(column: str, limit: float) -> str:
    return f"abs(CAST({quoted(column)} AS double)) >= {limit!r}D"


def _overflow_result_sql(column: str, target_type: str, strict: bool) -> str:
    message = sql_string_literal(f"a value of {column} does not fit {target_type}")
    return f"raise_error({message})" if strict else "NULL"
