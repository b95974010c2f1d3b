"""Projections that rename, encode and cast columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from curbline.functions import casts, times
from curbline.functions.names import quoted


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping`` (case-insensitive); drop the rest."""
    actual_names = {name.lower(): name for name in df.columns}
    missing = [old for old in column_mapping if old.lower() not in actual_names]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"{quoted(actual_names[old.lower()])} AS {quoted(new)}"
            for old, new in column_mapping.items()
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Otherwise, NaN would pass a rule such as ``distance > 0``."""
    return replace_columns(
        df,
        {
            field.name: expr(f"nanvl({quoted(field.name)}, NULL)").cast(
                field.dataType.typeName()
            )
            for field in df.schema
            if isinstance(field.dataType, (DoubleType, FloatType))
        },
    )


def strip_time_zones(df: DataFrame) -> DataFrame:
    """Convert ``TIMESTAMP`` columns to ``TIMESTAMP_NTZ`` in UTC, ignoring the session time zone."""
    tz_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return replace_columns(
        df, {name: times.to_utc_ntz(quoted(name)) for name in tz_cols}
    )


def timestamps_to_epoch_nanos(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the ``TIMESTAMP_NTZ`` columns among ``columns`` to epoch nanoseconds."""
    ntz_cols = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, TimestampNTZType)
    ]
    return replace_columns(
        df, {name: times.epoch_nanos(quoted(name)) for name in ntz_cols}
    )


def encode_raw(df: DataFrame) -> DataFrame:
    """Encode ``df`` for the raw layer: timestamps become epoch nanoseconds and NaN becomes null."""
    return timestamps_to_epoch_nanos(strip_time_zones(nan_to_null(df)), df.columns)


def cast_columns(
    df: DataFrame, target_types: Mapping[str, DataType], *, strict: bool = True
) -> DataFrame:
    """Cast columns to ``target_types``. Integers cast to timestamps are read as epoch nanoseconds.

    Numeric overflow raises an error if ``strict`` and yields null otherwise.
    """
    schema = df.schema
    return replace_columns(
        df,
        {
            name: _cast_column(name, schema[name].dataType, target_type, strict)
            for name, target_type in target_types.items()
            if schema[name].dataType != target_type
        },
    )


def cast_where(
    df: DataFrame, condition: Column, target_types: Mapping[str, DataType]
) -> DataFrame:
    """Filter on ``condition`` and apply ``cast_columns``; excluded rows cannot cause cast errors.

    Filtering first is not enough. Spark may merge a downstream filter on a cast column into this
    one and evaluate it first, so the casts themselves must be guarded by the condition.
    """
    unsafe_cols = [
        name
        for name in target_types
        if _can_overflow(df.schema[name].dataType, target_types[name])
    ]
    filtered_df = df.filter(condition).withColumn("_kept", condition)
    guarded_df = replace_columns(
        filtered_df, {c: expr(f"IF(_kept, {quoted(c)}, NULL)") for c in unsafe_cols}
    )
    return cast_columns(guarded_df.drop("_kept"), target_types)


def build_overflow_conditions(
    df: DataFrame, target_types: Mapping[str, DataType]
) -> dict[str, Column]:
    """Return a row-level overflow predicate for each column on which ``cast_columns`` can fail."""
    conditions = {}
    for name, target_type in target_types.items():
        if isinstance(target_type, DecimalType):
            conditions[name] = casts.overflows_decimal(
                name, target_type.precision, target_type.scale
            )
        elif _is_fractional_to_long(df.schema[name].dataType, target_type):
            conditions[name] = casts.overflows_bigint(name)
    return conditions


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns``, or return ``df`` unchanged if ``replacements`` is empty."""
    return df.withColumns(dict(replacements)) if replacements else df


def _can_overflow(source_type: DataType, target_type: DataType) -> bool:
    return isinstance(target_type, DecimalType) or _is_fractional_to_long(
        source_type, target_type
    )


def _is_fractional_to_long(source_type: DataType, target_type: DataType) -> bool:
    return isinstance(target_type, LongType) and isinstance(source_type, FractionalType)


def _cast_column(
    name: str, source_type: DataType, target_type: DataType, strict: bool
) -> Column:
    if isinstance(target_type, DecimalType):
        return casts.to_decimal(
            name, target_type.precision, target_type.scale, strict=strict
        )
    if _is_fractional_to_long(source_type, target_type):
        return casts.to_bigint(name, strict=strict)
    if isinstance(target_type, TimestampNTZType) and isinstance(
        source_type, IntegralType
    ):
        return times.from_epoch(quoted(name))
    return expr(f"CAST({quoted(name)} AS {target_type.simpleString()})")
