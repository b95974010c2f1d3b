"""Store undeclared columns in one ``VARIANT`` column so schema drift leaves the schema intact."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    lit,
    map_entries,
    map_filter,
    struct,
    to_variant_object,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from curbline.functions.names import quoted
from curbline.operators.columns import nan_to_null

EXTRA_COLUMNS = "extra_columns"

_VARIANT_COMPATIBLE_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
    VariantType,
)


def pack_extra_columns(df: DataFrame, declared: Iterable[str]) -> DataFrame:
    """Keep the ``declared`` columns (case-insensitive) and pack the rest into ``extra_columns``.

    The packed column is a variant object of the original names and typed values, or null if a row
    has no extra values. NaN becomes null, maps with non-string keys become arrays of entries, and
    types that ``VARIANT`` does not support, such as intervals, are cast to string.
    """
    declared_names = {name.lower() for name in declared}
    extra_fields = [
        field for field in df.schema if field.name.lower() not in declared_names
    ]
    packed = lit(None).cast("variant")
    if extra_fields:
        values = [
            _to_variant_compatible(col(quoted(f.name)), f.dataType).alias(f.name)
            for f in extra_fields
        ]
        has_extras = expr(
            " OR ".join(f"{quoted(field.name)} IS NOT NULL" for field in extra_fields)
        )
        packed = when(has_extras, to_variant_object(struct(*values)))
    declared_cols = [
        quoted(name) for name in df.columns if name.lower() in declared_names
    ]
    return nan_to_null(df).select(*declared_cols, packed.alias(EXTRA_COLUMNS))


def explode_extra_columns(df: DataFrame) -> DataFrame:
    """Explode non-null extras into ``column_name`` and string ``value``; rows with none get nulls."""
    extras_map = col(EXTRA_COLUMNS).cast("map<string,string>")
    non_null_extras = map_filter(extras_map, lambda _, v: v.isNotNull())
    exploded_df = df.select(
        "*", explode_outer(non_null_extras).alias("column_name", "value")
    )
    return exploded_df.drop(EXTRA_COLUMNS)


def _to_variant_compatible(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda element: _to_variant_compatible(element, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        fields = [
            _to_variant_compatible(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(dtype, MapType) and isinstance(dtype.keyType, StringType):
        return transform_values(
            value, lambda _, v: _to_variant_compatible(v, dtype.valueType)
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _to_variant_compatible(map_entries(value), ArrayType(entry_type))
    return (
        value if isinstance(dtype, _VARIANT_COMPATIBLE_TYPES) else value.cast("string")
    )
