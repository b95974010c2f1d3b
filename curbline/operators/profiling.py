"""Column profiling, data drift and schema comparison.

Each profile unpivots its columns into (column, value) pairs and counts them. Map-side partial
aggregation means that a low-cardinality column adds almost nothing to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from curbline.functions.names import quoted, sql_string_literal
from curbline.operators.columns import (
    cast_columns,
    timestamps_to_epoch_nanos,
    replace_columns,
    strip_time_zones,
)
from curbline.sources.literals import create_small_dataframe

# Unpivoted values share one schema: each goes in the typed column (slot) that stores it losslessly.
_SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def profile(df: DataFrame) -> DataFrame:
    """Return row, null, NaN and exact distinct counts and the value range for each column.

    Distinct counts and ranges exclude nulls and NaNs.
    """
    unpivoted_df = _unpivot_columns(strip_time_zones(df), df.columns)
    counts_df = unpivoted_df.groupBy("position", *_SLOT_TYPES).agg(
        count("*").alias("n")
    )
    annotated_df = counts_df.selectExpr(
        "*",
        "coalesce(CAST(whole AS double), nanvl(real, NULL)) AS number",
        "whole IS NULL AND real IS NULL AND time IS NULL AND text IS NULL AS missing",
    )
    stats_df = annotated_df.groupBy("position").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(IF(missing, n, 0)) AS n_null"),
        expr("sum(IF(isnan(real), n, 0)) AS n_nan"),
        expr("count_if(NOT missing AND NOT isnan(real)) AS n_distinct"),
        expr("min(number) AS min_number"),
        expr("max(number) AS max_number"),
        expr("min(time) AS min_time"),
        expr("max(time) AS max_time"),
        expr("max(length(text)) AS max_length"),
    )
    return _with_column_names(stats_df, df.columns).fillna(
        0, ["n_rows", "n_null", "n_nan", "n_distinct"]
    )


def compute_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the total variation ``distance`` between two tables' distributions, per column.

    Each distinct value, including null, is a class. The distance ranges from 0 for identical
    distributions to 1 for disjoint ones, and is null if either table is empty. The columns must
    have the same types in both tables.
    """
    old_count = old_df.count()
    new_count = new_df.count()
    values_df = _unpivot_columns(old_df, columns).withColumn("is_new", lit(False))
    values_df = values_df.unionByName(
        _unpivot_columns(new_df, columns).withColumn("is_new", lit(True))
    )
    counts_df = values_df.groupBy("position", *_SLOT_TYPES).agg(
        expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new")
    )
    freq_diff = try_divide("n_old", lit(old_count)) - try_divide(
        "n_new", lit(new_count)
    )
    stats_df = counts_df.groupBy("position").agg(
        (F.sum(F.abs(freq_diff)) / 2).alias("distance"),
        expr("count_if(n_old = 0) AS n_new_classes"),
        expr("count_if(n_new = 0) AS n_lost_classes"),
    )
    return _with_column_names(stats_df, columns).fillna(
        0, ["n_new_classes", "n_lost_classes"]
    )


def diff_schemas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the name, type and non-null count of each column in either table.

    Columns are matched case-insensitively, and ``column_name`` is lowercase. ``change`` is the
    first of "added", "dropped", "retyped" and "respelled" that applies, otherwise "none".
    """

    def describe_columns(df: DataFrame, side: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({sql_string_literal(name.lower())} AS column_name,"
            f" {sql_string_literal(name)} AS {side}_name, {sql_string_literal(dtype)} AS {side}_type,"
            f" count({quoted(name)}) AS {side}_values)"
            for name, dtype in df.dtypes
        )
        return df.selectExpr(f"array({structs_sql}) AS columns").selectExpr(
            "inline(columns)"
        )

    change_type = (
        when(col("old_name").isNull(), "added")
        .when(col("new_name").isNull(), "dropped")
        .when(expr("old_type != new_type"), "retyped")
        .when(expr("old_name != new_name"), "respelled")
        .otherwise("none")
    )
    joined_df = describe_columns(old_df, "old").join(
        describe_columns(new_df, "new"), "column_name", "full"
    )
    return joined_df.withColumn("change", change_type)


def measure_rounding_effects(
    df: DataFrame, target_types: Mapping[str, DataType]
) -> DataFrame:
    """Count each target column's non-null values, and how many the cast changes or turns to zero.

    Numbers are cast once per distinct value. Columns cast to timestamps hold epoch nanoseconds,
    which are nearly all distinct, so each value is first mapped to a small integer that behaves
    the same way when floored to microseconds.
    """
    columns = list(target_types)
    time_cols = [
        name for name in columns if isinstance(target_types[name], TimestampNTZType)
    ]
    reduce_nanos = "IF({0} BETWEEN 0 AND 999, {0}, 1000 + pmod({0}, 1000))".format
    reduced_df = replace_columns(
        df, {name: expr(reduce_nanos(quoted(name))) for name in time_cols}
    )
    counts_df = (
        _unpivot_columns(reduced_df, columns)
        .groupBy("position", "whole", "real")
        .agg(count("*").alias("n"))
    )
    wide_df = counts_df.selectExpr(
        "position",
        "n",
        "coalesce(real, CAST(whole AS double)) AS before",
        *(
            f"IF(position = {position}, {_get_slot_for_type(df.schema[name].dataType)}, NULL)"
            f" AS {quoted(name)}"
            for position, name in enumerate(columns)
        ),
    )
    cast_df = timestamps_to_epoch_nanos(cast_columns(wide_df, target_types), time_cols)
    cast_value = coalesce(
        *(expr(f"CAST({quoted(name)} AS double)") for name in columns)
    )
    stats_df = (
        cast_df.withColumn("after", cast_value)
        .groupBy("position")
        .agg(
            expr("sum(IF(before IS NOT NULL, n, 0)) AS n_values"),
            expr("sum(IF(after != before, n, 0)) AS n_changed"),
            expr("sum(IF(after = 0 AND before != 0, n, 0)) AS n_zeroed"),
        )
    )
    return _with_column_names(stats_df, columns).fillna(0)


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per value, with its column ``position`` and the value in its type's slot."""
    structs = []
    for position, name in enumerate(columns):
        target_slot = _get_slot_for_type(df.schema[name].dataType)
        slot_exprs = (
            f"CAST({quoted(name) if slot == target_slot else 'NULL'} AS {dtype}) AS {slot}"
            for slot, dtype in _SLOT_TYPES.items()
        )
        structs.append(f"struct({position} AS position, {', '.join(slot_exprs)})")
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def _get_slot_for_type(dtype: DataType) -> str:
    if isinstance(dtype, IntegralType):
        return "whole"
    if isinstance(dtype, NumericType):
        return "real"
    return "time" if isinstance(dtype, (TimestampNTZType, DateType)) else "text"


def _with_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``column_name``. Columns without statistics get a row of nulls."""
    spark = stats_df.sparkSession
    names_df = create_small_dataframe(
        spark, enumerate(columns), "position int, column_name string"
    )
    return names_df.join(stats_df, "position", "left").drop("position")
