"""Overflow, rounding and epoch unit audits for the conversion to the clean schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct
from pyspark.sql.types import DecimalType

from curbline.functions import times
from curbline.operators import profiling
from curbline.operators.columns import build_overflow_conditions
from curbline.plans import trips


def find_overflow_values(valid_df: DataFrame) -> DataFrame:
    """Return each amount or distance that overflows its clean decimal type, with its trip ID."""
    decimal_types = {
        n: t for n, t in trips.CLEAN_TYPES.items() if isinstance(t, DecimalType)
    }
    conditions = build_overflow_conditions(valid_df, decimal_types)
    structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("double").alias("raw_value"),
            condition.alias("overflows"),
        )
        for name, condition in conditions.items()
    ]
    return (
        valid_df.filter(greatest(*conditions.values()))
        .select("trip_id", inline(array(*structs)))
        .filter("overflows")
        .drop("overflows")
    )


def audit_rounding(staged_df: DataFrame) -> DataFrame:
    """Count the valid values that the cast changes in each column whose clean type is less precise."""
    lossy_types = {
        field.name: field.clean_type
        for field in trips.FIELDS
        if field.source_type in (trips.REAL, trips.TIME)
    }
    return profiling.measure_rounding_effects(trips.keep_valid(staged_df), lossy_types)


def infer_epoch_units(raw_df: DataFrame) -> DataFrame:
    """Return the raw pickup and dropoff epochs, their inferred units and the parsed timestamps."""
    time_cols = {"pickup": "pickup_datetime", "dropoff": "dropoff_datetime"}
    return trips.standardize(raw_df).select(
        *(
            column
            for prefix, time_col in time_cols.items()
            for column in (
                col(time_col).alias(f"{prefix}_raw"),
                times.infer_epoch_scale(time_col).alias(f"{prefix}_scale"),
                times.from_mixed_epoch(time_col).alias(time_col),
            )
        )
    )


def clean_with_normalized_epochs(raw_df: DataFrame) -> DataFrame:
    """Build clean trips from a raw table, inferring each epoch value's unit from its magnitude."""
    normalized_cols = {
        field.source_name: times.from_mixed_epoch(field.source_name)
        for field in trips.FIELDS
        if field.name in trips.TIME_COLUMNS
    }
    return trips.clean_from_source(raw_df.withColumns(normalized_cols)).drop("trip_id")
