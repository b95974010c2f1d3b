"""Queries that run each refresh step in isolation to show its effect on the data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from curbline.functions import casts, times
from curbline.functions.names import sql_string_literal
from curbline.functions.rules import first_failed_rule
from curbline.operators import columns
from curbline.plans import trips
from curbline.queries.inputs import EARLIER_LOAD, MONTH, NEXT_MONTH, Inputs
from curbline.sources.folders import Folder
from curbline.sources.scratch import new_scratch_path
from curbline.sources.warehouse import Warehouse


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read every row and column of the next month's file using the file's own schema."""
    return Inputs(spark, folder).read(NEXT_MONTH)


def encode_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the next month's file in the raw layer's format, including its extra column."""
    return columns.encode_raw(Inputs(spark, folder).read(NEXT_MONTH))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the earlier load as an external table in the catalog and read it by name."""
    schema_name = f"scan_{uuid.uuid4().hex}"
    path = Inputs(spark, folder).path(EARLIER_LOAD)
    table_name = f"{schema_name}.{trips.RAW_TABLE}"
    spark.sql(
        f"CREATE SCHEMA {schema_name} LOCATION {sql_string_literal(new_scratch_path(spark))}"
    )
    try:
        location = sql_string_literal(Folder(spark, path).path)
        spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} USING parquet LOCATION {location}"
        )
        return Warehouse.scratch(spark).read(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(f"DROP SCHEMA {schema_name}")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the month's trip counts per route to a table in the default layer and read it back."""
    table = Warehouse.scratch(spark).table("trips_per_route")
    trips_df = trips.standardize(Inputs(spark, folder).read(MONTH))
    table.replace(trips_df.groupBy(*trips.ROUTE_COLUMNS).agg(count("*").alias("trips")))
    return table.read()


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the next month's trip columns to their staged names and drop all other columns."""
    return trips.standardize(Inputs(spark, folder).read(NEXT_MONTH))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's trip ID with the key columns it is derived from."""
    trips_df = trips.standardize(Inputs(spark, folder).read(EARLIER_LOAD))
    return trips_df.select(trips.trip_id(trips_df), *trips.KEY_COLUMNS)


def flag_first_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's first failed validation rule with the columns the rules check."""
    trips_df = trips.standardize(Inputs(spark, folder).read(EARLIER_LOAD))
    reason_flag = first_failed_rule(trips.VALIDATION_RULES).alias("reason_flag")
    return trips_df.select(*trips.TIME_COLUMNS, "trip_distance", reason_flag)


def keep_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month's staged rows that pass validation, before casting."""
    return trips.keep_valid(Inputs(spark, folder).staged())


def keep_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month's staged rows that fail a validation rule."""
    return trips.rejected(Inputs(spark, folder).staged())


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the raw table's valid trips to the clean types without writing a table."""
    return Inputs(spark, folder).clean(EARLIER_LOAD)


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's passenger count and rate code before and after rounding to bigint."""
    trips_df = trips.standardize(Inputs(spark, folder).read(EARLIER_LOAD))
    column_names = ["passenger_count", "rate_code_id"]
    return trips_df.select(
        *column_names,
        *(casts.to_bigint(name).alias(f"whole_{name}") for name in column_names),
    )


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid raw trip's distance and amounts before and after rounding to decimal."""
    decimal_types = {
        "trip_distance": trips.MILES,
        "fare_amount": trips.MONEY,
        "tip_amount": trips.MONEY,
    }
    decimal_columns = [
        casts.to_decimal(name, dtype.precision, dtype.scale).alias(f"exact_{name}")
        for name, dtype in decimal_types.items()
    ]
    return (
        Inputs(spark, folder)
        .valid(EARLIER_LOAD)
        .select(*decimal_types, *decimal_columns)
    )


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's epoch nanoseconds with the corresponding timestamps."""
    trips_df = trips.standardize(Inputs(spark, folder).read(EARLIER_LOAD))
    return trips_df.select(
        trips_df.pickup_datetime.alias("pickup_nanos"),
        trips_df.dropoff_datetime.alias("dropoff_nanos"),
        *(times.from_epoch(name).alias(name) for name in trips.TIME_COLUMNS),
    )
