"""Warehouse-wide queries: refreshing all layers, publishing loads and documenting tables."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs import dictionary, layers, publishing
from curbline.jobs.bronze import Bronze
from curbline.jobs.comparing import compare_tables
from curbline.plans import conversions, trips
from curbline.queries.inputs import CODES, EARLIER_LOAD, MONTH, ZONES, Inputs
from curbline.sources.descriptions import Descriptions
from curbline.sources.warehouse import Warehouse

# Team-specific column descriptions, added to the standard ones after the tables are created.
BILLING_DESCRIPTIONS = Descriptions(
    columns={
        "passenger_count": "Riders, as entered in the vehicle",
        "rate_code_id": "The tariff; the code table has its label",
        "store_and_fwd_flag": "Y if the vehicle held the record before sending it, else N",
        "payment_type": "How the trip was paid; the code table has its label",
        "fare_amount": "The metered fare, before all other charges",
        "stg_taxi_trips_clean.total_amount": "The amount billed, rounded to cents",
    }
)


def refresh_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the month's file and report row and trip counts per table."""
    warehouse = Warehouse.scratch(spark)
    inputs = Inputs(spark, folder)
    layers.refresh_all(
        warehouse, inputs.path(MONTH), inputs.read(ZONES), inputs.read(CODES)
    )
    table_name_expr = (
        "IF(layer IN ('silver', 'gold'), layer || '_', '') || table_name AS table_name"
    )
    return (
        layers.size_log_table(warehouse)
        .read()
        .selectExpr(table_name_expr, "n_rows", "n_trips")
    )


def publish_after_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Try to publish the month, then the earlier load, gated on checks; return the publish log."""
    bronze = Bronze(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    lookups = {publishing.ZONES_TABLE: inputs.read(ZONES)}
    for name in (MONTH, EARLIER_LOAD):
        with suppress(publishing.OfferBlocked):
            publishing.offer(bronze, name, inputs.read(name), lookups=lookups)
    log_columns = [
        "check_name",
        "rows_checked",
        "failures",
        "status",
        "published",
        "published_rows",
    ]
    return (
        publishing.publish_log_table(bronze.warehouse)
        .read()
        .select("source_name", *log_columns)
    )


def withdraw_published_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the month and the earlier load, roll back the latter and return the clean table."""
    bronze = Bronze(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    for name in (MONTH, EARLIER_LOAD):
        publishing.offer(bronze, name, inputs.read(name), checks=[])
    publishing.withdraw(bronze, EARLIER_LOAD)
    return bronze.clean.read()


def diff_table_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean rows added and removed by normalizing epoch units and deduplicating."""
    warehouse = Warehouse.scratch(spark)
    raw_df = Inputs(spark, folder).read(EARLIER_LOAD)
    warehouse.table("current").replace(trips.clean_from_source(raw_df).drop("trip_id"))
    warehouse.table("proposed").replace(
        conversions.clean_with_normalized_epochs(raw_df).distinct()
    )
    return compare_tables(warehouse, "current", "proposed").differences


def describe_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Document the layers and bronze tables, rebuild the tables and return the data dictionary."""
    raw_df = Inputs(spark, folder).read(EARLIER_LOAD)
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        bronze = Bronze(warehouse)
        bronze.build(raw_df)
        dictionary.describe(warehouse, BILLING_DESCRIPTIONS)
        bronze.build(raw_df)
        return dictionary.build_data_dictionary(warehouse)
