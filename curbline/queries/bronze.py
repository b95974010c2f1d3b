"""Queries that load source files and build the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from curbline.jobs.bronze import Bronze
from curbline.jobs.load import load_file, raw_table
from curbline.jobs.refresh import Refresh
from curbline.plans import balances, trips
from curbline.queries.inputs import EARLIER_LOAD, MONTH, NEXT_MONTH, Inputs
from curbline.sources.literals import create_small_dataframe
from curbline.sources.warehouse import Warehouse


def load_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load the month's file into the raw table and return that table."""
    warehouse = Warehouse.scratch(spark)
    load_file(warehouse, Inputs(spark, folder).path(MONTH))
    return raw_table(warehouse).read()


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load both months into separate raw tables and compare rows read with rows loaded."""
    warehouse = Warehouse.scratch(spark)
    inputs = Inputs(spark, folder)
    loads = {
        name: load_file(warehouse, inputs.path(name), name)
        for name in (MONTH, NEXT_MONTH)
    }
    return create_small_dataframe(
        spark,
        [
            (name, load.rows_read, load.rows_loaded, load.counts_match)
            for name, load in loads.items()
        ],
        "source_name string, rows_read bigint, rows_loaded bigint, counts_match boolean",
    )


def build_staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staged table from the raw table: rename columns, add trip IDs and validate."""
    return _stage_earlier_load(spark, folder).staged.read()


def build_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean table from the staged table: valid trips cast to exact types."""
    bronze = _stage_earlier_load(spark, folder)
    bronze.build_clean()
    return bronze.clean.read()


def build_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rejected table from the staged table: invalid rows with rejection reasons."""
    bronze = _stage_earlier_load(spark, folder)
    bronze.build_rejected()
    return bronze.rejected.read()


def build_bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three bronze tables from the raw table and report their stored sizes."""
    return _build_bronze_from_earlier_load(spark, folder).sizes()


def run_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bronze tables and return the result of each declared data quality check."""
    return _build_bronze_from_earlier_load(spark, folder).check().to_frame(spark)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh (load, build, check) of the month's file and return the clean table."""
    refresh = Refresh(Warehouse.scratch(spark), Inputs(spark, folder).path(MONTH))
    refresh.run()
    return refresh.bronze.clean.read()


def reload_replaces_month(spark: SparkSession, folder: str) -> DataFrame:
    """Load and stage two months with different schemas in turn and return the staged table."""
    warehouse = Warehouse.scratch(spark)
    inputs = Inputs(spark, folder)
    for name in (MONTH, NEXT_MONTH):
        Refresh(warehouse, inputs.path(name)).build(stop_after=trips.STAGED_TABLE)
    return Bronze(warehouse).staged.read()


def failed_rebuild_keeps_table(spark: SparkSession, folder: str) -> DataFrame:
    """Try to rebuild the clean table from the next month, then return the table's daily totals."""
    bronze = Bronze(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    bronze.clean.replace(inputs.clean(MONTH))
    error = bronze.try_build_clean(inputs.read(NEXT_MONTH))
    clean_df = bronze.clean.read()
    return clean_df.groupBy(trips.pickup_date(clean_df)).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        lit(error is not None).alias("rebuild_failed"),
    )


def resume_refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after staging, resume it, and count each table's rows per day."""
    warehouse = _build_bronze_from_earlier_load(spark, folder).warehouse
    stopped_run = Refresh(warehouse, Inputs(spark, folder).path(MONTH))
    stopped_run.build(stop_after=trips.STAGED_TABLE)
    resumed_run = Refresh(warehouse, stopped_run.path, run_id=stopped_run.run_id)
    resumed_run.build()
    tables = {table.name: table.read() for table in resumed_run.bronze.tables()}
    tables[resumed_run.raw.name] = trips.standardize(resumed_run.raw.read())
    return balances.count_rows_per_day(tables)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the tables and reconcile row counts and amounts across them, per pickup zone."""
    refresh = Refresh(Warehouse.scratch(spark), Inputs(spark, folder).path(MONTH))
    refresh.build()
    bronze = refresh.bronze
    return balances.reconcile_by_location(
        refresh.raw.read(), bronze.clean.read(), bronze.rejected.read()
    )


def quarantine_uncastable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next month's tables, quarantining rows that overflow; return the clean table."""
    bronze = Bronze(Warehouse.scratch(spark))
    bronze.build_staged(Inputs(spark, folder).read(NEXT_MONTH))
    bronze.build_clean_with_quarantine()
    bronze.build_rejected()
    return bronze.clean.read()


def dedupe_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the month's clean trips by trip ID, write them to a table and return it."""
    bronze = Bronze(Warehouse.scratch(spark))
    report = bronze.build_distinct(Inputs(spark, folder).clean())
    if not report.passed:
        raise RuntimeError(f"{bronze.distinct} still holds repeats: {report.failed}")
    return bronze.distinct.read()


def _stage_earlier_load(spark: SparkSession, folder: str) -> Bronze:
    warehouse = _create_warehouse_with_earlier_load(spark, folder)
    bronze = Bronze(warehouse)
    bronze.build_staged(raw_table(warehouse).read())
    return bronze


def _build_bronze_from_earlier_load(spark: SparkSession, folder: str) -> Bronze:
    warehouse = _create_warehouse_with_earlier_load(spark, folder)
    bronze = Bronze(warehouse)
    bronze.build(raw_table(warehouse).read())
    return bronze


def _create_warehouse_with_earlier_load(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    raw_table(warehouse).adopt(Inputs(spark, folder).path(EARLIER_LOAD))
    return warehouse
