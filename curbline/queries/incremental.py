"""Queries that incrementally update stored tables from new files and the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, next_day

from curbline.jobs import checking, incremental
from curbline.jobs.bronze import Bronze
from curbline.operators.extras import EXTRA_COLUMNS, explode_extra_columns
from curbline.operators.joins import union_all
from curbline.plans import balances, feed, restatements, successions, trips
from curbline.queries.inputs import (
    EARLIER_LOAD,
    FEED,
    MONTH,
    NEXT_MONTH,
    BATCH_MANIFESTS,
    Inputs,
)
from curbline.sources.scratch import materialize
from curbline.sources.warehouse import Table, Warehouse


def log_quality_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Log quality runs for the earlier load, the month and a retry of the month; return the log."""
    warehouse = Warehouse.scratch(spark)
    inputs = Inputs(spark, folder)
    for name in (EARLIER_LOAD, MONTH, MONTH):
        checking.log_run(warehouse, name, inputs.staged(name))
    return _first(checking.quality_log_table(warehouse).read(), "run_name")


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill three sources with different schemas into one history table and return it."""
    history = incremental.history_table(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    for name in (EARLIER_LOAD, MONTH, NEXT_MONTH):
        incremental.backfill(history, name, inputs.read(name))
    return _first(history.read(), "source_name")


def rescue_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill both months, rescuing undeclared columns, and explode each row's rescued values."""
    history = incremental.history_table(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    for name in (MONTH, NEXT_MONTH):
        incremental.backfill(history, name, inputs.read(name), rescue=True)
    return explode_extra_columns(
        history.read().select("source_name", "trip_id", EXTRA_COLUMNS)
    )


def append_new_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Append the next month's new trips to the staged table and return the inserted rows."""
    inputs = Inputs(spark, folder)
    return incremental.append_new_trips(_stage_month(inputs), inputs.read(NEXT_MONTH))


def merge_trip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the month's staged table and return that table."""
    inputs = Inputs(spark, folder)
    staged_table = _stage_month(inputs)
    incremental.merge_deliveries(staged_table, inputs.read(FEED))
    return staged_table.read().select(*trips.STAGED_COLUMNS, "delivery_id")


def rebuild_clean_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the staged table, rebuild affected dates and return the clean table."""
    inputs = Inputs(spark, folder)
    staged_table = _stage_month(inputs)
    bronze = Bronze(staged_table.warehouse)
    incremental.split_dates(bronze, [])
    incremental.split_dates(
        bronze, incremental.merge_deliveries(staged_table, inputs.read(FEED))
    )
    return bronze.clean.read().drop(incremental.DATE)


def keep_layers_in_step(spark: SparkSession, folder: str) -> DataFrame:
    """Load the month, append the next and merge the feed; reconcile the tables after each step."""
    bronze = Bronze(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    steps = {
        "load": (incremental.load_first_file, MONTH),
        "append": (incremental.append_file, NEXT_MONTH),
        "merge": (incremental.merge_feed, FEED),
    }
    reports = []
    for step, (job, name) in steps.items():
        job(bronze, inputs.read(name), quarantine=True)
        report_df = balances.reconcile_by_date(
            *(t.read() for t in [*bronze.tables(), bronze.quarantine])
        )
        reports.append(materialize(report_df.select(lit(step).alias("step"), "*")))
    return union_all(reports)


def preview_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the feed merge and return the change it would make to each delivered trip."""
    inputs = Inputs(spark, folder)
    return feed.preview_merge(inputs.staged(), inputs.read(FEED))


def replay_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Move rejected trips that the feed has corrected to the clean table and return them."""
    bronze = Bronze(Warehouse.scratch(spark))
    inputs = Inputs(spark, folder)
    incremental.store_split(bronze, inputs.read(MONTH))
    return incremental.replay_rejected(bronze, inputs.read(FEED)).select(
        "trip_id",
        "rejected_rows",
        "delivery_id",
        "received_at",
        "trip_distance",
        "already_clean",
    )


def time_to_mend_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Match each rejected delivery to its trip's next valid delivery, with the elapsed time."""
    return successions.compute_time_to_correction(Inputs(spark, folder).read(FEED))


def trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feed's trip version history and return the correctable columns of each version."""
    deliveries_df = Inputs(spark, folder).read(FEED)
    history_df = incremental.build_version_history(
        Warehouse.scratch(spark), deliveries_df
    ).read()
    correctable_columns = ["passenger_count", "trip_distance", "payment_type"]
    return history_df.select(
        "trip_id",
        "version_no",
        "delivery_id",
        *correctable_columns,
        "valid_from",
        "valid_to",
    )


def trips_at_week_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the delivered trips as of the start of each Monday after a week with deliveries."""
    deliveries_df = Inputs(spark, folder).read(FEED)
    next_monday = next_day(col("received_at").cast("date"), "Monday").cast(
        "timestamp_ntz"
    )
    return restatements.get_trips_as_of(
        deliveries_df, deliveries_df.select(next_monday.alias("as_of"))
    )


def report_totals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time daily totals of the delivered trips as of each reporting day."""
    return restatements.compute_daily_totals_as_of(Inputs(spark, folder).read(FEED))


def refresh_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the month's daily totals, update them incrementally from the feed and return them."""
    inputs = Inputs(spark, folder)
    staged_table = _stage_month(inputs)
    totals_table = incremental.daily_totals_table(staged_table.warehouse)
    incremental.update_daily_totals(staged_table, totals_table)
    affected_dates = incremental.merge_deliveries(staged_table, inputs.read(FEED))
    incremental.update_daily_totals(staged_table, totals_table, affected_dates)
    return _first(totals_table.read(), "pickup_date")


def reconcile_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the row count declared in each batch manifest with the rows received."""
    inputs = Inputs(spark, folder)
    return feed.reconcile_batches(inputs.read(FEED), inputs.read(BATCH_MANIFESTS))


def compare_lateness_allowances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's on-time delivery rate for several allowed-lateness thresholds."""
    return feed.compute_on_time_rates(Inputs(spark, folder).read(FEED))


def _stage_month(inputs: Inputs) -> Table:
    staged_table = Bronze(Warehouse.scratch(inputs.spark)).staged
    incremental.store_staged(staged_table, inputs.read(MONTH))
    return staged_table


def _first(df: DataFrame, column: str) -> DataFrame:
    return df.select(column, *(name for name in df.columns if name != column))
