"""Queries that run a streaming job over all available files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.bronze import Bronze
from curbline.plans.feed import FEED_SCHEMA, MANIFEST_SCHEMA
from curbline.plans.trips import FILE_SCHEMA
from curbline.queries.inputs import FEED, MONTH, BATCH_MANIFESTS, ZONES, Inputs
from curbline.sources.warehouse import Warehouse
from curbline.streaming import deliveries, landing
from curbline.streaming.closing import HourlyWindowFinalizer
from curbline.streaming.running import MICRO_BATCH_COLUMN, Runner, wait_for
from curbline.streaming.unmended import RejectWatch


def stream_stage_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split incoming trip files into the clean and rejected tables and return the clean table."""
    runner = _runner(spark)
    trip_stream = Inputs(spark, folder).follow(MONTH, FILE_SCHEMA)
    bronze = Bronze(runner.warehouse)
    wait_for(*landing.stage_and_split_trips(runner, trip_stream, bronze))
    return bronze.clean.read()


def stream_check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the table of duplicate trip IDs as files arrive."""
    runner = _runner(spark)
    trip_stream = Inputs(spark, folder).follow(MONTH, FILE_SCHEMA)
    wait_for(landing.check_unique_keys(runner, trip_stream))
    return landing.repeated_keys_table(runner.warehouse).read().drop("pickup_month")


def stream_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and revenue per pickup zone over one-hour sliding windows as files arrive."""
    runner = _runner(spark)
    inputs = Inputs(spark, folder)
    wait_for(
        landing.aggregate_zone_demand(
            runner, inputs.follow(MONTH, FILE_SCHEMA), inputs.read(ZONES)
        )
    )
    return landing.zone_demand_table(runner.warehouse).read().drop("window_date")


def stream_dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed so that resent deliveries are written only once."""
    runner = _runner(spark)
    feed_stream = Inputs(spark, folder).follow(FEED, FEED_SCHEMA)
    wait_for(deliveries.dedupe_deliveries(runner, feed_stream))
    return deliveries.deliveries_table(runner.warehouse).read().drop(MICRO_BATCH_COLUMN)


def stream_upsert_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each trip in the feed into the current trips table."""
    runner = _runner(spark)
    feed_stream = Inputs(spark, folder).follow(FEED, FEED_SCHEMA)
    wait_for(deliveries.upsert_trips(runner, feed_stream))
    return deliveries.current_trips_table(runner.warehouse).read().drop("pickup_date")


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Track the feed's rejection rate and lateness per vendor and arrival hour."""
    runner = _runner(spark)
    feed_stream = Inputs(spark, folder).follow(FEED, FEED_SCHEMA)
    wait_for(deliveries.monitor_feed_health(runner, feed_stream))
    return (
        deliveries.feed_health_table(runner.warehouse)
        .read()
        .drop(MICRO_BATCH_COLUMN, "arrival_month")
    )


def stream_batch_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track the batches whose manifest and declared deliveries have all arrived."""
    runner = _runner(spark)
    inputs = Inputs(spark, folder)
    feed_stream = inputs.follow(FEED, FEED_SCHEMA)
    manifest_stream = inputs.follow(BATCH_MANIFESTS, MANIFEST_SCHEMA)
    wait_for(deliveries.track_completed_batches(runner, feed_stream, manifest_stream))
    return deliveries.completed_batches_table(runner.warehouse).read().drop("shelf")


def stream_unmended_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each rejected trip in the feed that is not corrected within a day."""
    runner = Runner(Warehouse.scratch(spark))
    monitor = RejectWatch(runner.warehouse)
    wait_for(monitor.start(runner, Inputs(spark, folder).path(FEED)))
    return monitor.alerts.read()


def stream_close_hours_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Finalize each pickup hour's totals a day after the hour ends and count late arrivals."""
    runner = _runner(spark)
    finalizer = HourlyWindowFinalizer(runner.warehouse)
    wait_for(finalizer.start(runner, Inputs(spark, folder).path(FEED)))
    return finalizer.summary()


def _runner(spark: SparkSession) -> Runner:
    return Runner(Warehouse.scratch(spark))
