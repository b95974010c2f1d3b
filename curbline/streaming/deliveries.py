"""Streaming queries over the live feed. ``feed_df`` is a stream with ``plans.feed.FEED_SCHEMA``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, trunc
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from curbline.functions.times import floor_div
from curbline.jobs import incremental, merging
from curbline.jobs.bronze import BRONZE_LAYER
from curbline.operators.joins import null_safe_join, look_up
from curbline.plans import feed as feeds
from curbline.plans import trips
from curbline.sources.scratch import materialize
from curbline.sources.warehouse import Table, Warehouse
from curbline.streaming.running import (
    MICRO_BATCH_COLUMN,
    Runner,
    deduplicate_stream,
    add_micro_batch_field,
)

_HEALTH_COLUMNS = (
    "vendor_id bigint, hour_start timestamp_ntz, deliveries bigint, n_rejected bigint,"
    f" reject_rate double, n_late bigint, {MICRO_BATCH_COLUMN} bigint, arrival_month date"
)
_COMPLETION_COLUMNS = "batch_id bigint, vendor_id bigint, declared_rows bigint, completed_at timestamp_ntz, shelf int"

# Batches are bucketed by ID range (the "shelf" column), so a micro-batch usually touches only a
# few partitions.
_IDS_PER_BUCKET = 1000
_NUM_BUCKETS = 1024


def deliveries_table(warehouse: Warehouse) -> Table:
    return warehouse.table("feed_deliveries", BRONZE_LAYER)


def current_trips_table(warehouse: Warehouse) -> Table:
    return warehouse.table("current_trips", "silver")


def feed_health_table(warehouse: Warehouse) -> Table:
    return warehouse.table("feed_health", "monitoring")


def completed_batches_table(warehouse: Warehouse) -> Table:
    return warehouse.table("completed_batches", "monitoring")


def dedupe_deliveries(runner: Runner, feed_df: DataFrame) -> StreamingQuery:
    """Store each delivery once, with its trip ID and validation result.

    Duplicates are dropped no matter how far apart they arrive.
    """
    passthrough_cols = ["delivery_id", "batch_id", "received_at"]
    deduped_df = deduplicate_stream(
        trips.stage(feed_df, passthrough_cols).select(
            *passthrough_cols, "trip_id", "reason_flag"
        )
    )
    table = deliveries_table(runner.warehouse)
    table.create(
        add_micro_batch_field(deduped_df.schema), partition_by=MICRO_BATCH_COLUMN
    )

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        table.replace_partition(batch_df, MICRO_BATCH_COLUMN, micro_batch_id)

    return runner.for_each_batch(table.name, deduped_df, write_batch)


def upsert_trips(runner: Runner, feed_df: DataFrame) -> StreamingQuery:
    """Upsert the latest delivery of each trip. The target table is the only state required."""
    table = current_trips_table(runner.warehouse)
    schema = trips.with_pickup_date(feeds.staged_deliveries(feed_df)).schema
    table.create(schema, partition_by=incremental.DATE)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        incremental.merge_deliveries(table, batch_df)

    return runner.start(table.name, feed_df.writeStream.foreachBatch(upsert_batch))


def monitor_feed_health(runner: Runner, feed_df: DataFrame) -> StreamingQuery:
    """Maintain total, rejected and late delivery counts per vendor and arrival hour.

    New deliveries are added to the stored counts. Each row records the last micro-batch applied
    to it, which makes retries idempotent.
    """
    table = feed_health_table(runner.warehouse)
    table.create(StructType.fromDDL(_HEALTH_COLUMNS), partition_by="arrival_month")
    keys = ["vendor_id", "hour_start"]

    def merge_batch_counts(batch_df: DataFrame, micro_batch_id: int) -> None:
        batch_counts_df = batch_df.groupBy(*keys).agg(
            count("*").alias("deliveries"),
            count_if("rejected").alias("n_rejected"),
            count_if("late").alias("n_late"),
            lit(micro_batch_id).cast("bigint").alias(MICRO_BATCH_COLUMN),
            trunc(col("hour_start").cast("date"), "month").alias("arrival_month"),
        )
        existing_df = table.read(
            merging.partitions_of(batch_counts_df, "arrival_month")
        ).drop("reject_rate")
        applied_keys_df = existing_df.filter(
            col(MICRO_BATCH_COLUMN) >= micro_batch_id
        ).select(*keys)
        totals_df = (
            existing_df.unionByName(
                null_safe_join(batch_counts_df, applied_keys_df, keys, "anti")
            )
            .groupBy(*keys, "arrival_month")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("deliveries", "n_rejected", "n_late")
                ),
                F.max(MICRO_BATCH_COLUMN).alias(MICRO_BATCH_COLUMN),
            )
        )
        health_df = totals_df.withColumn("reject_rate", expr("n_rejected / deliveries"))
        table.replace_partitions(health_df, "arrival_month")

    return runner.for_each_batch(
        table.name,
        deduplicate_stream(feeds.compute_delivery_health(feed_df)),
        merge_batch_counts,
    )


def track_completed_batches(
    runner: Runner, feed_df: DataFrame, notices_df: DataFrame
) -> StreamingQuery:
    """Maintain one row per batch whose notice and declared deliveries have all arrived.

    A batch can be too large for the state store, and an out-of-order delivery can move its
    completion time earlier. Both streams are therefore appended to a narrow ledger table, from
    which the batches affected by each micro-batch are recomputed. Duplicate rows appended by a
    retry are ignored.
    """
    warehouse = runner.warehouse
    bucket = pmod(floor_div("batch_id", _IDS_PER_BUCKET), lit(_NUM_BUCKETS)).cast("int")
    entries_df = (
        feed_df.select("batch_id", *feeds.DELIVERY_ORDER)
        .unionByName(notices_df.select("batch_id", "vendor_id", "declared_rows"), True)
        .withColumn("shelf", bucket)
    )
    ledger = warehouse.table("monitoring.batch_ledger")
    table = completed_batches_table(warehouse)
    table.create(StructType.fromDDL(_COMPLETION_COLUMNS), partition_by="shelf")

    def upsert_completed_batches(micro_batch_df: DataFrame, _: int) -> None:
        ledger.append(micro_batch_df, partition_by="shelf")
        affected_df = materialize(micro_batch_df.select("batch_id", "shelf").distinct())
        # Filter on the ID range so min/max statistics can skip non-overlapping files from earlier
        # micro-batches.
        min_id, max_id = affected_df.agg(F.min("batch_id"), F.max("batch_id")).first()
        ledger_df = ledger.read(merging.partitions_of(affected_df, "shelf"))
        ledger_df = ledger_df.filter(col("batch_id").between(lit(min_id), lit(max_id)))
        ledger_df = look_up(
            ledger_df, affected_df.select("batch_id"), ["batch_id"], "semi"
        )
        completed_df = feeds.find_completed_batches(
            ledger_df.filter("delivery_id IS NOT NULL"), ledger_df
        )
        merging.upsert(
            table,
            materialize(completed_df.withColumn("shelf", bucket)),
            ["batch_id"],
            "shelf",
        )

    return runner.for_each_batch(table.name, entries_df, upsert_completed_batches)
