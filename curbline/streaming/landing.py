"""Streaming queries over incoming trip files. ``raw_df`` is a stream with ``trips.FILE_SCHEMA``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc, window
from pyspark.sql.streaming import StreamingQuery

from curbline.jobs import merging
from curbline.jobs.bronze import Bronze
from curbline.plans import repeats, trips
from curbline.plans.silver import with_zone
from curbline.sources.warehouse import Table, Warehouse
from curbline.streaming.running import Runner


def repeated_keys_table(warehouse: Warehouse) -> Table:
    return warehouse.table("repeated_trip_keys", "monitoring")


def zone_demand_table(warehouse: Warehouse) -> Table:
    return warehouse.table("zone_demand", "gold")


def stage_and_split_trips(
    runner: Runner, raw_df: DataFrame, bronze: Bronze
) -> list[StreamingQuery]:
    """Append valid trips to the clean table and all other rows to the rejected table.

    Each table has its own query writing to Spark's file sink, which commits each micro-batch
    exactly once. Neither query shuffles, and each computes keys only for the rows it writes.
    """
    writers = {
        bronze.clean: bronze.clean.stream_writer(trips.clean_from_source(raw_df)),
        bronze.rejected: bronze.rejected.stream_writer(
            trips.rejected(trips.stage(raw_df))
        ),
    }
    return [
        runner.start(f"{bronze.layer}_{table.name}", writers[table])
        for table in writers
    ]


def check_unique_keys(runner: Runner, raw_df: DataFrame) -> StreamingQuery:
    """Track duplicate trip IDs and their row counts across all input files.

    The counts are held in the state store, so earlier files are never reread.
    """
    staged_df = trips.labelled(raw_df)
    pickup_month = trunc(trips.pickup_date(staged_df), "month")
    counts_df = repeats.count_duplicate_keys(
        staged_df.withColumn("pickup_month", pickup_month), also_by=["pickup_month"]
    )
    table = repeated_keys_table(runner.warehouse)
    return _upsert_aggregate(runner, table, counts_df, ["trip_id"], "pickup_month")


def aggregate_zone_demand(
    runner: Runner, raw_df: DataFrame, zones_df: DataFrame
) -> StreamingQuery:
    """Aggregate trips and revenue per pickup zone over 1-hour windows sliding every 15 minutes."""
    sliding_window = window("pickup_datetime", "60 minutes", "15 minutes")
    windowed_df = (
        trips.clean_from_source(raw_df)
        .groupBy("pu_location_id", sliding_window)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    demand_df = with_zone(
        windowed_df, zones_df, "pu_location_id", borough="borough"
    ).selectExpr(
        "pu_location_id",
        "window.start AS window_start",
        "borough",
        "trips",
        "revenue",
        "date(window.start) AS window_date",
    )
    table = zone_demand_table(runner.warehouse)
    return _upsert_aggregate(
        runner, table, demand_df, ["pu_location_id", "window_start"], "window_date"
    )


def _upsert_aggregate(
    runner: Runner,
    table: Table,
    aggregate_df: DataFrame,
    keys: list[str],
    partition_by: str,
) -> StreamingQuery:
    table.create(aggregate_df.schema, partition_by=partition_by)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merging.upsert(table, batch_df, keys, partition_by)

    return runner.for_each_batch(table.name, aggregate_df, upsert_batch)
