"""Final totals per pickup hour, published once after the hour's allowed lateness has elapsed.

A watermark on pickup time is not suitable: a single trip dated years ahead would close every
window, and Spark drops late rows that need to be retained. Progress is instead tracked by the feed
clock, the maximum ``received_at`` seen so far. An hourly window closes when that clock passes its
deadline (window end plus allowed lateness). Each delivery is either accepted into its window or
routed to the late deliveries table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from curbline.functions import times
from curbline.operators.versions import get_latest_per_key
from curbline.plans import trips
from curbline.plans.feed import DELIVERY_ORDER, FEED_SCHEMA, LATENESS_THRESHOLD
from curbline.sources.files import follow_files
from curbline.sources.literals import create_small_dataframe
from curbline.sources.warehouse import Warehouse
from curbline.streaming.running import (
    MICRO_BATCH_COLUMN,
    Runner,
    deduplicate_stream,
    add_micro_batch_field,
)

_MIN_CLOCK_MICROS = -(2**62)
_CLOCK_COLUMNS = "clock bigint"
_TOTALS_COLUMNS = "hour_start timestamp_ntz, trips bigint, revenue decimal(20,2)"
_DUE_DAY_COLUMN = "due_day"


class HourlyWindowFinalizer:
    """Streaming job that finalizes hourly windows.

    ``allowance`` is the allowed lateness in microseconds and must not change across restarts.

    Each micro-batch overwrites its own partition of the totals, late deliveries and clock tables,
    so retries are idempotent. Accepted deliveries are appended and partitioned by deadline day, so
    closing a window reads only that day; duplicates appended by a retry are ignored on read.
    """

    def __init__(self, warehouse: Warehouse, allowance: int = LATENESS_THRESHOLD):
        self.allowance = allowance
        self.published = warehouse.table("gold.closed_hours")
        self.set_aside = warehouse.table("monitoring.late_deliveries")
        self.accepted = warehouse.table("monitoring.accepted_deliveries")
        self.clock = warehouse.table("monitoring.feed_clock")

    def start(self, runner: Runner, path: str) -> StreamingQuery:
        """Start streaming the feed files at ``path``. Each micro-batch reads all available files.

        Splitting a backlog could close windows whose deliveries are still in the unread files.
        """
        feed_df = follow_files(
            runner.warehouse.spark, path, FEED_SCHEMA, bytes_per_batch=None
        )
        deliveries_df = trips.labelled(feed_df, carry=DELIVERY_ORDER).select(
            *DELIVERY_ORDER,
            "trip_id",
            times.floor_time("pickup_datetime", times.HOUR).alias("hour_start"),
            "reason_flag",
            "total_amount",
        )
        self.accepted.create(
            self._with_due_day(deliveries_df).schema, partition_by=_DUE_DAY_COLUMN
        )
        for table, schema in (
            (self.set_aside, deliveries_df.schema),
            (self.published, StructType.fromDDL(_TOTALS_COLUMNS)),
            (self.clock, StructType.fromDDL(_CLOCK_COLUMNS)),
        ):
            table.create(add_micro_batch_field(schema), partition_by=MICRO_BATCH_COLUMN)
        return runner.for_each_batch(
            self.published.name, deduplicate_stream(deliveries_df), self._store
        )

    def summary(self) -> DataFrame:
        """Return the published totals and the pending and late delivery counts per pickup hour."""
        is_closed = self._deadline() < _get_latest_clock(self.clock.read())
        pending_df = (
            self.accepted.read()
            .filter(~is_closed)
            .select("hour_start", "delivery_id")
            .distinct()
        )
        combined_df = (
            self.published.read()
            .unionByName(pending_df.selectExpr("hour_start", "1 AS waiting"), True)
            .unionByName(
                self.set_aside.read().selectExpr("hour_start", "1 AS set_aside"), True
            )
        )
        return combined_df.groupBy("hour_start").agg(
            coalesce(is_closed, lit(False)).alias("closed"),
            F.max("trips").alias("trips"),
            F.max("revenue").alias("revenue"),
            count("waiting").alias("n_waiting"),
            count("set_aside").alias("n_set_aside"),
        )

    def _store(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        arrival_time = times.epoch_micros("received_at")
        deadline = self._deadline()
        prev_clock = _get_latest_clock(self.clock.read([micro_batch_id - 1]))
        (new_clock,) = batch_df.agg(
            greatest(F.max(arrival_time), lit(prev_clock))
        ).first()
        is_on_time = coalesce(
            (arrival_time <= deadline) & (deadline >= prev_clock), lit(False)
        )
        self.accepted.append(
            self._with_due_day(batch_df.filter(is_on_time)),
            partition_by=_DUE_DAY_COLUMN,
        )
        self.set_aside.replace_partition(
            batch_df.filter(~is_on_time), MICRO_BATCH_COLUMN, micro_batch_id
        )

        due_days = [int(day) for day in self.accepted.partitions()]
        due_days = [
            day
            for day in due_days
            if prev_clock // times.DAY <= day <= new_clock // times.DAY
        ]
        due_df = self.accepted.read(due_days).filter(
            (deadline >= prev_clock) & (deadline < new_clock)
        )
        self.published.replace_partition(
            _aggregate_hourly_totals(due_df), MICRO_BATCH_COLUMN, micro_batch_id
        )
        clock_df = create_small_dataframe(
            self.clock.spark, [(new_clock,)], _CLOCK_COLUMNS
        )
        self.clock.replace_partition(clock_df, MICRO_BATCH_COLUMN, micro_batch_id)

    def _deadline(self) -> Column:
        return times.epoch_micros("hour_start") + (times.HOUR + self.allowance)

    def _with_due_day(self, deliveries_df: DataFrame) -> DataFrame:
        return deliveries_df.withColumn(
            _DUE_DAY_COLUMN, times.floor_div(self._deadline(), times.DAY)
        )


def _get_latest_clock(clock_df: DataFrame) -> int:
    return clock_df.agg(coalesce(F.max("clock"), lit(_MIN_CLOCK_MICROS))).first()[0]


def _aggregate_hourly_totals(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate valid trips and revenue per hour, using the latest delivery of each trip."""
    latest_df = get_latest_per_key(deliveries_df, "trip_id", DELIVERY_ORDER)
    return latest_df.groupBy("hour_start").agg(
        count_if(trips.is_valid()).alias("trips"),
        F.sum(trips.valid_total()).alias("revenue"),
    )
