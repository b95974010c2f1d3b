"""Alerts for rejected trips that no valid delivery corrects in time, using a stream-stream join.

The feed is first aggregated to one row per trip and arrival hour. Hours whose last delivery is
rejected are then left outer joined to later hours that contain a valid delivery. Once the
watermark passes the last hour that could match, Spark emits the unmatched row and evicts it from
state.

The aggregation keeps the join state bounded. It combines rows before the shuffle, so no matter how
often a trip is delivered, each side of the join holds one row per trip and open hourly window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    struct,
    timestamp_micros,
    when,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery

from curbline.functions import times
from curbline.plans import trips
from curbline.plans.feed import DELIVERY_ORDER, FEED_SCHEMA
from curbline.sources.files import follow_files
from curbline.sources.warehouse import Warehouse
from curbline.streaming.running import Runner

GRACE_HOURS = 24
DELAY_HOURS = 72


class RejectWatch:
    """Streaming job that writes uncorrected rejected trips to the ``alerts`` table.

    A trip must be corrected within ``grace_hours`` of its rejected delivery. ``delay_hours`` is the
    watermark delay: deliveries may arrive that far behind the latest one, and every alert is
    delayed by the same amount. Anything later is dropped, so the monitor can miss such a reject or
    its correction; Spark counts the dropped rows in the query progress. Neither setting may change
    across restarts.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grace_hours: int = GRACE_HOURS,
        delay_hours: int = DELAY_HOURS,
    ):
        if grace_hours < 1 or delay_hours < 0:
            raise ValueError(
                "the grace is at least an hour, and the delay is not negative"
            )
        self.grace_hours = grace_hours
        self.delay_hours = delay_hours
        self.alerts = warehouse.table("monitoring.unmended_rejects")

    def start(self, runner: Runner, feed_path: str) -> StreamingQuery:
        """Start streaming from ``feed_path``.

        Each micro-batch reads all available files, so a backlog is not treated as late data.
        """
        feed = follow_files(
            runner.warehouse.spark, feed_path, FEED_SCHEMA, bytes_per_batch=None
        )
        return runner.start(
            self.alerts.name, self.alerts.stream_writer(self._unmended(feed))
        )

    def _unmended(self, feed: DataFrame) -> DataFrame:
        last_deliveries = self._trip_hours(feed).select("trip_id", "hour", "last.*")
        corrections = self._trip_hours(feed).filter("first_valid IS NOT NULL")
        corrections = corrections.select(
            col("trip_id").alias("mended_id"),
            col("hour").alias("mend_hour"),
            "first_valid",
        )
        # Use epoch seconds, since adding a day interval would depend on the session time zone.
        max_correction_hour = (
            col("hour").cast("long") + self.grace_hours * times.HOUR // times.SECOND
        )
        deadline = times.epoch_micros("received_at") + self.grace_hours * times.HOUR
        join_conditions = [
            col("trip_id") == col("mended_id"),
            col("mend_hour") > col("hour"),
            col("mend_hour").cast("long") <= max_correction_hour,
            col("first_valid") <= col("due"),
        ]
        rejected = last_deliveries.filter(~trips.is_valid()).withColumn("due", deadline)
        unmatched = rejected.join(corrections, join_conditions, "left").filter(
            "mended_id IS NULL"
        )
        due_at = times.from_micros("due").alias("due_at")
        return unmatched.select(
            "trip_id", "delivery_id", "received_at", "reason_flag", due_at
        )

    def _trip_hours(self, feed: DataFrame) -> DataFrame:
        """Return the ``last`` delivery and ``first_valid`` arrival time per trip and ``hour``."""
        received_micros = times.epoch_micros("received_at")
        deliveries = trips.labelled(feed, carry=DELIVERY_ORDER)
        # Watermarks require a time-zone-aware timestamp, so interpret the wall-clock time as UTC.
        return (
            deliveries.withColumn("instant", timestamp_micros(received_micros))
            .withWatermark("instant", f"{self.delay_hours} hours")
            .groupBy("trip_id", window("instant", "1 hour"))
            .agg(
                F.max(struct(*DELIVERY_ORDER, "reason_flag")).alias("last"),
                F.min(when(trips.is_valid(), received_micros)).alias("first_valid"),
            )
            .select(
                "trip_id", window_time("window").alias("hour"), "last", "first_valid"
            )
        )
