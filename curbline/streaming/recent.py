"""Streaming deduplication of deliveries with bounded state.

``deliveries.dedupe_deliveries`` keeps state for every delivery indefinitely. This job uses a
watermark to keep only those within ``horizon`` of the latest ``received_at``. Spark would silently
drop older rows, so the input is also unioned with the stateful operator's output, and rows for
which the operator emits nothing go to a late-data table. ``readmit`` later backfills the ones that
are not duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from curbline.functions.times import epoch_micros
from curbline.operators.joins import filter_new_keys
from curbline.plans import trips
from curbline.sources.scratch import materialize_with_count, scratch_scope
from curbline.sources.warehouse import Warehouse
from curbline.streaming.running import (
    MICRO_BATCH_COLUMN,
    Runner,
    add_micro_batch_field,
    flag_new_rows,
)

HORIZON = "3 days"

# Partition value for backfilled late deliveries; no real micro-batch has this ID.
_READMITTED_MICRO_BATCH_ID = -1


class RecentDeliveries:
    """Streaming job that deduplicates staged deliveries within a watermark.

    New deliveries are written to ``stored`` and late ones to ``set_aside``.
    """

    def __init__(self, warehouse: Warehouse, horizon: str = HORIZON):
        self.horizon = horizon
        self.stored = warehouse.table("bronze.staged_deliveries")
        self.set_aside = warehouse.table("monitoring.deliveries_beyond_horizon")

    def start(self, runner: Runner, feed: DataFrame) -> StreamingQuery:
        """Start the job on a stream with ``plans.feed.FEED_SCHEMA``.

        A retried micro-batch overwrites its own partitions.
        """
        staged = trips.stage(
            feed, ["delivery_id", "batch_id", "received_at"], widen=True
        )
        # Watermarks require a time-zone-aware timestamp, so interpret the wall-clock time as UTC.
        event_time = timestamp_micros(epoch_micros("received_at")).alias("instant")
        watermarked = feed.select("delivery_id", event_time).withWatermark(
            "instant", self.horizon
        )
        flags = flag_new_rows(watermarked).select("delivery_id", "is_new")
        payloads = staged.select(
            "delivery_id", struct(*staged.columns).alias("delivery")
        )
        for table in (self.stored, self.set_aside):
            table.create(
                add_micro_batch_field(staged.schema), partition_by=MICRO_BATCH_COLUMN
            )
        combined = payloads.unionByName(flags, allowMissingColumns=True)
        return runner.for_each_batch(self.stored.name, combined, self._store)

    def readmit(self) -> int:
        """Backfill the late deliveries that are not already stored, and return their count.

        Run this only while the stream is stopped. It is idempotent.
        """
        self.stored.recover()
        late = self.set_aside.read().drop(MICRO_BATCH_COLUMN).distinct()
        min_id, max_id = late.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        # IDs increase over time, so min/max statistics let this filter skip most stored files.
        existing = self.stored.read().filter(
            col("delivery_id").between(lit(min_id), lit(max_id))
        )
        with scratch_scope(self.stored.spark):
            new_rows, count = materialize_with_count(
                filter_new_keys(late, existing, "delivery_id")
            )
            self.stored.append(
                new_rows.withColumn(
                    MICRO_BATCH_COLUMN, lit(_READMITTED_MICRO_BATCH_ID)
                ),
                MICRO_BATCH_COLUMN,
            )
        return count

    def _store(self, df: DataFrame, micro_batch_id: int) -> None:
        flagged = df.groupBy("delivery_id").agg(
            first("delivery", ignorenulls=True).alias("delivery"),
            F.max("is_new").alias("is_new"),
        )
        for table, condition in (
            (self.stored, "is_new"),
            (self.set_aside, "is_new IS NULL"),
        ):
            table.replace_partition(
                flagged.filter(condition).select("delivery.*"),
                MICRO_BATCH_COLUMN,
                micro_batch_id,
            )
