"""Alerts for batches whose manifest or declared deliveries are still missing after a grace period.

A batch is due ``grace`` after its first event, either a delivery or its manifest. It is evaluated
exactly once, when either stream has produced an arrival later than that deadline, using a full
outer join of the manifest and the deliveries that arrived by the deadline.

Spark's stream-stream join would keep all of a large batch's deliveries in one task's state, and
could not bound them by the batch's first event. The streaming state therefore tracks only the
batch IDs already seen. Arrivals are appended to a narrow ledger table partitioned by day, and an
evaluation reads only the days on which its batches were open. Open batches are carried between
micro-batches in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, sequence
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from curbline.functions import times
from curbline.operators.joins import look_up
from curbline.plans.feed import FEED_SCHEMA, MANIFEST_SCHEMA
from curbline.sources.files import follow_files
from curbline.sources.scratch import materialize
from curbline.sources.warehouse import Warehouse
from curbline.streaming.running import (
    MICRO_BATCH_COLUMN,
    Runner,
    deduplicate_stream,
    add_micro_batch_field,
)

_ALERT_COLUMNS = (
    "batch_id bigint, due_at timestamp_ntz, reason string, vendor_id bigint, declared_rows bigint,"
    " deliveries bigint"
)
_OPEN_BATCH_COLUMNS = "batch_id bigint, opened bigint, slot int"
_ARRIVAL_DAY_COLUMN = "arrival_day"


class OverdueBatchMonitor:
    """Streaming job that writes alerts for overdue batches.

    ``grace`` and ``skew`` are in microseconds and must not change across restarts. If one stream's
    files can lag behind the other's, set ``skew`` to delay evaluation by that amount.
    """

    def __init__(self, warehouse: Warehouse, grace: int = times.DAY, skew: int = 0):
        self.grace = grace
        self.skew = skew
        self.alerts = warehouse.table("monitoring.overdue_batches")
        self.open_batches = warehouse.table("monitoring.open_batches")
        self.ledger = warehouse.table("monitoring.batch_arrivals")

    def start(
        self, runner: Runner, feed_path: str, manifests_path: str
    ) -> StreamingQuery:
        """Start streaming from both directories.

        Each micro-batch reads all available files, so neither source gets ahead of the other.
        """
        spark = runner.warehouse.spark
        feed = follow_files(spark, feed_path, FEED_SCHEMA, bytes_per_batch=None)
        manifests = follow_files(
            spark, manifests_path, MANIFEST_SCHEMA, bytes_per_batch=None
        )
        arrivals = _union_arrivals(feed, manifests)
        new_batches = deduplicate_stream(arrivals.select("batch_id"))

        alert_schema = add_micro_batch_field(StructType.fromDDL(_ALERT_COLUMNS))
        self.alerts.create(alert_schema, partition_by=MICRO_BATCH_COLUMN)
        self.open_batches.create(
            StructType.fromDDL(_OPEN_BATCH_COLUMNS), partition_by="slot"
        )
        self.ledger.create(arrivals.schema, partition_by=_ARRIVAL_DAY_COLUMN)
        combined = arrivals.unionByName(new_batches, allowMissingColumns=True)
        return runner.for_each_batch(self.alerts.name, combined, self._store)

    def _store(self, df: DataFrame, micro_batch_id: int) -> None:
        """Append arrivals to the ledger, write alerts and update the open batches.

        Idempotent: duplicate ledger rows do not affect the result, and open batches are read from
        one slot and written to the other.
        """
        arrivals = df.filter("arrived IS NOT NULL")
        new_batches = df.filter("arrived IS NULL")
        self.ledger.append(arrivals, _ARRIVAL_DAY_COLUMN)
        previously_open = self.open_batches.read([(micro_batch_id + 1) % 2]).drop(
            "slot"
        )
        first_arrivals = arrivals.groupBy("batch_id").agg(
            F.min("arrived").alias("earliest")
        )
        batches = materialize(
            previously_open.unionByName(
                new_batches.select("batch_id"), allowMissingColumns=True
            )
            .join(first_arrivals, "batch_id", "left")
            .selectExpr("batch_id", "least(opened, earliest) AS opened")
        )
        is_due = col("opened") + (self.grace + self.skew) < lit(self._clock())
        self.alerts.replace_partition(
            self._judge(batches.filter(is_due)), MICRO_BATCH_COLUMN, micro_batch_id
        )
        self.open_batches.replace_partition(
            batches.filter(~is_due), "slot", micro_batch_id % 2
        )

    def _clock(self) -> int | None:
        """Return the latest arrival time in the ledger."""
        last_day = sorted(map(int, self.ledger.partitions()))[-1:]
        return self.ledger.read(last_day).agg(F.max("arrived")).first()[0]

    def _judge(self, due_batches: DataFrame) -> DataFrame:
        deadline = col("opened") + self.grace
        days = sequence(
            *(times.floor_div(bound, times.DAY) for bound in ("opened", deadline))
        )
        open_days = [
            day for (day,) in due_batches.select(explode(days)).distinct().collect()
        ]
        arrivals = look_up(
            self.ledger.read(open_days), due_batches, ["batch_id"], "inner"
        )
        on_time = arrivals.filter(col("arrived") <= deadline)

        batch_keys = ["batch_id", "opened"]
        manifest_groups = on_time.filter("delivery_id IS NULL").groupBy(batch_keys)
        first_manifests = manifest_groups.agg(
            expr("min(struct(arrived, vendor_id, declared_rows)) AS notice")
        )
        delivery_groups = on_time.filter("delivery_id IS NOT NULL").groupBy(batch_keys)
        delivery_counts = delivery_groups.agg(
            count_distinct("delivery_id").alias("deliveries")
        )
        joined = first_manifests.join(delivery_counts, batch_keys, "full").fillna(
            0, ["deliveries"]
        )
        return joined.filter(
            "notice IS NULL OR deliveries < notice.declared_rows"
        ).select(
            "batch_id",
            times.from_micros(deadline).alias("due_at"),
            expr("IF(notice IS NULL, 'no_notice', 'short') AS reason"),
            "notice.vendor_id",
            "notice.declared_rows",
            "deliveries",
        )


def _union_arrivals(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Union deliveries and manifests into one stream of arrivals.

    Manifest rows have a null ``delivery_id``. Manifests that were never closed are dropped.
    """
    received_at = times.epoch_micros("received_at").alias("arrived")
    closed_at = times.epoch_micros("closed_at").alias("arrived")
    combined = feed.select("batch_id", received_at, "delivery_id").unionByName(
        manifests.select("batch_id", closed_at, "vendor_id", "declared_rows"),
        allowMissingColumns=True,
    )
    return combined.filter("arrived IS NOT NULL").withColumn(
        _ARRIVAL_DAY_COLUMN, times.floor_div("arrived", times.DAY)
    )
