"""Streaming metrics, stored in the monitoring layer.

``MeteredLoad`` writes its audit log within each micro-batch, so the log can be reconciled with the
tables. ``ProgressLogger`` asynchronously records Spark's progress metrics for any streaming query.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, to_timestamp
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from curbline.jobs import merging
from curbline.jobs.bronze import Bronze
from curbline.operators.joins import union_all
from curbline.plans import trips
from curbline.sources.literals import create_small_dataframe
from curbline.sources.warehouse import Table, Warehouse
from curbline.streaming.running import MICRO_BATCH_COLUMN, Runner, add_micro_batch_field

log = logging.getLogger(__name__)

_LOAD_LOG_COLUMNS = (
    "table_name string, started_at timestamp, duration_ms bigint, rows_read bigint,"
    " rows_written bigint"
)
_PROGRESS_COLUMNS = (
    f"stream string, {MICRO_BATCH_COLUMN} bigint, started_at string, duration_ms bigint,"
    " rows_read bigint, state_bytes bigint, state_rows_updated bigint, state_rows_evicted bigint"
)
# Progress rows are bucketed per stream (the "shelf" column), so an upsert reads only one bucket.
_ROWS_PER_BUCKET = 256
_DRAIN_TIMEOUT_SECONDS = 60


class MeteredLoad:
    """Splits incoming trips into the clean and rejected tables, logging metrics per micro-batch.

    Each micro-batch overwrites its own partition of both tables and of the audit log, and Spark
    commits it only after all three are written. A retry therefore replaces any partial output, so
    no rows or log entries are lost or duplicated.
    """

    def __init__(self, bronze: Bronze):
        self.log = bronze.warehouse.table(f"{bronze.layer}_increments", "monitoring")
        self._plans = {
            bronze.clean: trips.clean_from_source,
            bronze.rejected: lambda df: trips.rejected(trips.stage(df)),
        }

    def start(self, runner: Runner, raw_df: DataFrame) -> StreamingQuery:
        """Start loading a stream with ``trips.FILE_SCHEMA``. No shuffle is needed."""
        schemas = {
            table: transform(raw_df).schema for table, transform in self._plans.items()
        }
        for table, schema in (
            schemas | {self.log: StructType.fromDDL(_LOAD_LOG_COLUMNS)}
        ).items():
            table.create(add_micro_batch_field(schema), partition_by=MICRO_BATCH_COLUMN)
        return runner.start(
            self.log.name, raw_df.writeStream.foreachBatch(self.load_increment)
        )

    def load_increment(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Write one micro-batch and log an entry for each table, even if it receives no rows."""
        entries = [
            self._write(table, batch_df, micro_batch_id) for table in self._plans
        ]
        log_df = create_small_dataframe(
            batch_df.sparkSession, entries, _LOAD_LOG_COLUMNS
        ).coalesce(1)
        self.log.replace_partition(log_df, MICRO_BATCH_COLUMN, micro_batch_id)

    def reconciliation(self) -> DataFrame:
        """Return each table's logged totals alongside its actual row count."""
        row_count_dfs = [
            table.read().agg(
                lit(table.name).alias("table_name"), count("*").alias("stored")
            )
            for table in self._plans
        ]
        combined_df = self.log.read().unionByName(
            union_all(row_count_dfs), allowMissingColumns=True
        )
        return combined_df.groupBy("table_name").agg(
            expr("coalesce(sum(rows_read), 0) AS rows_read"),
            expr("coalesce(sum(rows_written), 0) AS logged_rows"),
            F.sum("stored").alias("stored_rows"),
            count(MICRO_BATCH_COLUMN).alias("n_entries"),
            expr("coalesce(sum(duration_ms), 0) AS duration_ms"),
        )

    def _write(self, table: Table, batch_df: DataFrame, micro_batch_id: int) -> tuple:
        """Write to ``table`` and return a log entry. Observing row counts avoids an extra pass."""
        started_at = datetime.now(timezone.utc)
        start = time.monotonic()
        input_obs = Observation()
        output_obs = Observation()
        row_count = count("*").alias("rows")
        output_df = self._plans[table](batch_df.observe(input_obs, row_count)).observe(
            output_obs, row_count
        )
        table.replace_partition(output_df, MICRO_BATCH_COLUMN, micro_batch_id)
        duration_ms = round(1000 * (time.monotonic() - start))
        return (
            table.name,
            started_at,
            duration_ms,
            input_obs.get["rows"],
            output_obs.get["rows"],
        )


def progress_table(warehouse: Warehouse) -> Table:
    return warehouse.table("stream_progress", "monitoring")


@contextmanager
def progress_logged(warehouse: Warehouse) -> Iterator[None]:
    """Attach a ``ProgressLogger`` for the queries that start and terminate within the block."""
    listener = ProgressLogger(warehouse)
    streams = warehouse.spark.streams
    streams.addListener(listener)
    try:
        yield
    finally:
        listener.drain()
        streams.removeListener(listener)


class ProgressLogger(StreamingQueryListener):
    """Records duration, input row count and state store metrics per stream and micro-batch.

    A retried micro-batch overwrites its row. Spark reports progress only after a micro-batch
    completes, so the last rows may be missing if the application is killed.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = progress_table(warehouse)
        self.table.create(self._frame([]).schema, partition_by="shelf")
        self._running: set = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        if progress.runId not in self._running:
            return
        entry = (
            Runner.stream_name(progress.name or str(progress.id)),
            progress.batchId,
            progress.timestamp,
            progress.batchDuration,
            progress.numInputRows,
            sum(op.memoryUsedBytes for op in state_operators),
            sum(op.numRowsUpdated for op in state_operators),
            sum(op.numRowsRemoved for op in state_operators),
        )
        merging.upsert(
            self.table, self._frame([entry]), ["stream", MICRO_BATCH_COLUMN], "shelf"
        )

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def drain(self) -> None:
        """Wait for the remaining listener events, which Spark delivers on a separate thread."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: not self._running, _DRAIN_TIMEOUT_SECONDS
            ):
                log.warning("%s may lack the last micro-batches", self.table)

    def _frame(self, entries: list[tuple]) -> DataFrame:
        df = create_small_dataframe(self.table.spark, entries, _PROGRESS_COLUMNS)
        bucket = expr(f"stream || '-' || ({MICRO_BATCH_COLUMN} div {_ROWS_PER_BUCKET})")
        return df.withColumns(
            {"started_at": to_timestamp("started_at"), "shelf": bucket}
        )
