"""Shared streaming utilities: query startup and stateful deduplication that tolerates hot keys."""

from __future__ import annotations

import threading
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.sources.scratch import materialize, scratch_scope
from curbline.sources.warehouse import Warehouse

MICRO_BATCH_COLUMN = "micro_batch"

# Most jobs accept arbitrarily late rows, so their state is never evicted and must be kept on disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_config_lock = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries that checkpoint to ``warehouse`` so they can resume after a stop.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, a query runs until it is
    stopped. Otherwise it processes the available files and terminates.
    """

    warehouse: Warehouse
    every: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = self.warehouse.checkpoint(name)
        # Query names must be unique within a session, even across different warehouses.
        writer = writer.queryName(f"{name}@{zlib.crc32(checkpoint.encode()):08x}")
        writer = writer.option("checkpointLocation", checkpoint)
        # A query copies the session config when it starts.
        with _with_default_config(self.warehouse.spark, _STATE_STORE_CONFIG):
            return writer.trigger(**trigger_options).start()

    @staticmethod
    def stream_name(query_name: str) -> str:
        """Extract the name passed to ``start`` from the query name that Spark reports."""
        return query_name.partition("@")[0]

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch's new or updated rows and its ID.

        After a failure the same rows are replayed with the same ID, so ``write_batch`` must be
        idempotent. The rows are materialized first, since each action would update the state again.
        """

        def materialize_and_write(df: DataFrame, micro_batch_id: int) -> None:
            with scratch_scope(df.sparkSession):
                write_batch(materialize(df), micro_batch_id)

        return self.start(
            name,
            stream.writeStream.outputMode("update").foreachBatch(materialize_and_write),
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first appears."""
    return flag_new_rows(stream).filter("is_new").select(stream.columns)


def flag_new_rows(stream: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct rows, with ``is_new`` marking those not seen before.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. In update mode it emits the rows updated by the
    micro-batch. A row is new if it has been seen at only one batch timestamp, which Spark keeps
    stable across retries.
    """
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_seen) = max(_seen) AS is_new"))
    )


def add_micro_batch_field(schema: StructType) -> StructType:
    """Append the micro-batch partition column, which lets a retry overwrite its own partition."""
    return StructType([*schema, StructField(MICRO_BATCH_COLUMN, IntegerType())])


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _with_default_config(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the user has not set."""
    with _config_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
