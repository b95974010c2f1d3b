"""Tests for overdue batches, bounded state and metrics across restarts and micro-batch replays."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from curbline import Table
from curbline.functions import times
from curbline.jobs.bronze import Bronze
from curbline.plans.feed import FEED_SCHEMA
from curbline.plans.trips import FILE_SCHEMA
from curbline.sources.files import follow_files
from curbline.streaming.metrics import MeteredLoad, progress_logged, progress_table
from curbline.streaming.overdue import OverdueBatchMonitor
from curbline.streaming.recent import RecentDeliveries
from curbline.streaming.running import MICRO_BATCH_COLUMN, Runner, wait_for
from tests.building import (
    FEED_ARROW_SCHEMA,
    NOTICE_ARROW_SCHEMA,
    at,
    make_delivery,
    notice,
    make_trip,
    write,
)
from tests.comparing import column, to_sorted_rows
from tests.test_streaming import delete_last_commits


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def hour(hours: float, microseconds: int = 0) -> datetime:
    """Offset a fixed base time. Hour 24 falls in the session time zone's daylight saving gap."""
    return datetime(2023, 3, 11, 2, 30) + timedelta(
        hours=hours, microseconds=microseconds
    )


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Return a function that writes input files, restarts the monitor and returns all alerts.

    Deliveries are (delivery ID, batch ID, time); notices are (batch ID, declared row count, time).
    """

    def run_monitor(deliveries: list, notices: list, **options) -> list[tuple]:
        filename = f"{len(list(tmp_path.glob('feed/*')))}.parquet"
        delivery_rows = [
            make_delivery(delivery_id, time, make_trip(), batch_id)
            for delivery_id, batch_id, time in deliveries
        ]
        notice_rows = [
            notice(batch_id, row_count) | {"closed_at": time}
            for batch_id, row_count, time in notices
        ]
        write(tmp_path / "feed" / filename, delivery_rows, FEED_ARROW_SCHEMA)
        write(tmp_path / "notices" / filename, notice_rows, NOTICE_ARROW_SCHEMA)
        monitor = OverdueBatchMonitor(warehouse, **options)
        wait_for(
            monitor.start(
                Runner(warehouse), str(tmp_path / "feed"), str(tmp_path / "notices")
            )
        )
        return to_sorted_rows(monitor.alerts.read().drop(MICRO_BATCH_COLUMN))

    return run_monitor


def test_overdue_batch_alerts_exactly_once_across_restarts(arrive, warehouse):
    deliveries = [(1, 1, hour(0)), (2, 2, hour(0)), (2, 2, hour(0)), (3, 3, hour(0))]
    notices = [(1, 1, None), (2, 2, hour(1)), (4, 5, hour(0)), (5, None, hour(0))]
    assert arrive(deliveries, notices) == []
    assert arrive([(4, 3, hour(24)), (5, 6, hour(2))], [(3, 2, hour(24))]) == []

    expected_alerts = [
        (1, hour(24), "no_notice", None, None, 1),
        (2, hour(24), "short", 1, 2, 1),
        (4, hour(24), "short", 1, 5, 0),
    ]
    assert arrive([(6, 2, hour(24, microseconds=1))], []) == expected_alerts
    delete_last_commits(warehouse)
    expected_alerts.append((6, hour(26), "no_notice", None, None, 1))
    assert (
        arrive([(7, 1, hour(30))], [(6, 1, hour(27)), (7, 9, hour(90))])
        == expected_alerts
    )
    assert column(
        OverdueBatchMonitor(warehouse).open_batches.read([3 % 2]), "batch_id"
    ) == [7]


def test_skew_tolerance_delays_alerts_for_lagging_stream(arrive):
    deliveries = [(1, 1, hour(0)), (2, 2, hour(0)), (3, 3, hour(25))]
    assert arrive(deliveries, [], skew=2 * times.HOUR) == []
    alerts = arrive([(4, 3, hour(27))], [(1, 1, hour(23))], skew=2 * times.HOUR)
    assert alerts == [(2, hour(24), "no_notice", None, None, 1)]


def test_state_stays_bounded_and_late_rows_are_quarantined(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    job = RecentDeliveries(warehouse, horizon="3 days")

    def run_and_count_state_rows(name: str, days: list[int]) -> int:
        rows = [make_delivery(day, at(days=day), make_trip()) for day in days]
        write(tmp_path / "feed" / f"{name}.parquet", rows, FEED_ARROW_SCHEMA)
        feed_df = follow_files(spark, str(tmp_path / "feed"), FEED_SCHEMA)
        with progress_logged(warehouse):
            wait_for(query := job.start(Runner(warehouse), feed_df))
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert run_and_count_state_rows("first", [*range(1, 20), 19]) == 3
    assert run_and_count_state_rows("second", [0, 0, 5, 18, *range(20, 60)]) == 3
    delete_last_commits(warehouse)
    assert run_and_count_state_rows("third", [0, *range(59, 200)]) == 3
    assert column(job.stored.read(), "delivery_id") == list(range(1, 200))
    assert column(job.set_aside.read(), "delivery_id") == [0, 0, 5]
    assert (job.readmit(), job.readmit()) == (1, 0)
    assert column(job.stored.read(), "delivery_id") == list(range(200))

    progress_df = progress_table(warehouse).read()
    assert to_sorted_rows(progress_df.select("stream", MICRO_BATCH_COLUMN)) == [
        ("staged_deliveries", micro_batch_id) for micro_batch_id in range(6)
    ]
    assert sum(column(progress_df, "state_rows_evicted")) == 199 - 3


@pytest.mark.parametrize("dies_at", ["stg_taxi_trips_rejected", "bronze_increments"])
def test_load_log_reconciles_with_tables_after_failure(
    spark, warehouse, tmp_path, monkeypatch, dies_at
):
    load = MeteredLoad(Bronze(warehouse))
    original_replace_partition = Table.replace_partition

    def run_load(name: str, valid_count: int, invalid_count: int) -> None:
        rows = [make_trip()] * valid_count + [
            make_trip(trip_distance=None)
        ] * invalid_count
        write(tmp_path / "files" / f"{name}.parquet", rows)
        source_df = follow_files(spark, str(tmp_path / "files"), FILE_SCHEMA)
        wait_for(load.start(Runner(warehouse), source_df))

    def failing_replace_partition(table: Table, *args) -> None:
        assert table.name != dies_at, "power cut"
        original_replace_partition(table, *args)

    run_load("first", 3, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "replace_partition", failing_replace_partition)
        run_load("second", 2, 0)
    run_load("third", 0, 4)
    delete_last_commits(warehouse)
    run_load("fourth", 0, 0)
    log_df = load.log.read().select(
        "table_name", MICRO_BATCH_COLUMN, "rows_read", "rows_written"
    )
    assert [entry[2:] for entry in to_sorted_rows(log_df)] == [
        *[(4, 3), (2, 2), (4, 0), (0, 0)],
        *[(4, 1), (2, 0), (4, 4), (0, 0)],
    ]
    assert to_sorted_rows(
        load.reconciliation().filter("duration_ms > 0").drop("duration_ms")
    ) == [
        ("stg_taxi_trips_clean", 10, 5, 5, 4),
        ("stg_taxi_trips_rejected", 10, 5, 5, 4),
    ]
