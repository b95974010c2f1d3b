"""Streaming results match batch results regardless of input splits, restarts or replays."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbline import BuildError, Table, Warehouse
from curbline.functions import times
from curbline.jobs.bronze import Bronze
from curbline.plans.feed import FEED_SCHEMA, MANIFEST_SCHEMA
from curbline.plans.trips import FILE_SCHEMA
from curbline.queries.inputs import FEED, MONTH, BATCH_MANIFESTS, ZONES
from curbline.queries.streams import stream_close_hours_on_time
from curbline.sources.files import follow_files, read_file
from curbline.streaming import deliveries, landing
from curbline.streaming.closing import HourlyWindowFinalizer
from curbline.streaming.running import Runner, wait_for
from tests import building
from tests.building import at, make_delivery, make_trip, write
from tests.comparing import (
    assert_tables_equal,
    column,
    run_reference_query,
    collect_dicts,
    to_sorted_rows,
)

NUM_PARTS = 3


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@dataclass
class LandingSimulator:
    """Simulate incremental arrival by writing input files to landing directories in parts."""

    warehouse: Warehouse
    inputs: Path
    root: Path

    def land(self, part: int) -> None:
        for name in (MONTH, FEED, BATCH_MANIFESTS):
            table = pq.read_table(self.inputs / f"{name}.parquet")
            indices = random.Random(name).sample(range(len(table)), len(table))
            (self.root / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(indices[part::NUM_PARTS]),
                self.root / name / f"{part}.parquet",
            )

    def follow(self, name: str):
        schema = {
            MONTH: FILE_SCHEMA,
            FEED: FEED_SCHEMA,
            BATCH_MANIFESTS: MANIFEST_SCHEMA,
        }[name]
        return follow_files(
            self.warehouse.spark, str(self.root / name), schema, files_per_batch=1
        )

    def zones(self):
        return read_file(self.warehouse.spark, str(self.inputs / f"{ZONES}.parquet"))

    def run_through(self, start_queries) -> None:
        """Process the first part, delete the last commit, then restart with the remaining parts."""
        self.land(0)
        wait_for(*start_queries(Runner(self.warehouse)))
        delete_last_commits(self.warehouse)
        for part in range(1, NUM_PARTS):
            self.land(part)
        wait_for(*start_queries(Runner(self.warehouse)))

    def assert_holds(self, table, query_name: str) -> None:
        expected = run_reference_query(query_name, self.inputs)
        assert_tables_equal(table.read().select(expected.column_names), expected)


def get_checkpoint_root(warehouse: Warehouse) -> Path:
    return Path(urlparse(warehouse.checkpoint("any")).path).parent


def delete_last_commits(warehouse: Warehouse) -> None:
    """Simulate each stream crashing after writing its last micro-batch but before committing it."""
    for commits_dir in get_checkpoint_root(warehouse).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def site(warehouse, awkward_folder, tmp_path) -> LandingSimulator:
    return LandingSimulator(warehouse, awkward_folder, tmp_path / "landing")


def test_detects_duplicate_keys_across_files(site):
    site.run_through(
        lambda runner: [landing.check_unique_keys(runner, site.follow(MONTH))]
    )
    site.assert_holds(
        landing.repeated_keys_table(site.warehouse), "stream_check_unique_keys"
    )


def test_zone_demand_includes_late_trips(site):
    site.run_through(
        lambda runner: [
            landing.aggregate_zone_demand(runner, site.follow(MONTH), site.zones())
        ]
    )
    site.assert_holds(landing.zone_demand_table(site.warehouse), "stream_zone_demand")


def test_deduplicates_deliveries(site):
    site.run_through(
        lambda runner: [deliveries.dedupe_deliveries(runner, site.follow(FEED))]
    )
    site.assert_holds(
        deliveries.deliveries_table(site.warehouse), "stream_dedupe_deliveries"
    )


def test_upsert_keeps_latest_delivery_regardless_of_arrival_order(site):
    site.run_through(
        lambda runner: [deliveries.upsert_trips(runner, site.follow(FEED))]
    )
    site.assert_holds(
        deliveries.current_trips_table(site.warehouse), "stream_upsert_trips"
    )


def test_feed_health_counts_each_delivery_once(site):
    site.run_through(
        lambda runner: [deliveries.monitor_feed_health(runner, site.follow(FEED))]
    )
    site.assert_holds(
        deliveries.feed_health_table(site.warehouse), "stream_quality_windows"
    )


def test_batches_complete_whether_feed_or_manifest_arrives_first(site):
    def start_queries(runner: Runner):
        return [
            deliveries.track_completed_batches(
                runner, site.follow(FEED), site.follow(BATCH_MANIFESTS)
            )
        ]

    site.run_through(start_queries)
    site.assert_holds(
        deliveries.completed_batches_table(site.warehouse), "stream_batch_completion"
    )


def test_every_delivery_is_accepted_or_quarantined(site):
    finalizer = HourlyWindowFinalizer(site.warehouse)
    site.run_through(lambda runner: [finalizer.start(runner, str(site.root / FEED))])
    accepted_df = finalizer.accepted.read().select("delivery_id").distinct()
    processed_df = accepted_df.union(finalizer.set_aside.read().select("delivery_id"))
    expected_ids = run_reference_query("stream_dedupe_deliveries", site.inputs)[
        "delivery_id"
    ].to_pylist()
    assert column(processed_df, "delivery_id") == sorted(expected_ids)
    hours = column(finalizer.published.read(), "hour_start")
    assert len(hours) == len(set(hours)) > 0


def test_finalized_windows_match_python_reference(spark, data_root):
    input_dir = data_root / "sf0.001"
    feed_rows = pq.read_table(input_dir / f"{FEED}.parquet").to_pylist()
    deliveries_by_id = {row["delivery_id"]: row for row in feed_rows}
    deduped_rows = run_reference_query(
        "stream_dedupe_deliveries", input_dir
    ).to_pylist()
    max_received_at = max(row["received_at"] for row in deduped_rows)
    grace_period = timedelta(hours=25)
    on_time_trips = defaultdict(dict)
    late_counts = Counter()
    for row in sorted(
        deduped_rows, key=lambda row: (row["received_at"], row["delivery_id"])
    ):
        pickup = deliveries_by_id[row["delivery_id"]]["tpep_pickup_datetime"]
        hour = pickup and pickup.replace(minute=0, second=0, microsecond=0)
        if hour and row["received_at"] <= hour + grace_period:
            on_time_trips[hour][row["trip_id"]] = row["reason_flag"] == "Valid"
        else:
            late_counts[hour] += 1
    actual = collect_dicts(stream_close_hours_on_time(spark, str(input_dir)))
    assert Counter(row["hour_start"] for row in actual) == Counter(
        {*on_time_trips, *late_counts}
    )
    for row in actual:
        hour = row["hour_start"]
        assert row["closed"] == (
            hour is not None and hour + grace_period < max_received_at
        )
        assert row["n_set_aside"] == late_counts[hour]
        is_published = row["closed"] and hour in on_time_trips
        assert row["trips"] == (
            sum(on_time_trips[hour].values()) if is_published else None
        )


def test_finalized_window_is_immutable(spark, warehouse, tmp_path):
    finalizer = HourlyWindowFinalizer(warehouse, allowance=2 * times.HOUR)

    def process_file(name: str, *rows: dict) -> None:
        write(tmp_path / "feed" / f"{name}.parquet", rows, building.FEED_ARROW_SCHEMA)
        wait_for(finalizer.start(Runner(warehouse), str(tmp_path / "feed")))

    def make_trip_at(minute: int, **overrides) -> dict:
        return make_trip(pickup_datetime=at(minutes=minute), **overrides)

    process_file(
        "on_time",
        make_delivery(1, at(hours=1), make_trip()),
        make_delivery(2, at(hours=2), make_trip(passenger_count=2.0)),
        make_delivery(3, at(hours=1), make_trip_at(5)),
        make_delivery(4, at(hours=3), make_trip_at(5, trip_distance=0.0)),
        make_delivery(5, at(hours=1), make_trip(pickup_datetime=datetime(2031, 5, 1))),
    )
    assert finalizer.published.read().count() == 0
    process_file(
        "closing",
        make_delivery(6, at(hours=3), make_trip_at(6)),
        make_delivery(7, at(hours=3.5), make_trip_at(7)),
    )
    delete_last_commits(warehouse)
    process_file(
        "too_late",
        make_delivery(1, at(hours=1), make_trip()),
        make_delivery(8, at(hours=2), make_trip_at(8)),
        make_delivery(9, at(hours=2), make_trip(pickup_datetime=None)),
    )
    assert column(finalizer.set_aside.read(), "delivery_id") == [7, 8, 9]
    assert to_sorted_rows(finalizer.summary()) == [
        (at(), True, 2, Decimal("33.00"), 0, 2),
        (datetime(2031, 5, 1), False, None, None, 1, 0),
        (None, False, None, None, 0, 1),
    ]


def test_backlog_is_fully_read_before_finalizing_windows(warehouse, tmp_path):
    later_delivery = make_delivery(2, at(days=9), make_trip(pickup_datetime=at(days=9)))
    write(tmp_path / "feed" / "a.parquet", [later_delivery], building.FEED_ARROW_SCHEMA)
    write(
        tmp_path / "feed" / "b.parquet",
        [make_delivery(1, at(hours=1), make_trip())],
        building.FEED_ARROW_SCHEMA,
    )
    finalizer = HourlyWindowFinalizer(warehouse)
    query = finalizer.start(Runner(warehouse), str(tmp_path / "feed"))
    wait_for(query)
    assert column(finalizer.published.read(), "trips") == [1]
    assert finalizer.clock.partitions() == ["0"]


def test_micro_batch_reads_only_affected_ledger_partitions(
    warehouse, tmp_path, monkeypatch
):
    original_read, row_counts = Table.read, []

    def counting_read(table: Table, partitions=None):
        df = original_read(table, partitions)
        if table.name == "batch_ledger":
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(Table, "read", counting_read)
    (tmp_path / "notices").mkdir()
    for part in range(3):
        rows = [
            make_delivery(n, at(), make_trip(), batch_id=n)
            for n in range(1000 * part, 1000 * part + 1000, 20)
        ]
        write(tmp_path / "feed" / f"{part}.parquet", rows, building.FEED_ARROW_SCHEMA)
    feed_df = follow_files(
        warehouse.spark, str(tmp_path / "feed"), FEED_SCHEMA, files_per_batch=1
    )
    manifests_df = follow_files(
        warehouse.spark, str(tmp_path / "notices"), MANIFEST_SCHEMA
    )
    wait_for(
        deliveries.track_completed_batches(Runner(warehouse), feed_df, manifests_df)
    )
    assert row_counts == [50, 50, 50]


def test_fare_overflow_stops_staging_and_split_streams(spark, warehouse, tmp_path):
    write(tmp_path / "files" / "a.parquet", [make_trip(), make_trip(fare_amount=1e8)])
    trips_df = follow_files(spark, str(tmp_path / "files"), FILE_SCHEMA)
    bronze = Bronze(warehouse)
    with pytest.raises(StreamingQueryException, match="fare_amount does not fit"):
        wait_for(
            *landing.stage_and_split_trips(
                Runner(warehouse, every="1 second"), trips_df, bronze
            )
        )
    assert bronze.clean.read().count() == 0
    assert spark.streams.active == []


def test_rejects_streaming_write_to_batch_table(spark, warehouse, tmp_path):
    path = write(tmp_path / "files" / "a.parquet", [make_trip()])
    bronze = Bronze(warehouse)
    bronze.build(read_file(spark, path))
    with pytest.raises(BuildError, match="cannot take stream rows"):
        landing.stage_and_split_trips(
            Runner(warehouse), follow_files(spark, path, FILE_SCHEMA), bronze
        )


def test_state_is_stored_on_disk_without_changing_session_config(spark, site):
    original_conf = spark.conf.getAll
    site.land(0)
    wait_for(landing.check_unique_keys(Runner(site.warehouse), site.follow(MONTH)))
    assert spark.conf.getAll == original_conf
    assert list(get_checkpoint_root(site.warehouse).glob("*/state/**/*.changelog"))
