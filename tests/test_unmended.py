"""Tests for the streaming join of rejects to corrections: restarts, deadlines and hot keys."""

import pytest

from curbline.streaming.running import Runner, wait_for
from curbline.streaming.unmended import RejectWatch
from tests.building import FEED_ARROW_SCHEMA, make_delivery, make_trip, write
from tests.comparing import column, to_sorted_rows
from tests.test_stream_monitors import hour
from tests.test_streaming import delete_last_commits


def make_trip_delivery(
    delivery_id: int, received_at, zone_id: int, distance: float = 0.0
) -> dict:
    return make_delivery(
        delivery_id,
        received_at,
        make_trip(pu_location_id=zone_id, trip_distance=distance),
    )


@pytest.fixture
def watch(warehouse, settings) -> RejectWatch:
    state_metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    settings({"spark.sql.shuffle.partitions": "2", **state_metrics_conf})
    return RejectWatch(warehouse, grace_hours=24, delay_hours=2)


@pytest.fixture
def land(watch, warehouse, tmp_path):
    def process_deliveries(*deliveries: dict) -> list:
        write(
            tmp_path / "feed" / f"{len(list(tmp_path.glob('feed/*')))}.parquet",
            deliveries,
            FEED_ARROW_SCHEMA,
        )
        wait_for(query := watch.start(Runner(warehouse), str(tmp_path / "feed")))
        return query.recentProgress

    return process_deliveries


def test_reject_alerts_once_unless_corrected_by_deadline(watch, land, warehouse):
    rejects = [make_trip_delivery(zone_id, hour(0), zone_id) for zone_id in range(1, 6)]
    land(
        *rejects,
        *rejects,
        make_trip_delivery(6, hour(0, 1), 4, 2.0),
        make_trip_delivery(0, hour(0), 5, 2.0),
    )
    land(
        make_trip_delivery(7, hour(24, 1), 2, 2.0),
        make_trip_delivery(8, hour(26), 9, 2.0),
    )
    assert watch.alerts.read().isEmpty()

    land(
        make_trip_delivery(9, hour(24), 1, 2.0),
        make_trip_delivery(10, hour(27), 3, 2.0),
    )
    expected_alerts = [(delivery_id, hour(24)) for delivery_id in (2, 3, 5)]
    assert (
        to_sorted_rows(watch.alerts.read().select("delivery_id", "due_at"))
        == expected_alerts
    )
    delete_last_commits(warehouse)
    progress = land(
        make_trip_delivery(11, hour(90), 9, 2.0), make_trip_delivery(12, hour(1), 8)
    )
    assert column(watch.alerts.read(), "delivery_id") == [2, 3, 5]
    assert any(
        operator.numRowsDroppedByWatermark
        for p in progress
        for operator in p.stateOperators
    )


def test_hot_key_uses_one_state_row_per_open_window(watch, land):
    progress = land(
        *(
            make_trip_delivery(minute, hour(minute / 60), 1)
            for minute in range(200 * 60)
        )
    )
    assert (
        sum(operator.numRowsTotal for operator in progress[-1].stateOperators)
        <= 24 + 2 * 3
    )
    assert column(watch.alerts.read(), "delivery_id") == list(range(29, 174 * 60, 60))
