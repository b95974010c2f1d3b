"""Test marts and audits on a few synthetic trips against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from curbline.functions.keys import NULL_PLACEHOLDER
from curbline.queries import inputs
from curbline.queries.catalogue import QUERIES
from tests import building
from tests.building import (
    NAN,
    at,
    make_delivery,
    drifted,
    to_epoch_nanos,
    notice,
    make_trip,
    trip_on,
    write,
)

ZONES = [
    (100, "East", "Dock"),
    (200, "West", "Mill"),
    (300, "East", "Park"),
    (1, None, None),
]


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given inputs and return the selected columns as sorted tuples."""

    def run_query(
        name,
        columns,
        trips=(),
        *,
        next_month=(),
        earlier_load=(),
        feed=(),
        manifests=(),
    ):
        input_tables = {
            inputs.MONTH: (trips, building.FILE_ARROW_SCHEMA),
            inputs.NEXT_MONTH: (
                map(drifted, next_month),
                building.DRIFTED_ARROW_SCHEMA,
            ),
            inputs.EARLIER_LOAD: (map(as_raw, earlier_load), building.RAW_ARROW_SCHEMA),
            inputs.FEED: (feed, building.FEED_ARROW_SCHEMA),
            inputs.BATCH_MANIFESTS: (manifests, building.NOTICE_ARROW_SCHEMA),
            inputs.ZONES: (
                [dict(zip(building.ZONE_ARROW_SCHEMA.names, zone)) for zone in ZONES],
                building.ZONE_ARROW_SCHEMA,
            ),
            inputs.CODES: (
                [{"code_set": "payment_type", "code_value": 1, "code_label": "Card"}],
                building.CODE_ARROW_SCHEMA,
            ),
        }
        for table, (rows, schema) in input_tables.items():
            write(tmp_path / f"{table}.parquet", rows, schema)
        records = (
            QUERIES[name](spark, str(tmp_path))
            .select(columns.split())
            .toArrow()
            .to_pylist()
        )
        rows = [tuple(row.values()) for row in records]
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


def as_raw(row: dict) -> dict:
    return row | {
        name: to_epoch_nanos(value)
        for name, value in row.items()
        if isinstance(value, datetime)
    }


def date_at_offset(days: int) -> date:
    return at(days=days).date()


def test_enriches_trips_with_lookups_duration_and_speed(result):
    trips = [
        make_trip(),
        make_trip(pu_location_id=9, payment_type=2, dropoff_datetime=at(seconds=-0.5)),
    ]
    assert result(
        "silver_enriched_trips",
        "pu_zone do_borough payment_label duration_seconds speed_mph",
        trips,
    ) == [
        ("Dock", "West", "Card", 600, 15.0),
        (None, "West", None, -1, None),
    ]


def test_revenue_to_date_resets_each_month(result):
    trips = [
        trip_on(29),
        trip_on(30),
        trip_on(30, total_amount=1.005),
        trip_on(31),
        trip_on(31, trip_distance=0.0),
    ]
    assert result("gold_daily_revenue", "pickup_date trips revenue_to_date", trips) == [
        (date_at_offset(29), 1, D("16.50")),
        (date_at_offset(30), 2, D("34.01")),
        (date_at_offset(31), 1, D("16.50")),
    ]


def test_rollup_distinguishes_null_borough_from_grand_total(result):
    trips = [make_trip(pu_location_id=zone) for zone in (100, 300, 1, None)]
    assert result(
        "gold_revenue_rollup", "grain borough pu_location_id trips", trips
    ) == [
        ("all", None, None, 4),
        ("borough", "East", None, 2),
        ("borough", None, None, 2),
        ("zone", "East", 100, 1),
        ("zone", "East", 300, 1),
        ("zone", None, 1, 1),
        ("zone", None, None, 1),
    ]


def test_tip_rate_excludes_null_tips_and_zero_fares(result):
    trips = [
        make_trip(),
        make_trip(tip_amount=None),
        make_trip(fare_amount=0.0),
        make_trip(payment_type=2, tip_amount=None),
    ]
    assert result("gold_payment_mix", "payment_label trip_share tip_rate", trips) == [
        ("Card", 0.75, 0.2),
        (None, 0.25, None),
    ]


def test_top_routes_break_ties_by_location_id(result):
    trips = [make_trip(do_location_id=zone) for zone in (*range(12, 0, -1), 12, None)]
    assert result("gold_top_routes", "place do_location_id", trips) == list(
        enumerate([12, *range(1, 10)], 1)
    )


def test_hourly_flow_buckets_pickups_and_dropoffs_separately(result):
    trips = [make_trip(dropoff_datetime=at(hours=1)), make_trip(do_location_id=100)]
    assert result(
        "gold_zone_hourly_flow",
        "location_id hour_start pickups dropoffs net_inflow",
        trips,
    ) == [
        (100, at(), 2, 1, -1),
        (200, at(hours=1), 0, 1, 1),
    ]


def test_weekly_window_spans_seven_days_not_seven_rows(result):
    trips = [trip_on(day) for day in (0, 0, 6, 7)]
    assert result(
        "gold_zone_weekly_trend", "pickup_date trips_7d trips_week_ago growth", trips
    ) == [
        (date_at_offset(0), 2, 0, None),
        (date_at_offset(6), 3, 0, None),
        (date_at_offset(7), 2, 2, -0.5),
    ]


def test_duplicate_refund_is_unmatched(result):
    trips = [
        make_trip(),
        *[make_trip(total_amount=-16.5)] * 2,
        trip_on(1),
        trip_on(2, total_amount=-3.0),
        trip_on(2),
    ]
    assert result("match_refunds", "amount n_refunds n_charges n_unmatched", trips) == [
        (D(3), 1, 0, 1),
        (D("16.5"), 2, 1, 1),
    ]


def test_fare_at_iqr_threshold_is_not_an_outlier(result):
    trips = [
        make_trip(fare_amount=float(fare))
        for fare in (4, 10, 10, 11, 11, 12, 18, 18.01, -50)
    ]
    assert result("fare_outliers_by_route", "fare_amount q1 q3 route_trips", trips) == [
        (D("18.01"), 10, 12, 8)
    ]


def test_flags_implausible_trips(result):
    trips = [
        make_trip(passenger_count=None, dropoff_datetime=at()),
        make_trip(passenger_count=0.0),
        trip_on(31, fare_amount=-0.001),
    ]
    assert result(
        "flag_implausible_trips",
        "ends_before_start negative_fare no_passengers outside_month",
        trips,
    ) == [
        (False, False, True, False),
        (False, True, False, True),
    ]


def test_totals_are_compared_in_cents(result):
    trips = [
        make_trip(total_amount=16.504, airport_fee=None),
        make_trip(total_amount=16.505),
        make_trip(total_amount=NAN),
    ]
    assert result("check_totals_add_up", "charges difference", trips) == [
        (D("16.5"), D("0.01")),
        (D("16.5"), None),
    ]


def test_counts_unknown_zones_in_pickup_and_dropoff_columns(result):
    trips = [
        make_trip(pu_location_id=9, do_location_id=9),
        make_trip(pu_location_id=9, do_location_id=1, trip_distance=0.0),
        make_trip(pu_location_id=None),
    ]
    assert result(
        "check_zone_references", "column_name location_id n_records n_valid", trips
    ) == [
        ("do_location_id", 9, 1, 1),
        ("pu_location_id", 9, 2, 1),
    ]


def test_row_violating_multiple_rules_is_rejected_once(result):
    trips = [
        make_trip(),
        make_trip(dropoff_datetime=None, trip_distance=NAN),
        make_trip(pickup_datetime=None),
    ]
    assert result(
        "daily_rejection_rates",
        "pickup_date n_no_pickup n_no_dropoff n_bad_distance reject_rate",
        trips,
    ) == [
        (date_at_offset(0), 0, 1, 0, 0.5),
        (None, 1, 0, 0, 1.0),
    ]
    assert result(
        "rule_overlap_counts", "no_pickup no_dropoff bad_distance reason_flag", trips
    ) == [
        (False, False, False, "Valid"),
        (False, True, True, "Invalid dropoff_datetime"),
        (True, False, False, "Invalid pickup_datetime"),
    ]


def test_detects_distribution_drift_between_loads(result):
    trips = [
        make_trip(fare_amount=10.9),
        make_trip(vendor_id=None),
        make_trip(),
        make_trip(),
    ]
    actual = result(
        "drift_between_loads",
        "column_name distance n_new_classes n_lost_classes",
        trips,
        earlier_load=[make_trip(), make_trip(vendor_id=1)],
    )
    assert [row for row in actual if row[1]] == [("vendor_id", 0.5, 1, 1)] and len(
        actual
    ) == 8


def test_column_profile_distinguishes_nan_from_null(result):
    trips = [make_trip(extra=value) for value in (0.0, -0.0, NAN, None, -2.0)]
    assert ("extra", 1, 1, 2, -2.0, 0.0) in result(
        "profile_columns",
        "column_name n_null n_nan n_distinct min_number max_number",
        trips,
    )


def test_rounding_audit_counts_changed_and_zeroed_values(result):
    earlier_load = [
        make_trip(fare_amount=6.35, trip_distance=0.00004),
        make_trip(fare_amount=1.005),
        make_trip(fare_amount=None),
    ]
    actual = result(
        "cast_rounding_audit",
        "column_name n_values n_changed n_zeroed",
        earlier_load=earlier_load,
    )
    assert [row for row in actual if row[2]] == [
        ("fare_amount", 2, 1, 0),
        ("trip_distance", 3, 1, 1),
    ]


def test_decimal_overflow_starts_at_half_cent_boundary(result):
    next_month = [
        make_trip(extra=99999999.994),
        make_trip(extra=99999999.995),
        make_trip(extra=1e9, trip_distance=0.0),
    ]
    assert result(
        "cast_overflow_preflight", "column_name raw_value", next_month=next_month
    ) == [("extra", 99999999.995)]


def test_duplicate_keys_include_null_placeholder_collisions(result):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(tip_amount=None, trip_distance=0.0),
        trip_on(2),
    ]
    trips += [trip_on(1, store_and_fwd_flag=flag) for flag in (None, NULL_PLACEHOLDER)]
    assert result(
        "explain_repeated_keys", "n_rows n_versions n_valid differing_columns", trips
    ) == [
        (2, 2, 2, "store_and_fwd_flag"),
        (3, 2, 2, "trip_distance,tip_amount"),
    ]


def test_merge_preview_uses_latest_delivery(result):
    changes = [make_trip(passenger_count=2.0), make_trip(), trip_on(1), trip_on(2)]
    feed = [
        make_delivery(delivery_id, at(days=9), row)
        for delivery_id, row in enumerate(changes)
    ]
    trips = [make_trip(), trip_on(1), trip_on(1, rate_code_id=None)]
    assert result(
        "preview_merge_changes",
        "delivery_id stored_rows change_type changed_columns",
        trips,
        feed=feed,
    ) == [
        (1, 1, "unchanged", ""),
        (2, 2, "update", "rate_code_id"),
        (3, 0, "insert", ""),
    ]


def test_batch_reconciliation_counts_distinct_deliveries(result):
    feed = [
        make_delivery(delivery_id, at(), make_trip(), batch_id)
        for delivery_id, batch_id in ((1, 1), (1, 1), (2, 2), (3, 5))
    ]
    manifests = [notice(1, 1), notice(2, 0), notice(3, 1), notice(4, None)]
    assert result(
        "reconcile_feed_batches",
        "batch_id rows_received deliveries status",
        feed=feed,
        manifests=manifests,
    ) == [
        (1, 2, 1, "complete"),
        (2, 1, 1, "over"),
        (3, 0, 0, "short"),
        (4, 0, 0, "undeclared"),
        (5, 1, 1, "no_notice"),
    ]


def test_daily_volume_check_flags_outages_in_any_month(result):
    trips_per_day = {day: 40 for day in range(31, 59)} | {40: 0, 50: 10, 51: 35}
    trips = [trip_on(day) for day, count in trips_per_day.items() for _ in range(count)]
    actual = result(
        "check_daily_volumes", "unusual pickup_date trips usual_trips", trips
    )
    assert len(actual) == 28 and [row[1:] for row in actual if row[0]] == [
        (date_at_offset(40), 0, 40),
        (date_at_offset(50), 10, 40),
    ]


def test_detects_schema_drift(result):
    actual = result(
        "detect_schema_drift",
        "change column_name",
        [make_trip()],
        next_month=[make_trip()],
    )
    assert [row for row in actual if row[0] != "none"] == [
        ("added", "dispatch_note"),
        ("respelled", "airport_fee"),
        ("retyped", "passenger_count"),
        ("retyped", "payment_type"),
        ("retyped", "ratecodeid"),
    ]


def test_allowed_lateness_is_measured_from_end_of_pickup_hour(result):
    feed = [
        make_delivery(1, at(hours=2), make_trip()),
        make_delivery(2, at(days=9), make_trip()),
        make_delivery(3, at(hours=25.5), make_trip(total_amount=1.0)),
    ]
    actual = result("compare_lateness_allowances", "allowance_hours on_time", feed=feed)
    assert actual == [(0, 0), (1, 1), (6, 1), (24, 1), (72, 2), (168, 2), (720, 2)]
