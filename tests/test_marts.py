"""Tests that marts built together share one scan and match marts built individually."""

import pytest

from curbline.jobs.bronze import Bronze
from curbline.jobs.marts import MARTS, MartInputs, build_marts
from curbline.plans import trips
from tests.building import CODE_ARROW_SCHEMA, ZONE_ARROW_SCHEMA, df_from_dicts, trip_on
from tests.comparing import to_sorted_rows
from tests.watching import watched_reads

AGGREGATE_TABLES = [
    "gold.daily_revenue",
    "gold.revenue_rollup",
    "gold.payment_mix",
    "gold.zone_weekly_trend",
]
EDGE_CASE_OVERRIDES = [
    {},
    {},
    {"vendor_id": None, "total_amount": None},
    {"pu_location_id": None},
    {"payment_type": None, "tip_amount": None},
    {"tip_amount": None, "fare_amount": 30.0},
    {"fare_amount": -4.0},
    {"fare_amount": None},
]


@pytest.mark.parametrize("days", [(0, 1, 7, 31), ()])
def test_pickup_aggregates_share_single_trips_scan(spark, warehouse, days):
    rows = [
        trip_on(day, **overrides) for day in days for overrides in EDGE_CASE_OVERRIDES
    ]
    clean_table = Bronze(warehouse).clean
    clean_table.replace(trips.clean_from_source(df_from_dicts(spark, rows)))
    zones_df = df_from_dicts(
        spark,
        [{"location_id": 100, "borough": "North", "zone_name": "Pier"}],
        ZONE_ARROW_SCHEMA,
    )
    inputs = MartInputs(
        clean_table.read(), zones_df, df_from_dicts(spark, [], CODE_ARROW_SCHEMA)
    )
    with watched_reads() as reads:
        build_marts(warehouse, AGGREGATE_TABLES, inputs)
    for name in AGGREGATE_TABLES:
        actual_df = warehouse.read(name)
        expected_df = MARTS[name](inputs)
        assert (actual_df.dtypes, to_sorted_rows(actual_df)) == (
            expected_df.dtypes,
            to_sorted_rows(expected_df),
        )
    assert reads.of(f"/{trips.CLEAN_TABLE}/") == 1
