"""Loads, appends and merges minimize data movement beyond the rows they write."""

import pyarrow.parquet as pq
import pytest
from curbline.plans import trips
from curbline.sources.writing import MAX_OPEN_FILES, enable_concurrent_writers
from tests.building import FEED_ARROW_SCHEMA, at, trip_on, write
from tests.comparing import column

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_zone_trips(days, zone_ids, **overrides) -> list[dict]:
    return [
        trip_on(day, pu_location_id=zone_id, **overrides)
        for zone_id in zone_ids
        for day in days
    ]


def test_enable_concurrent_writers_sets_limit_unless_already_configured(
    spark, settings
):
    # The limit is never reset because other threads may still be writing.
    enable_concurrent_writers(spark)
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == str(MAX_OPEN_FILES)
    settings({MAX_WRITERS_CONFIG_KEY: "7"})
    enable_concurrent_writers(spark)
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "7"
