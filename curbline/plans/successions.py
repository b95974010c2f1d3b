"""As-of joins that match each trip or delivery to the preceding or following event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbline.functions import times
from curbline.operators.as_of import as_of_join
from curbline.plans import trips
from curbline.plans.feed import DELIVERY_ORDER
from curbline.sources.scratch import materialize


def compute_time_to_correction(feed: DataFrame) -> DataFrame:
    """Join each distinct rejected delivery to its trip's first valid delivery at or after it.

    The wait times indicate how long to retain rejected trips for replay. Uncorrected deliveries
    get nulls.
    """
    labelled = trips.labelled(feed, carry=DELIVERY_ORDER)
    deliveries = materialize(labelled.select("trip_id", "reason_flag", *DELIVERY_ORDER))
    rejected = deliveries.filter(~trips.is_valid()).distinct()
    corrections = deliveries.filter(trips.is_valid()).selectExpr(
        "trip_id", "delivery_id AS mended_by", "received_at AS mended_at"
    )
    joined = as_of_join(
        rejected, corrections, ["trip_id"], "received_at", "mended_at", forward=True
    )
    return joined.withColumn(
        "wait_seconds", times.seconds_between("received_at", "mended_at")
    )


def join_previous_dropoffs(clean: DataFrame, tolerance: int = times.HOUR) -> DataFrame:
    """Join each clean trip to its vendor's most recent dropoff in the pickup zone.

    ``idle_seconds`` is a lower bound on the wait of any cab already in the zone. Trips with no
    such dropoff within ``tolerance`` microseconds get nulls: the cab waited longer or arrived
    empty. Only trips with a positive duration count as dropoffs, so no trip matches itself.
    """
    endpoint_columns = [
        "pu_location_id",
        "pickup_datetime",
        "do_location_id",
        "dropoff_datetime",
    ]
    endpoints = materialize(clean.select("trip_id", "vendor_id", *endpoint_columns))
    pickups = endpoints.drop("do_location_id", "dropoff_datetime")
    dropoffs = endpoints.filter("dropoff_datetime > pickup_datetime").selectExpr(
        "vendor_id",
        "do_location_id AS pu_location_id",
        "trip_id AS previous_trip_id",
        "dropoff_datetime AS previous_dropoff",
    )
    join_keys = ["vendor_id", "pu_location_id"]
    joined = as_of_join(
        pickups,
        dropoffs,
        join_keys,
        "pickup_datetime",
        "previous_dropoff",
        within=tolerance,
    )
    idle_seconds = times.seconds_between("previous_dropoff", "pickup_datetime")
    return joined.withColumn("idle_seconds", idle_seconds)
