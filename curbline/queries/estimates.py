"""Queries that train models on the month's trips and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.models import anomalies, demand, durations, fares
from curbline.plans import trips
from curbline.queries.inputs import LAST_WEEK_START, MONTH, NEXT_MONTH, ZONES, Inputs


def learn_expected_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the month's trips and predict the fare of each valid trip in the next month."""
    inputs = Inputs(spark, folder)
    predictions_df = fares.with_expected_fare(
        inputs.valid(MONTH), inputs.valid(NEXT_MONTH)
    )
    return predictions_df.select(
        *trips.TIME_COLUMNS,
        *trips.ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        "expected_fare",
    )


def estimate_missing_dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the estimated and, if known, actual duration of each started trip next month."""
    inputs = Inputs(spark, folder)
    started_df = inputs.labelled(NEXT_MONTH).filter(
        "pickup_datetime IS NOT NULL AND trip_distance > 0"
    )
    return durations.with_estimated_duration(inputs.valid(MONTH), started_df).select(
        "pickup_datetime",
        *trips.ROUTE_COLUMNS,
        "trip_distance",
        trips.duration_seconds().alias("actual_seconds"),
        "estimated_seconds",
    )


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone, holding out the month's last week."""
    inputs = Inputs(spark, folder)
    return demand.forecast_week(inputs.valid(), inputs.read(ZONES), LAST_WEEK_START)


def cluster_zones_by_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return demand.cluster_zones_by_hourly_profile(Inputs(spark, folder).valid())


def score_trip_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid trip with its anomaly score and the main contributing factor."""
    return anomalies.with_anomaly_score(Inputs(spark, folder).valid()).select(
        "trip_id",
        *trips.TIME_COLUMNS,
        *trips.ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "main_cause",
    )
