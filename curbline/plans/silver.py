"""The silver layer: clean trips enriched from the zone and code lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.plans import trips


def with_zone(
    df: DataFrame, zones: DataFrame, location_col: str, **aliases: str
) -> DataFrame:
    """Left join zone columns, given as ``alias="zone column"``; unknown locations get nulls."""
    zone_columns = [col(column).alias(name) for name, column in aliases.items()]
    return df.join(
        zones.select(col("location_id").alias(location_col), *zone_columns),
        location_col,
        "left",
    )


def with_payment_label(df: DataFrame, codes: DataFrame) -> DataFrame:
    labels = codes.filter("code_set = 'payment_type'").selectExpr(
        "code_value AS payment_type", "code_label AS payment_label"
    )
    return df.join(labels, "payment_type", "left")


def enriched_trips(clean: DataFrame, zones: DataFrame, codes: DataFrame) -> DataFrame:
    """Enrich clean trips with zone names, payment label, duration and speed."""
    enriched = with_zone(
        clean, zones, "pu_location_id", pu_borough="borough", pu_zone="zone_name"
    )
    enriched = with_zone(
        enriched, zones, "do_location_id", do_borough="borough", do_zone="zone_name"
    )
    enriched = with_payment_label(enriched, codes)
    speed = "IF(duration_seconds > 0, double(trip_distance * 3600) / duration_seconds, NULL)"
    return enriched.withColumn("duration_seconds", trips.duration_seconds()).selectExpr(
        "trip_id",
        "pickup_datetime",
        "pu_borough",
        "pu_zone",
        "do_borough",
        "do_zone",
        "payment_label",
        "trip_distance",
        "total_amount",
        "duration_seconds",
        f"{speed} AS speed_mph",
    )
