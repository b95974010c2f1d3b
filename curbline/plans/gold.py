"""The gold layer: aggregates of clean trips for analysts.

Trips are always aggregated first, so lookup joins and window functions run on data whose size
depends on the number of dates and zones, not on the trip volume of a zone or vendor.

Functions that accept ``totals``, the output of ``build_pickup_totals`` for the same clean trips,
read it instead of ``clean`` when it is provided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from curbline.functions import times
from curbline.operators import graph, timeline
from curbline.operators.ordered import quantile_rank, get_values_at_ranks
from curbline.plans import trips
from curbline.plans.silver import with_payment_label, with_zone

_SUM_COLUMNS = {
    "miles": "trip_distance",
    "fares": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "revenue": "total_amount",
}


def build_pickup_totals(clean: DataFrame) -> DataFrame:
    """Aggregate trips, miles and amounts by day, vendor, pickup zone and payment type.

    ``tippable`` is also a grouping key; it marks the trips that count toward the tip rate.
    """
    group_keys = [
        "pickup_date",
        "vendor_id",
        "pu_location_id",
        "payment_type",
        "tippable",
    ]
    return _resolve_totals(clean).groupBy(group_keys).agg(*_sum_aggregates())


def daily_revenue(clean: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Aggregate trips, miles and exact amounts by day and vendor, with month-to-date revenue."""
    daily = (
        _resolve_totals(clean, totals)
        .groupBy("pickup_date", "vendor_id")
        .agg(*_sum_aggregates())
    )
    month_window = Window.partitionBy(
        "vendor_id", trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    return daily.withColumn("revenue_to_date", F.sum("revenue").over(month_window))


def revenue_rollup(
    clean: DataFrame, zones: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Roll up trips and revenue to pickup zone, borough and city level, labelled by ``grain``."""
    per_zone = (
        _resolve_totals(clean, totals)
        .groupBy("pu_location_id")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    )
    rolled_up = (
        with_zone(per_zone, zones, "pu_location_id", borough="borough")
        .rollup("borough", "pu_location_id")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END"
            ).alias("grain"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )
    return rolled_up.select("grain", "borough", "pu_location_id", "trips", "revenue")


def payment_mix(
    clean: DataFrame,
    zones: DataFrame,
    codes: DataFrame,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute each payment type's share of a borough's pickups and its tip-to-fare ratio."""
    per_zone = (
        _resolve_totals(clean, totals)
        .groupBy("pu_location_id", "payment_type")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(when(col("tippable"), col("tips"))).alias("tips"),
            F.sum(when(col("tippable"), col("fares"))).alias("fares"),
        )
    )
    per_borough = (
        with_zone(per_zone, zones, "pu_location_id", borough="borough")
        .groupBy("borough", "payment_type")
        .agg(
            F.sum("trips").alias("trips"),
            expr("double(sum(tips)) / sum(fares) AS tip_rate"),
        )
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("borough"))
    return with_payment_label(per_borough, codes).select(
        "borough",
        "payment_type",
        "payment_label",
        "trips",
        share.alias("trip_share"),
        "tip_rate",
    )


def route_stats(clean: DataFrame) -> DataFrame:
    """Compute the trip count, exact median and p90 duration, and mean fare per route."""
    eligible_trips = trips.drop_null_locations(clean).filter(
        "dropoff_datetime > pickup_datetime"
    )
    stats = get_values_at_ranks(
        eligible_trips.withColumn("seconds", trips.duration_seconds()),
        trips.ROUTE_COLUMNS,
        "seconds",
        ranks={
            "median_seconds": quantile_rank(1, 2),
            "p90_seconds": quantile_rank(9, 10),
        },
        sums={
            "fares": col("fare_amount"),
            "n_fares": expr("bigint(fare_amount IS NOT NULL)"),
        },
    )
    return stats.selectExpr(
        *trips.ROUTE_COLUMNS,
        "n AS trips",
        "median_seconds",
        "p90_seconds",
        "try_divide(double(fares), n_fares) AS mean_fare",
    )


def top_routes(clean: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` routes by trip count, breaking ties by lowest location ids."""
    counts = (
        trips.drop_null_locations(clean)
        .groupBy(trips.pickup_date(clean), *trips.ROUTE_COLUMNS)
        .agg(count("*").alias("trips"))
    )
    rank_window = Window.partitionBy("pickup_date").orderBy(
        desc("trips"), *trips.ROUTE_COLUMNS
    )
    top_routes = counts.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    enriched = with_zone(top_routes, zones, "pu_location_id", pu_zone="zone_name")
    enriched = with_zone(enriched, zones, "do_location_id", do_zone="zone_name")
    return enriched.select(
        "pickup_date", "place", *trips.ROUTE_COLUMNS, "pu_zone", "do_zone", "trips"
    )


def zone_hourly_flow(clean: DataFrame) -> DataFrame:
    """Count pickups, dropoffs and net inflow per location and clock hour."""
    endpoints = [
        struct(
            col(location_col).alias("location_id"),
            times.floor_div(times.epoch_micros(time_col), times.HOUR).alias("hour"),
            lit(time_col == "pickup_datetime").alias("is_pickup"),
        )
        for location_col, time_col in zip(trips.ROUTE_COLUMNS, trips.TIME_COLUMNS)
    ]
    counts = (
        clean.select(inline(array(*endpoints)))
        .filter("location_id IS NOT NULL")
        .groupBy("location_id", "hour")
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("count_if(NOT is_pickup) AS dropoffs"),
        )
    )
    return counts.select(
        "location_id",
        times.from_micros(col("hour") * times.HOUR).alias("hour_start"),
        "pickups",
        "dropoffs",
        expr("dropoffs - pickups AS net_inflow"),
    )


def zone_weekly_trend(clean: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Compute daily trips per zone, with a rolling 7-day total and week-over-week growth."""
    daily = (
        _resolve_totals(clean, totals)
        .filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", "pickup_date")
        .agg(F.sum("trips").alias("trips"))
    )
    zone_window = Window.partitionBy("pu_location_id").orderBy(unix_date("pickup_date"))
    trips_week_ago = F.sum("trips").over(zone_window.rangeBetween(-7, -7))
    trend = daily.withColumns(
        {
            "trips_7d": F.sum("trips").over(zone_window.rangeBetween(-6, 0)),
            "trips_week_ago": coalesce(trips_week_ago, lit(0)),
        }
    )
    growth = expr("try_divide(trips - trips_week_ago, trips_week_ago)")
    return trend.withColumn("growth", growth)


def peak_fleet(clean: DataFrame) -> DataFrame:
    """Return each vendor's daily peak of concurrent trips, measured at pickups, and its time."""
    peaks = timeline.compute_daily_peak_concurrency(
        clean, ["vendor_id"], *trips.TIME_COLUMNS
    )
    return peaks.selectExpr(
        "vendor_id",
        "date AS pickup_date",
        "starts AS trips",
        "peak AS peak_trips",
        "peak_at",
    )


def build_zone_flow_rank(clean: DataFrame) -> DataFrame:
    """Score locations by PageRank on the trip graph to show where the fleet tends to end up."""
    edges = (
        trips.drop_null_locations(clean)
        .groupBy(col("pu_location_id").alias("src"), col("do_location_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )
    return graph.page_rank(edges).selectExpr(
        "node AS location_id",
        "weight_out AS trips_out",
        "weight_in AS trips_in",
        "score",
    )


def _resolve_totals(clean: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return ``totals`` if provided, otherwise project each clean trip to the totals columns."""
    if totals is not None:
        return totals
    return clean.select(
        trips.pickup_date(clean),
        "vendor_id",
        "pu_location_id",
        "payment_type",
        expr("(tip_amount IS NOT NULL AND fare_amount > 0) IS TRUE AS tippable"),
        lit(1).alias("trips"),
        *(col(column).alias(name) for name, column in _SUM_COLUMNS.items()),
    )


def _sum_aggregates() -> list[Column]:
    """Return sum expressions with the same output types for trips and pre-aggregated totals."""
    amounts = [
        F.sum(name).cast(f"decimal(20,{trips.CLEAN_TYPES[column].scale})").alias(name)
        for name, column in _SUM_COLUMNS.items()
    ]
    return [F.sum("trips").alias("trips"), *amounts]
