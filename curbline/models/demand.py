"""Pickup demand forecasts per zone, and clustering of zones by hourly demand profile."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, pmod

from curbline.functions import times
from curbline.operators.clustering import kmeans
from curbline.sources.scratch import materialize

_HORIZON_DAYS = 7
# Half-life of the exponential decay used to weight days when estimating baseline volume.
_HALF_LIFE_DAYS = 56

# Days and hours are counted from 1970-01-01, a Thursday; weekdays from Monday as 0.
_FIRST_WEEKDAY = 3
_SATURDAY = 5

# Prior strengths: expected trips needed before a zone's own pattern outweighs the coarser estimate.
_HOUR_PRIOR = 5
_WEEKEND_PRIOR = 20

# Days with less than this fraction of a typical day's trips are treated as missing data.
_MISSING_DAY_THRESHOLD = 0.25


def forecast_week(valid_df: DataFrame, zones: DataFrame, first_day: date) -> DataFrame:
    """Return hourly ``forecast_trips`` and ``actual_trips`` per zone for a week from ``first_day``.

    The forecast uses all trips before that day. It is the citywide baseline volume for the hour
    of the week times the zone's share. Hourly counts per zone are sparse, so the zone's overall
    share is adjusted with shrinkage: first by hour of day, then by slot, which distinguishes
    weekday hours (0 to 23) from weekend hours (24 to 47).
    """
    start_day = (first_day - date(1970, 1, 1)).days
    counts = materialize(_count_hourly_trips(valid_df, start_day + _HORIZON_DAYS))
    history = counts.filter(col("hour") < 24 * start_day)
    hourly_totals = dict(history.groupBy("hour").sum("trips").collect())
    days = np.array(sorted({hour // 24 for hour in hourly_totals} | {start_day - 1}))
    city_counts = np.array(
        [[hourly_totals.get(24 * day + hour, 0) for hour in range(24)] for day in days],
        float,
    )

    is_weekend = pmod(times.floor_div("hour", 24) + _FIRST_WEEKDAY, lit(7)) >= _SATURDAY
    slot = pmod("hour", lit(24)) + 24 * is_weekend.cast("int")
    slot_counts = history.groupBy("location_id", slot.alias("slot")).agg(
        F.sum("trips").alias("trips")
    )
    zone_hours = (
        zones.select("location_id")
        .join(
            _collect_slot_arrays(slot_counts, "location_id", slots=48),
            "location_id",
            "left",
        )
        .select("*", inline(_build_calendar_features(city_counts, days, start_day)))
    )
    share = col("trips") / max(city_counts.sum(), 1.0)
    trips_in_hour = expr("per_slot[slot % 24] + per_slot[slot % 24 + 24]")
    share = _adjust_share(share, trips_in_hour, col("city_in_hour"), _HOUR_PRIOR)
    share = _adjust_share(
        share, expr("per_slot[slot]"), col("city_in_slot"), _WEEKEND_PRIOR
    )
    forecast = zone_hours.select(
        "location_id", "hour", (share * col("volume")).alias("forecast")
    )
    return forecast.join(counts, ["location_id", "hour"], "left").select(
        "location_id",
        times.from_micros(col("hour") * times.HOUR).alias("hour_start"),
        coalesce("trips", lit(0)).alias("actual_trips"),
        coalesce("forecast", lit(0.0)).alias("forecast_trips"),
    )


def cluster_zones_by_hourly_profile(
    valid_df: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their hourly trip distribution, weighting zones by trip count."""
    hourly_counts = (
        valid_df.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", F.hour("pickup_datetime").alias("slot"))
        .agg(count("*").alias("trips"))
    )
    profiles = _collect_slot_arrays(hourly_counts, "pu_location_id", slots=24).select(
        "pu_location_id", "trips", expr("transform(per_slot, n -> n / trips) AS shares")
    )
    return kmeans(materialize(profiles), "shares", "trips", num_clusters).drop("shares")


def _count_hourly_trips(valid_df: DataFrame, end_day: int) -> DataFrame:
    hour = times.floor_div(times.epoch_micros("pickup_datetime"), times.HOUR)
    return (
        valid_df.groupBy(col("pu_location_id").alias("location_id"), hour.alias("hour"))
        .agg(count("*").alias("trips"))
        .filter(col("hour") < 24 * end_day)
    )


def _collect_slot_arrays(counts: DataFrame, zone_col: str, slots: int) -> DataFrame:
    """Aggregate (zone, slot) counts into total ``trips`` and a dense ``per_slot`` array per zone."""
    per_zone = counts.groupBy(zone_col).agg(
        F.sum("trips").alias("trips"),
        expr("map_from_entries(collect_list(struct(int(slot), trips))) AS seen"),
    )
    dense_sql = f"transform(sequence(0, {slots - 1}), slot -> coalesce(try_element_at(seen, slot), 0))"
    return per_zone.select(zone_col, "trips", expr(dense_sql).alias("per_slot"))


def _adjust_share(
    share: Column, zone_trips: Column, city_trips: Column, prior: int
) -> Column:
    """Scale ``share`` by the observed-to-expected trip ratio, shrunk toward 1 for small counts."""
    return share * (zone_trips + prior) / (share * city_trips + prior)


def _recency_weighted_median(totals: np.ndarray, days: np.ndarray) -> float:
    """Return the interpolated weighted median of ``totals``, giving recent days more weight."""
    order = np.argsort(totals)
    weights = 0.5 ** ((days.max() - days[order]) / _HALF_LIFE_DAYS)
    return np.interp(weights.sum() / 2, np.cumsum(weights) - weights / 2, totals[order])


def _build_calendar_features(
    city_counts: np.ndarray, days: np.ndarray, start_day: int
) -> Column:
    """Build the expected citywide ``volume`` and historical trip counts for each forecast hour.

    ``city_counts`` holds hourly trip counts for the ``days`` before ``start_day``. A day's volume
    is the recency-weighted median for its day of the week, which is robust to occasional outages.
    """
    weekdays = (days + _FIRST_WEEKDAY) % 7
    daily_totals = city_counts.sum(axis=1)
    typical_total = (daily_totals**2).sum() / max(daily_totals.sum(), 1)
    has_data = daily_totals >= _MISSING_DAY_THRESHOLD * typical_total
    per_day_type = np.array(
        [
            city_counts[(weekdays >= _SATURDAY) == day_type].sum(axis=0)
            for day_type in (0, 1)
        ]
    )
    per_hour = per_day_type.sum(axis=0)
    hour_structs = []
    for day in range(start_day, start_day + _HORIZON_DAYS):
        weekday = (day + _FIRST_WEEKDAY) % 7
        day_type, same_weekday = int(weekday >= _SATURDAY), has_data & (
            weekdays == weekday
        )
        profile = per_day_type[day_type] + 24 * _WEEKEND_PRIOR * per_hour / max(
            per_hour.sum(), 1
        )
        day_mask = same_weekday if same_weekday.any() else has_data
        volumes = (
            _recency_weighted_median(daily_totals[day_mask], days[day_mask])
            * profile
            / max(profile.sum(), 1)
        )
        hour_structs += [
            f"struct({24 * day + h}L AS hour, {24 * day_type + h} AS slot,"
            f" {volumes[h]:.17g}D AS volume,"
            f" {per_hour[h]:.0f}D AS city_in_hour, {per_day_type[day_type, h]:.0f}D AS city_in_slot)"
            for h in range(24)
        ]
    return expr(f"array({', '.join(hour_structs)})")
