"""Data quality metrics to monitor across loads: rejections, outages, drift and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    last_day,
    median,
    sequence,
    trunc,
    weekday,
)

from curbline.functions import times
from curbline.operators import profiling, sketches, timeline
from curbline.plans import trips

DRIFT_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "rate_code_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
)

QUANTILE_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def compute_rejection_rates(staged: DataFrame) -> DataFrame:
    """Compute row counts by validation result and the rejection rate per pickup date and vendor."""
    reason = col("reason_flag")
    counts = staged.groupBy(trips.pickup_date(staged), "vendor_id").agg(
        count("*").alias("n_rows"),
        count_if(trips.is_valid()).alias("n_valid"),
        *(
            count_if(reason == rule.label).alias(f"n_{rule.name}")
            for rule in trips.VALIDATION_RULES
        ),
    )
    return counts.withColumn("reject_rate", expr("(n_rows - n_valid) / n_rows"))


def count_rule_overlaps(staged: DataFrame) -> DataFrame:
    """Count rows per vendor and set of failed rules; ``reason_flag`` records only the first."""
    failure_flags = [rule.broken.alias(rule.name) for rule in trips.VALIDATION_RULES]
    return staged.groupBy("vendor_id", *failure_flags, "reason_flag").agg(
        count("*").alias("n_rows")
    )


def find_reporting_gaps(
    labelled: DataFrame, gap_threshold: int = times.HOUR
) -> DataFrame:
    """Find gaps between a vendor's consecutive pickups, valid or not, that suggest an outage."""
    vendor_trips = labelled.filter("vendor_id IS NOT NULL")
    return timeline.find_time_gaps(
        vendor_trips, ["vendor_id"], "pickup_datetime", gap_threshold
    )


def compute_daily_volumes(labelled: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Compare each vendor's daily valid trip count with the month's median for that weekday.

    Every day of a vendor's active months is included, with 0 for days without trips. A day is
    ``unusual`` if it deviates from the median by more than both the relative ``tolerance`` and
    the expected random noise, taken as four times the square root of the median (at least 4).
    """
    month_start = col("month")
    counts = (
        labelled.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id", trips.pickup_date(labelled))
        .agg(count_if(trips.is_valid()).alias("trips"))
        .filter("pickup_date IS NOT NULL")
    )
    daily = (
        counts.groupBy("vendor_id", trunc("pickup_date", "month").alias("month"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(pickup_date, trips))) AS per_day"
            )
        )
        .withColumn(
            "pickup_date", explode(sequence(month_start, last_day(month_start)))
        )
        .selectExpr(
            "vendor_id", "pickup_date", "coalesce(per_day[pickup_date], 0) AS trips"
        )
    )
    weekday_window = Window.partitionBy(
        "vendor_id", trunc("pickup_date", "month"), weekday("pickup_date")
    )
    median_trips = median("trips").over(weekday_window)
    max_deviation = f"greatest({tolerance} * usual_trips, 4 * sqrt(usual_trips), 4)"
    return daily.withColumn("usual_trips", median_trips).withColumn(
        "unusual", expr(f"abs(trips - usual_trips) > {max_deviation}")
    )


def compute_load_drift(old_source: DataFrame, new_source: DataFrame) -> DataFrame:
    """Measure distribution drift in codes, locations and floored fares between two loads."""
    # Very large doubles have no fractional part and would overflow the integer that floor returns.
    floored_fare = expr(
        "IF(abs(fare_amount) < 1e18, double(floor(fare_amount)), fare_amount)"
    )
    old, new = (
        trips.widen_types(trips.standardize(source)).withColumn(
            "fare_amount", floored_fare
        )
        for source in (old_source, new_source)
    )
    return profiling.compute_drift(old, new, DRIFT_COLUMNS)


def estimate_distinct_keys_per_day(standardized: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct key counts, per day and overall.

    Loading the same data twice halves the ratio of keys to rows.
    """
    with_date = trips.with_pickup_date(standardized)
    counts = sketches.approx_distinct_counts(
        with_date, "pickup_date", trips.KEY_COLUMNS
    )
    return counts.selectExpr(
        "IF(overall, 'all', 'day') AS grain", "pickup_date", "n_rows", "approx_keys"
    )


def estimate_zone_quantiles(valid: DataFrame) -> DataFrame:
    """Estimate distance and amount quantiles per pickup zone, for use in setting thresholds."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return sketches.approx_quantiles(
        valid, ["pu_location_id"], QUANTILE_COLUMNS, probabilities
    )


def find_dominant_values(staged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find trip ids and pickup zones with at least ``min_share`` of all rows, e.g. placeholders."""
    monitored_columns = {name: col(name) for name in ("trip_id", "pu_location_id")}
    return sketches.find_frequent_values(staged, monitored_columns, min_share)
