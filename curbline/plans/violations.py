"""Data quality checks that list suspicious rows and values for manual review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    trunc,
)

from curbline.operators import checks, sampling
from curbline.operators.joins import look_up, union_all
from curbline.operators.ordered import quantile_rank, get_values_at_ranks
from curbline.plans import trips
from curbline.sources.scratch import materialize

# The documented values of the coded columns.
ACCEPTED_CODES = {
    "vendor_id": (1, 2),
    "payment_type": (1, 2, 3, 4),
    "store_and_fwd_flag": ("Y", "N"),
}


def find_unexpected_codes(staged: DataFrame) -> DataFrame:
    """Return each undocumented value of a coded column as a string, with its row count."""
    return union_all(
        [
            checks.find_unexpected_values(staged, column, accepted).select(
                lit(column).alias("column_name"),
                col("value").cast("string"),
                "n_records",
            )
            for column, accepted in ACCEPTED_CODES.items()
        ]
    )


def find_unknown_locations(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff location ids missing from the zone table, with row counts."""
    endpoints = [
        struct(lit(column).alias("column_name"), col(column).alias("location_id"))
        for column in trips.ROUTE_COLUMNS
    ]
    location_counts = (
        staged.select(trips.is_valid().alias("valid"), inline(array(*endpoints)))
        .filter("location_id IS NOT NULL")
        .groupBy("column_name", "location_id")
        .agg(count("*").alias("n_records"), count_if("valid").alias("n_valid"))
    )
    return location_counts.join(zones, "location_id", "anti").select(
        location_counts.columns
    )


def find_total_mismatches(clean: DataFrame) -> DataFrame:
    """Find trips whose total is null or differs from the exact sum of their charges."""
    charges_sql = " + ".join(f"coalesce({name}, 0.00)" for name in trips.CHARGE_COLUMNS)
    with_charges = clean.withColumn("charges", expr(charges_sql).cast("decimal(12,2)"))
    # Avoid a filter: Spark would push it below any casts that build ``clean`` and run them twice.
    mismatch_sql = (
        "IF(total_amount <=> charges, NULL, array(struct(total_amount, charges)))"
    )
    mismatches = with_charges.selectExpr("trip_id", f"inline({mismatch_sql})")
    return mismatches.withColumn("difference", col("total_amount") - col("charges"))


def find_implausible_trips(valid: DataFrame, month: date) -> DataFrame:
    """Find valid trips that fail plausibility checks for a file's month, with a flag per check."""
    pickup_month = trunc(trips.pickup_date(valid), "month")
    flags: dict[str, Column] = {
        "ends_before_start": expr("dropoff_datetime < pickup_datetime"),
        "negative_fare": expr("(fare_amount < 0) IS TRUE"),
        "no_passengers": expr("(passenger_count <= 0) IS TRUE"),
        "outside_month": pickup_month != lit(month.replace(day=1)),
    }
    flagged = valid.select(
        "trip_id", *(flag.alias(name) for name, flag in flags.items())
    )
    return flagged.filter(" OR ".join(flags))


def find_fare_outliers(clean: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find trips whose fare is more than ``iqr_multiplier`` IQRs outside the route's quartiles."""
    paid_trips = trips.drop_null_locations(clean).filter("fare_amount > 0")
    paid_trips = paid_trips.select(
        *trips.ROUTE_COLUMNS, "pickup_datetime", "fare_amount"
    )
    ranks = {"q1": quantile_rank(1, 4), "q3": quantile_rank(3, 4)}
    quartiles = get_values_at_ranks(
        paid_trips, trips.ROUTE_COLUMNS, "fare_amount", ranks
    )
    margin = f"{iqr_multiplier} * (q3 - q1)"
    return (
        look_up(paid_trips, materialize(quartiles), trips.ROUTE_COLUMNS, "inner")
        .filter(f"fare_amount NOT BETWEEN q1 - {margin} AND q3 + {margin}")
        .selectExpr(*paid_trips.columns, "q1", "q3", "n AS route_trips")
    )


def inspection_sample(labelled: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Draw a reproducible, fixed-size sample per vendor and validation result for manual review."""
    group_keys = ["vendor_id", "reason_flag"]
    display_columns = [
        *trips.TIME_COLUMNS,
        *trips.ROUTE_COLUMNS,
        "trip_distance",
        "total_amount",
    ]
    sample = sampling.sample_per_group(
        labelled.select(*group_keys, *display_columns), group_keys, size, seed
    )
    return sample.select(*group_keys, "group_rows", *display_columns)
