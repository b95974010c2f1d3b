"""Data quality checks and audits for ingested files. These queries do not write any tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import checks, profiling
from curbline.plans import conversions, monitors, repeats, trips, violations
from curbline.queries.inputs import (
    EARLIER_LOAD,
    MONTH,
    MONTH_START,
    NEXT_MONTH,
    ZONES,
    Inputs,
)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip IDs that would fail the uniqueness check in each bronze table."""
    return repeats.find_duplicate_keys(Inputs(spark, folder).staged())


def check_not_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows with a null passenger count."""
    return checks.find_null_rows(Inputs(spark, folder).staged(), "passenger_count")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report the undocumented vendors, payment types and flags found in the staged rows."""
    return violations.find_unexpected_codes(Inputs(spark, folder).staged())


def check_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location IDs that are referenced by trips but missing from the zone table."""
    inputs = Inputs(spark, folder)
    return violations.find_unknown_locations(inputs.labelled(), inputs.read(ZONES))


def check_totals_add_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean trips whose billed total does not match the sum of their charges."""
    return violations.find_total_mismatches(Inputs(spark, folder).clean())


def cast_overflow_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values in the next month's file that would overflow the clean column types."""
    return conversions.find_overflow_values(Inputs(spark, folder).valid(NEXT_MONTH))


def cast_rounding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values that change when cast to the clean types, per column."""
    return conversions.audit_rounding(Inputs(spark, folder).staged(EARLIER_LOAD))


def convert_mixed_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw table's epoch values, inferring each value's unit from its magnitude."""
    return conversions.infer_epoch_units(Inputs(spark, folder).read(EARLIER_LOAD))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the month's file: missing values, distinct values and range."""
    return profiling.profile(Inputs(spark, folder).read(MONTH))


def daily_rejection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rejection rates per vendor and day, broken down by validation rule."""
    return monitors.compute_rejection_rates(Inputs(spark, folder).labelled())


def rule_overlap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by the full set of rules they fail, not just the first failed rule."""
    return monitors.count_rule_overlaps(Inputs(spark, folder).labelled())


def explain_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each duplicate trip ID has identical rows, and which columns conflict."""
    return repeats.explain_duplicate_trips(Inputs(spark, folder).read(MONTH))


def flag_implausible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Flag valid trips with reversed times, negative fares, no riders or out-of-month pickups."""
    return violations.find_implausible_trips(Inputs(spark, folder).valid(), MONTH_START)


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Match refunds to the charges they reverse, keeping unmatched refunds."""
    return repeats.refunds(Inputs(spark, folder).clean())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group resent trips that got new IDs because their timestamps differ by a few seconds."""
    return repeats.find_near_duplicate_groups(Inputs(spark, folder).valid())


def fare_outliers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean trips whose fare is an outlier for their route."""
    return violations.find_fare_outliers(Inputs(spark, folder).clean())


def vendor_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps of more than an hour in which a vendor reported no pickups."""
    return monitors.find_reporting_gaps(Inputs(spark, folder).labelled())


def drift_between_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-column drift between the month's file and the raw table it would replace."""
    inputs = Inputs(spark, folder)
    return monitors.compute_load_drift(inputs.read(EARLIER_LOAD), inputs.read(MONTH))


def detect_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns added, dropped, retyped or spelled differently in next month's file."""
    inputs = Inputs(spark, folder)
    return profiling.diff_schemas(inputs.read(MONTH), inputs.read(NEXT_MONTH))


def check_daily_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid trips per vendor and day, flagging outliers relative to the same weekday."""
    return monitors.compute_daily_volumes(Inputs(spark, folder).labelled())


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row and approximate distinct key counts, daily and overall, to spot double loads."""
    return monitors.estimate_distinct_keys_per_day(
        trips.standardize(Inputs(spark, folder).read(MONTH))
    )


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of distances and amounts per pickup zone."""
    return monitors.estimate_zone_quantiles(Inputs(spark, folder).valid())


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip IDs and pickup zones that account for at least 0.1% of all rows."""
    return monitors.find_dominant_values(Inputs(spark, folder).staged())


def sample_rows_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 100 rows per vendor and validation result."""
    return violations.inspection_sample(Inputs(spark, folder).labelled())
