"""The trip model: schema, key, validation rules and the three bronze tables derived from them.

    source --stage--> staged --+--clean-----> valid trips with exact types
                               +--rejected--> invalid rows, as staged

A source is a landed file, with timestamps, or the raw table, with epoch nanoseconds. Every step
is a projection or a filter, so none shuffles and all of them also work on streams.

Reports that read a source directly use the cheapest transform that provides what they need:

    transform          rows    times       numbers    adds
    standardize        all     unchanged   unchanged  nothing
    stage              all     nanosecond  unchanged  trip_id, reason_flag
    labelled           all     timestamp   unchanged  trip_id, reason_flag
    valid              valid   timestamp   unchanged  trip_id
    clean_from_source  valid   timestamp   exact      trip_id
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from curbline.functions import times
from curbline.functions.casts import to_decimal
from curbline.functions.keys import surrogate_key
from curbline.functions.lists import concat_matching_names
from curbline.functions.rules import VALID, Rule, first_failed_rule, passes_all_rules
from curbline.operators import columns


class Field(NamedTuple):
    source_name: str
    name: str
    source_type: DataType
    clean_type: DataType


WHOLE = LongType()
REAL = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
MILES = DecimalType(10, 4)
MONEY = DecimalType(10, 2)

# The trip columns in the order of the published files.
FIELDS = (
    Field("VendorID", "vendor_id", WHOLE, WHOLE),
    Field("tpep_pickup_datetime", "pickup_datetime", TIME, TIME),
    Field("tpep_dropoff_datetime", "dropoff_datetime", TIME, TIME),
    Field("passenger_count", "passenger_count", REAL, WHOLE),
    Field("trip_distance", "trip_distance", REAL, MILES),
    Field("RatecodeID", "rate_code_id", REAL, WHOLE),
    Field("store_and_fwd_flag", "store_and_fwd_flag", TEXT, TEXT),
    Field("PULocationID", "pu_location_id", WHOLE, WHOLE),
    Field("DOLocationID", "do_location_id", WHOLE, WHOLE),
    Field("payment_type", "payment_type", WHOLE, WHOLE),
    Field("fare_amount", "fare_amount", REAL, MONEY),
    Field("extra", "extra", REAL, MONEY),
    Field("mta_tax", "mta_tax", REAL, MONEY),
    Field("tip_amount", "tip_amount", REAL, MONEY),
    Field("tolls_amount", "tolls_amount", REAL, MONEY),
    Field("improvement_surcharge", "improvement_surcharge", REAL, MONEY),
    Field("total_amount", "total_amount", REAL, MONEY),
    Field("congestion_surcharge", "congestion_surcharge", REAL, MONEY),
    Field("airport_fee", "airport_fee", REAL, MONEY),
)

# The natural key of a trip, in the order used to build its surrogate key.
KEY_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "total_amount",
    "pu_location_id",
    "do_location_id",
    "store_and_fwd_flag",
)

# Order matters: a row is labelled with the first rule that it fails.
VALIDATION_RULES = (
    Rule("no_pickup", "Invalid pickup_datetime", "pickup_datetime IS NOT NULL"),
    Rule("no_dropoff", "Invalid dropoff_datetime", "dropoff_datetime IS NOT NULL"),
    Rule("bad_distance", "Invalid trip_distance", "trip_distance > 0"),
)

RAW_TABLE = "yellow_taxi_trips_raw"
STAGED_TABLE = "stg_taxi_trips"
CLEAN_TABLE = "stg_taxi_trips_clean"
REJECTED_TABLE = "stg_taxi_trips_rejected"

REASONS = (VALID, *(rule.label for rule in VALIDATION_RULES))
TRIP_COLUMNS = tuple(field.name for field in FIELDS)
TIME_COLUMNS = tuple(field.name for field in FIELDS if field.clean_type == TIME)
CHARGE_COLUMNS = tuple(
    f.name for f in FIELDS if f.clean_type == MONEY and f.name != "total_amount"
)
ROUTE_COLUMNS = ("pu_location_id", "do_location_id")
# Columns that can differ within a trip id. String keys can, as one may equal the null placeholder.
VARYING_COLUMNS = tuple(
    f.name for f in FIELDS if f.name not in KEY_COLUMNS or f.clean_type == TEXT
)
STAGED_COLUMNS = ("trip_id", *TRIP_COLUMNS, "reason_flag")
SOURCE_TO_STAGED_NAMES = {field.source_name: field.name for field in FIELDS}
CLEAN_TYPES = {field.name: field.clean_type for field in FIELDS}
FILE_SCHEMA = StructType([StructField(f.source_name, f.source_type) for f in FIELDS])


def standardize(source: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rename trip columns to their staged names, replace NaN with null, keep ``carry`` columns."""
    column_mapping = SOURCE_TO_STAGED_NAMES | {name: name for name in carry}
    return columns.strip_time_zones(
        columns.nan_to_null(columns.rename_columns(source, column_mapping))
    )


def stage(
    source: DataFrame, carry: Sequence[str] = (), *, widen: bool = False
) -> DataFrame:
    """Stage every row with ``trip_id``, nanosecond times and ``reason_flag``. Duplicates are kept.

    Source types are preserved by default. With ``widen``, columns are cast to the ``FILE_SCHEMA``
    types so that files with schema drift can share a table.
    """
    df = columns.timestamps_to_epoch_nanos(standardize(source, carry), TIME_COLUMNS)
    if widen:
        df = widen_types(df)
    return _with_id_and_reason(df, carry)


def widen_types(df: DataFrame) -> DataFrame:
    """Cast the non-time columns of standardized or staged trips to their declared source types."""
    return columns.cast_columns(
        df,
        {
            field.name: field.source_type
            for field in FIELDS
            if field.source_type != TIME
        },
    )


def labelled(source: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Like ``stage``, but with times as timestamps, for reports that read a source directly."""
    return with_timestamps(_with_id_and_reason(standardize(source, carry), carry))


def valid(source: DataFrame) -> DataFrame:
    """Return the valid trips of a source, with ``trip_id``, timestamps and unrounded numbers."""
    df = standardize(source).filter(passes_rules())
    return with_timestamps(df.select(trip_id(df), *TRIP_COLUMNS))


def clean(staged: DataFrame) -> DataFrame:
    """Return the valid staged trips, cast to the clean types."""
    return _clean(staged, is_valid())


def clean_from_source(source: DataFrame) -> DataFrame:
    """Compute ``clean(stage(source))`` without round-tripping timestamps through nanoseconds.

    A value that overflows its clean type only fails queries that use its column.
    """
    df = standardize(source)
    return _clean(df.select(trip_id(df), "*"), passes_rules())


def keep_valid(staged: DataFrame) -> DataFrame:
    return staged.filter(is_valid())


def rejected(staged: DataFrame) -> DataFrame:
    """Return the rows that fail validation, exactly as staged."""
    return staged.filter(~is_valid()).select(*STAGED_COLUMNS)


def drop_null_locations(df: DataFrame) -> DataFrame:
    return df.filter("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")


def split_uncastable(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid trips into those cast to the clean types and those that would overflow them.

    Uncastable rows stay as staged and list the overflowing columns in ``failed_columns``.
    """
    overflow_conditions = columns.build_overflow_conditions(staged, CLEAN_TYPES)
    has_overflow = greatest(*overflow_conditions.values())
    castable = keep_valid(staged).filter(~has_overflow).select("trip_id", *TRIP_COLUMNS)
    uncastable = keep_valid(staged).filter(has_overflow).select(*STAGED_COLUMNS)
    return (
        columns.cast_columns(castable, CLEAN_TYPES, strict=False),
        uncastable.withColumn(
            "failed_columns", concat_matching_names(overflow_conditions)
        ),
    )


def overflows_clean_types(staged: DataFrame) -> Column:
    """Return whether a staged row is a valid trip that overflows the clean types."""
    return is_valid() & greatest(
        *columns.build_overflow_conditions(staged, CLEAN_TYPES).values()
    )


def trip_id(df: DataFrame) -> Column:
    """Build the surrogate key of standardized trips, identical for timestamps and epoch nanos."""
    key_parts = [
        times.epoch_nanos(name) if df.schema[name].dataType == TIME else name
        for name in KEY_COLUMNS
    ]
    return surrogate_key(key_parts).alias("trip_id")


def passes_rules() -> Column:
    """Return whether a trip is valid by evaluating the validation rules on its values."""
    return passes_all_rules(VALIDATION_RULES)


def is_valid() -> Column:
    """Return whether a trip is valid according to its ``reason_flag``."""
    return col("reason_flag") == VALID


def valid_total() -> Column:
    """Return a staged row's total as an exact decimal if the trip is valid, otherwise null."""
    return when(is_valid(), to_decimal("total_amount", MONEY.precision, MONEY.scale))


def with_timestamps(df: DataFrame) -> DataFrame:
    return columns.cast_columns(df, dict.fromkeys(TIME_COLUMNS, TIME))


def pickup_date(df: DataFrame) -> Column:
    """Derive the pickup date from either a timestamp or epoch nanoseconds."""
    if df.schema["pickup_datetime"].dataType == TIME:
        return col("pickup_datetime").cast("date").alias("pickup_date")
    return times.epoch_nanos_to_date("pickup_datetime").alias("pickup_date")


def with_pickup_date(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_date", pickup_date(df))


def duration_seconds() -> Column:
    return times.seconds_between("pickup_datetime", "dropoff_datetime")


def _with_id_and_reason(df: DataFrame, carry: Sequence[str]) -> DataFrame:
    reason = first_failed_rule(VALIDATION_RULES).alias("reason_flag")
    return df.select(trip_id(df), *TRIP_COLUMNS, reason, *carry)


def _clean(df: DataFrame, condition: Column) -> DataFrame:
    return columns.cast_where(df, condition, CLEAN_TYPES).select(
        "trip_id", *TRIP_COLUMNS
    )
