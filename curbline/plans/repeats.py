"""Duplicate trip detection: exact duplicates, conflicting versions, resends and refunds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from curbline.functions import times
from curbline.functions.keys import NULL_PLACEHOLDER, fingerprint
from curbline.operators import proximity, versions
from curbline.operators.joins import look_up
from curbline.plans import trips
from curbline.sources.scratch import materialize

RESEND_TOLERANCE = 5 * times.SECOND


def count_duplicate_keys(staged: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Count total and valid rows for each trip id that occurs more than once."""
    counts = staged.groupBy("trip_id", *also_by).agg(
        F.count("*").alias("n_records"), count_if(trips.is_valid()).alias("n_valid")
    )
    return counts.filter("n_records > 1")


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Find ids that fail the uniqueness check in each bronze table, in one pass over ``staged``."""
    row_counts = {
        trips.STAGED_TABLE: col("n_records"),
        trips.CLEAN_TABLE: col("n_valid"),
        trips.REJECTED_TABLE: col("n_records") - col("n_valid"),
    }
    per_table = [
        struct(lit(name).alias("table_name"), "trip_id", count.alias("n_records"))
        for name, count in row_counts.items()
    ]
    return (
        count_duplicate_keys(staged)
        .select(inline(array(*per_table)))
        .filter("n_records > 1")
    )


def explain_duplicate_trips(source: DataFrame) -> DataFrame:
    """Report whether each duplicate id's rows are identical and, if not, which columns differ."""
    # A string can equal the null placeholder, so compare strings as the surrogate key encodes them.
    key_columns = [
        (
            coalesce(name, lit(NULL_PLACEHOLDER))
            if trips.CLEAN_TYPES[name] == trips.TEXT
            else name
        )
        for name in trips.KEY_COLUMNS
    ]
    candidates = versions.find_duplicate_candidates(
        trips.standardize(source), key_columns
    )
    keyed = candidates.select(trips.trip_id(candidates), "*")
    count_conditions = {"n_valid": trips.passes_rules()}
    return versions.explain_duplicates(
        keyed, "trip_id", trips.TRIP_COLUMNS, count_conditions
    )


def without_repeats(clean: DataFrame) -> DataFrame:
    """Deduplicate to one whole row per trip id, with the original row count in ``n_copies``."""
    return versions.deduplicate_by_key(clean, "trip_id", count_as="n_copies")


def refunds(clean: DataFrame) -> DataFrame:
    """Count refunds, charges and unmatched refunds for each refunded trip and amount.

    Identical refunds are interchangeable, so comparing counts is enough to match them to charges.
    Only charges whose fingerprint matches a refunded trip are shuffled.
    """
    match_keys = ["vendor_id", *trips.TIME_COLUMNS, *trips.ROUTE_COLUMNS]
    hashed = clean.withColumn("_mark", fingerprint(match_keys))
    refund_hashes = materialize(
        hashed.filter("total_amount < 0").select("_mark").distinct()
    )
    counts = (
        look_up(hashed.filter("total_amount != 0"), refund_hashes, ["_mark"], "semi")
        .groupBy(*match_keys, F.abs("total_amount").alias("amount"))
        .agg(
            expr("count_if(total_amount < 0) AS n_refunds"),
            expr("count_if(total_amount > 0) AS n_charges"),
        )
    )
    unmatched_count = expr("greatest(n_refunds - n_charges, 0)")
    return counts.filter("n_refunds > 0").withColumn("n_unmatched", unmatched_count)


def find_near_duplicate_groups(
    valid: DataFrame, tolerance: int = RESEND_TOLERANCE
) -> DataFrame:
    """Group valid trips whose pickup and dropoff times match within ``tolerance`` microseconds.

    Trips in a group share the same vendor, route and total. Matching is transitive, so a group
    can span a chain of any length.
    """
    blocking_keys = ["vendor_id", *trips.ROUTE_COLUMNS, "total_amount"]
    pickup, dropoff = map(times.epoch_micros, trips.TIME_COLUMNS)
    candidates = proximity.filter_neighbor_candidates(
        valid, blocking_keys, pickup, tolerance
    )
    return proximity.find_proximity_groups(
        candidates, "trip_id", blocking_keys, pickup, dropoff, tolerance
    )
