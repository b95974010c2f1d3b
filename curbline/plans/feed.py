"""Live feed of late trips and corrections, delivered in batches with sender manifests.

Each delivery is a full snapshot of a trip. Rows that share a ``delivery_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from curbline.functions import times
from curbline.functions.lists import concat_matching_names
from curbline.operators import ordered, versions
from curbline.operators.joins import look_up
from curbline.plans import trips
from curbline.sources.scratch import materialize

DELIVERY_ORDER = ("received_at", "delivery_id")

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", trips.WHOLE),
        StructField("batch_id", trips.WHOLE),
        StructField("received_at", trips.TIME),
        *trips.FILE_SCHEMA,
    ]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("batch_id", trips.WHOLE),
        StructField("vendor_id", trips.WHOLE),
        StructField("closed_at", trips.TIME),
        StructField("declared_rows", trips.WHOLE),
        StructField("file_name", trips.TEXT),
    ]
)

LATENESS_THRESHOLD = 24 * times.HOUR

# Candidate allowed-lateness settings to compare, in hours.
ALLOWED_LATENESS_HOURS = (0, 1, 6, 24, 72, 168, 720)


def staged_deliveries(feed: DataFrame) -> DataFrame:
    """Stage every delivery as a trip, keeping its ``delivery_id`` and ``received_at``."""
    return trips.stage(feed, carry=["delivery_id", "received_at"], widen=True)


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each trip, valid or not."""
    return versions.get_latest_per_key(
        staged_deliveries(feed), "trip_id", DELIVERY_ORDER
    )


def with_null_delivery_columns(staged: DataFrame) -> DataFrame:
    """Add null delivery columns so that staged file trips share a schema with deliveries."""
    null_columns = {
        name: lit(None).cast(FEED_SCHEMA[name].dataType)
        for name in DELIVERY_ORDER[::-1]
    }
    return staged.withColumns(null_columns)


def filter_newer_than_stored(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``latest`` deliveries, excluding trips stored with the same or a later one."""
    version = struct(*DELIVERY_ORDER)
    stored_versions = stored.filter("delivery_id IS NOT NULL").select(
        col("trip_id").alias("held_id"), version.alias("held_order")
    )
    is_stale = (col("trip_id") == col("held_id")) & (version <= col("held_order"))
    return latest.join(stored_versions, is_stale, "anti")


def preview_merge(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the change type and changed columns that a merge would produce per delivered trip."""
    latest = materialize(get_latest_deliveries(feed))
    new_names = {name: f"new_{name}" for name in trips.VARYING_COLUMNS}
    incoming = latest.select("trip_id", "delivery_id", *new_names).withColumnsRenamed(
        new_names
    )
    changed = {
        old: expr(f"bool_or(NOT {old} <=> {new})") for old, new in new_names.items()
    }
    matches = (
        look_up(staged.select("trip_id", *new_names), incoming, ["trip_id"], "inner")
        .groupBy("delivery_id")
        .agg(
            count("*").alias("stored_rows"),
            concat_matching_names(changed).alias("changed_columns"),
        )
    )
    return latest.join(matches, "delivery_id", "left").selectExpr(
        "trip_id",
        "delivery_id",
        "coalesce(stored_rows, 0) AS stored_rows",
        "CASE WHEN stored_rows IS NULL THEN 'insert' WHEN changed_columns != '' THEN 'update'"
        " ELSE 'unchanged' END AS change_type",
        "coalesce(changed_columns, '') AS changed_columns",
    )


def find_corrected_trips(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return rejected trips whose latest delivery is valid, with their ``rejected_rows`` count."""
    rejection_counts = rejected.groupBy("trip_id").agg(
        count("*").alias("rejected_rows")
    )
    return trips.keep_valid(get_latest_deliveries(feed)).join(
        rejection_counts, "trip_id"
    )


def with_already_clean_flag(corrected: DataFrame, clean: DataFrame) -> DataFrame:
    """Add an ``already_clean`` flag for trips that also exist in the clean table."""
    join_keys = ["trip_id"]
    clean_ids = look_up(
        clean.select(join_keys), corrected.select(join_keys), join_keys, "semi"
    ).distinct()
    flagged = corrected.join(
        clean_ids.withColumn("already_clean", lit(True)), "trip_id", "left"
    )
    return flagged.fillna(False, ["already_clean"])


def build_trip_version_history(feed: DataFrame) -> DataFrame:
    """Return each delivery that changed its trip, with its validity period (SCD Type 2)."""
    history = versions.build_version_history(
        staged_deliveries(feed), "trip_id", DELIVERY_ORDER, trips.VARYING_COLUMNS
    )
    return history.drop("received_at")


def compute_daily_totals(merged: DataFrame) -> DataFrame:
    """Aggregate valid trip counts and amounts by pickup date and zone.

    ``merged`` is a staged table with deliveries merged in. ``touched`` flags groups that contain
    a row from the feed, valid or not.
    """
    totals = merged.groupBy("pickup_date", "pu_location_id").agg(
        count_if(trips.is_valid()).alias("trips"),
        F.sum(trips.valid_total()).alias("total_amount"),
        expr("bool_or(delivery_id IS NOT NULL) AS touched"),
    )
    return totals.filter("trips > 0")


def reconcile_batches(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each batch's declared row count with the deliveries received."""
    received = feed.groupBy("batch_id").agg(
        count("*").alias("rows_received"),
        count_distinct("delivery_id").alias("deliveries"),
    )
    declared = manifests.selectExpr(
        "batch_id", "vendor_id", "declared_rows", "true AS noticed"
    )
    joined = declared.join(received, "batch_id", "full").fillna(
        0, ["rows_received", "deliveries"]
    )
    status = (
        when(col("noticed").isNull(), "no_notice")
        .when(col("declared_rows").isNull(), "undeclared")
        .when(expr("deliveries = declared_rows"), "complete")
        .when(expr("deliveries < declared_rows"), "short")
        .otherwise("over")
    )
    return joined.withColumn("status", status).drop("noticed")


def find_completed_batches(deliveries: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the batches that reached their declared delivery count, and when they reached it."""
    manifest_columns = ["batch_id", "vendor_id", "declared_rows"]
    declared = materialize(
        manifests.filter("declared_rows >= 1").select(*manifest_columns).distinct()
    )
    deduplicated = deliveries.select("batch_id", *DELIVERY_ORDER).distinct()
    arrivals = look_up(deduplicated, declared, ["batch_id"], "inner")
    ranks = {"completed_at": col("declared_rows")}
    batches = ordered.get_values_at_ranks(
        arrivals, manifest_columns, "received_at", ranks
    )
    return batches.filter("n >= declared_rows").drop("n")


def compute_on_time_rates(
    feed: DataFrame, lateness_hours: Sequence[int] = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Compute the share of trips first delivered on time, per vendor and allowed lateness.

    The delay is measured from the end of the pickup hour, as it is when hourly windows are closed.
    """
    hour_end = (
        times.epoch_micros(times.floor_time("pickup_datetime", times.HOUR)) + times.HOUR
    )
    delays = (
        trips.labelled(feed, carry=["received_at"])
        .filter("pickup_datetime IS NOT NULL")
        .groupBy("trip_id", "vendor_id")
        .agg(F.min(times.epoch_micros("received_at") - hour_end).alias("wait"))
    )
    on_time_counts = [
        struct(
            lit(hours).alias("allowance_hours"),
            count_if(col("wait") <= hours * times.HOUR).alias("on_time"),
        )
        for hours in lateness_hours
    ]
    return (
        delays.groupBy("vendor_id")
        .agg(count("*").alias("trips"), array(*on_time_counts).alias("within"))
        .selectExpr("vendor_id", "trips", "inline(within)")
        .withColumn("on_time_share", expr("on_time / trips"))
    )


def compute_delivery_health(feed: DataFrame) -> DataFrame:
    """Return each delivery's vendor, arrival hour, and ``rejected`` and ``late`` flags."""
    return trips.labelled(feed, carry=DELIVERY_ORDER).select(
        "delivery_id",
        "vendor_id",
        times.floor_time("received_at", times.HOUR).alias("hour_start"),
        (~trips.is_valid()).alias("rejected"),
        (
            times.micros_between("dropoff_datetime", "received_at") > LATENESS_THRESHOLD
        ).alias("late"),
    )
