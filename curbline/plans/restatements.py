"""Point-in-time views of the feed, used to explain differences from earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from curbline.operators.columns import cast_where, strip_time_zones
from curbline.operators.periods import point_in_time_join, with_validity_periods
from curbline.plans import trips
from curbline.plans.feed import DELIVERY_ORDER, staged_deliveries


def get_trips_as_of(feed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the latest staged delivery of each trip as of each cutoff, valid or not.

    ``cutoffs`` has a single timestamp or date column; a date includes the whole day. Trips not yet
    delivered at a cutoff are omitted.
    """
    cutoffs = strip_time_zones(cutoffs)
    periods = _build_validity_periods(feed, by_day=cutoffs.dtypes[0][1] == "date")
    return point_in_time_join(periods, cutoffs).drop("valid_from", "valid_to")


def compute_daily_totals_as_of(feed: DataFrame) -> DataFrame:
    """Aggregate valid trips, miles and revenue per pickup date, as of the end of each feed day.

    Equivalent to aggregating ``get_trips_as_of`` for those days, but trips with the same validity
    period are pre-aggregated before the join, so the cost does not scale with trips times days.
    """
    decimal_types = {"trip_distance": trips.MILES, "total_amount": trips.MONEY}
    periods = _build_validity_periods(feed, by_day=True)
    valid_versions = cast_where(
        periods, trips.is_valid() & expr("NOT valid_from <=> valid_to"), decimal_types
    )
    period_totals = valid_versions.groupBy(
        trips.pickup_date(valid_versions), "valid_from", "valid_to"
    ).agg(
        count("*").alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum("total_amount").alias("revenue"),
    )
    snapshots = point_in_time_join(
        period_totals, feed.selectExpr("date(received_at) AS as_of_date")
    )
    return snapshots.groupBy("as_of_date", "pickup_date").agg(
        F.sum("trips").alias("trips"),
        F.sum("miles").cast("decimal(20,4)").alias("miles"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def _build_validity_periods(feed: DataFrame, by_day: bool) -> DataFrame:
    periods = with_validity_periods(staged_deliveries(feed), "trip_id", DELIVERY_ORDER)
    date_bounds = {name: col(name).cast("date") for name in ("valid_from", "valid_to")}
    return periods.withColumns(date_bounds) if by_day else periods
