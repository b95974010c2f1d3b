"""Queries that build the silver and gold tables and return them as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.bronze import Bronze
from curbline.jobs.marts import MartInputs, build_mart
from curbline.plans import gold, successions
from curbline.queries.inputs import CODES, ZONES, Inputs
from curbline.sources.warehouse import Warehouse


def silver_enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the stored clean trips with zone names, payment labels, duration and speed."""
    warehouse = Warehouse.scratch(spark)
    inputs = Inputs(spark, folder)
    clean_table = Bronze(warehouse).clean
    clean_table.replace(inputs.clean())
    mart_inputs = MartInputs(clean_table.read(), inputs.read(ZONES), inputs.read(CODES))
    return build_mart(warehouse, "silver.enriched_trips", mart_inputs).read()


def gold_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip counts, miles and exact revenue per day and vendor."""
    return _build_and_read_mart(spark, folder, "gold.daily_revenue")


def gold_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up trip counts and revenue by pickup zone and borough, with a grand total."""
    return _build_and_read_mart(spark, folder, "gold.revenue_rollup", ZONES)


def gold_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the breakdown of payment types and tips per borough."""
    return _build_and_read_mart(spark, folder, "gold.payment_mix", ZONES, CODES)


def gold_route_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip volume, typical duration and mean fare per route."""
    return _build_and_read_mart(spark, folder, "gold.route_stats")


def gold_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest routes for each day."""
    return _build_and_read_mart(spark, folder, "gold.top_routes", ZONES)


def gold_zone_hourly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickups, dropoffs and net inflow per zone and hour."""
    return _build_and_read_mart(spark, folder, "gold.zone_hourly_flow")


def gold_zone_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each zone's daily trip count with its trailing week."""
    return _build_and_read_mart(spark, folder, "gold.zone_weekly_trend")


def gold_peak_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent trips per vendor and day."""
    return _build_and_read_mart(spark, folder, "gold.peak_fleet")


def match_previous_dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each clean trip to its vendor's last dropoff in the pickup zone within an hour."""
    return successions.join_previous_dropoffs(Inputs(spark, folder).clean())


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by their steady-state share of trip flow. Does not write a table."""
    return gold.build_zone_flow_rank(Inputs(spark, folder).valid())


def _build_and_read_mart(
    spark: SparkSession, folder: str, mart_name: str, *lookups: str
) -> DataFrame:
    inputs = Inputs(spark, folder)
    mart_inputs = MartInputs(inputs.clean(), *map(inputs.read, lookups))
    return build_mart(Warehouse.scratch(spark), mart_name, mart_inputs).read()
