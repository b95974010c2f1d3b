"""Build the silver and gold tables from clean trips."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from curbline.plans import gold, silver
from curbline.sources.releases import Release
from curbline.sources.scratch import materialize, scratch_scope
from curbline.sources.warehouse import Table, Warehouse

# Each mart ends in small stages that leave cluster capacity free for other marts.
_MAX_CONCURRENT_MARTS = 4


@dataclass(frozen=True)
class MartInputs:
    """Clean trips and the two lookup tables, which are optional for marts that do not use them.

    ``totals`` is the precomputed result of ``gold.build_pickup_totals``, if available.
    """

    clean: DataFrame
    zones: DataFrame | None = None
    codes: DataFrame | None = None
    totals: DataFrame | None = None


MARTS: dict[str, Callable[[MartInputs], DataFrame]] = {
    "silver.enriched_trips": lambda i: silver.enriched_trips(i.clean, i.zones, i.codes),
    "gold.daily_revenue": lambda i: gold.daily_revenue(i.clean, i.totals),
    "gold.revenue_rollup": lambda i: gold.revenue_rollup(i.clean, i.zones, i.totals),
    "gold.payment_mix": lambda i: gold.payment_mix(i.clean, i.zones, i.codes, i.totals),
    "gold.route_stats": lambda i: gold.route_stats(i.clean),
    "gold.top_routes": lambda i: gold.top_routes(i.clean, i.zones),
    "gold.zone_hourly_flow": lambda i: gold.zone_hourly_flow(i.clean),
    "gold.zone_weekly_trend": lambda i: gold.zone_weekly_trend(i.clean, i.totals),
    "gold.peak_fleet": lambda i: gold.peak_fleet(i.clean),
}

_MARTS_FROM_TOTALS = {
    "gold.daily_revenue",
    "gold.revenue_rollup",
    "gold.payment_mix",
    "gold.zone_weekly_trend",
}


def build_mart(warehouse: Warehouse, name: str, inputs: MartInputs) -> Table:
    """Rebuild the table ``name``, which must be a key of ``MARTS``."""
    table = warehouse.table(name)
    with scratch_scope(warehouse.spark):
        table.replace(MARTS[name](inputs))
    return table


def build_marts(
    warehouse: Warehouse,
    names: Sequence[str],
    inputs: MartInputs,
    stamp: str | None = None,
) -> None:
    """Rebuild several ``MARTS`` atomically. If any build fails, no table is replaced.

    Marts that only aggregate trips by pickup share a single scan of the trips.
    """

    def build(name: str) -> None:
        with scratch_scope(warehouse.spark):
            release.build(warehouse.table(name), MARTS[name](inputs), stamp)

    with scratch_scope(warehouse.spark):
        if inputs.totals is None and len(_MARTS_FROM_TOTALS.intersection(names)) > 1:
            inputs = replace(
                inputs, totals=materialize(gold.build_pickup_totals(inputs.clean))
            )
        with Release(warehouse) as release, ThreadPoolExecutor(
            _MAX_CONCURRENT_MARTS
        ) as pool:
            list(pool.map(build, dict.fromkeys(names)))
            release.publish()
