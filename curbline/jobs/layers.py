"""End-to-end warehouse job, from a landed file to the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, current_timestamp, lit

from curbline.jobs import marts
from curbline.jobs.refresh import Refresh, RefreshReport
from curbline.operators.joins import union_all
from curbline.sources.warehouse import Table, Warehouse

# Columns that hold the per-group trip count in gold tables.
_TRIP_COUNT_COLUMNS = ("trips", "pickups")


def check_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table("check_results", "monitoring")


def size_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table("table_sizes", "monitoring")


def refresh_all(
    warehouse: Warehouse, path: str, zones: DataFrame, codes: DataFrame, **options
) -> RefreshReport:
    """Rebuild every layer from the trip file at ``path``; ``options`` are passed to ``Refresh``.

    Each table is built from its persisted upstream table. A failed build raises and leaves all
    downstream tables unchanged. Silver and gold are published atomically, so no report mixes two
    runs. A failed check neither drops rows nor stops the job. Check results and table sizes are
    logged under the run ID, which can also be used to resume an interrupted run.
    """
    refresh = Refresh(warehouse, path, **options)
    report = refresh.run()
    _write_run_log(
        check_log_table(warehouse),
        report.checks.to_frame(warehouse.spark),
        refresh.run_id,
    )

    clean = refresh.bronze.clean
    tables = [*map(warehouse.table, marts.MARTS)]
    source_path = clean.require().path
    if not all(
        table.exists() and table.require().stamp == source_path for table in tables
    ):
        inputs = marts.MartInputs(clean.read(), zones, codes)
        marts.build_marts(warehouse, list(marts.MARTS), inputs, stamp=source_path)
    size_dfs = [
        *map(_measure_table_size, [refresh.raw, *refresh.bronze.tables(), *tables])
    ]
    _write_run_log(size_log_table(warehouse), union_all(size_dfs), refresh.run_id)
    return report


def _measure_table_size(table: Table) -> DataFrame:
    """Return the table's row count and the number of trips those rows represent."""
    df = table.read()
    count_cols = [
        name
        for name in _TRIP_COUNT_COLUMNS
        if table.layer == "gold" and name in df.columns
    ]
    return df.agg(
        lit(table.layer).alias("layer"),
        lit(table.name).alias("table_name"),
        count("*").alias("n_rows"),
        (coalesce(F.sum(count_cols[0]), lit(0)) if count_cols else count("*")).alias(
            "n_trips"
        ),
    )


def _write_run_log(table: Table, log_df: DataFrame, run_id: str) -> None:
    timestamped_df = log_df.withColumn("logged_at", current_timestamp())
    table.replace_partition(timestamped_df.repartition(1), "run_id", run_id)
