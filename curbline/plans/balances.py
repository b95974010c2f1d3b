"""Row count and amount reconciliation across the tables of a pipeline run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from curbline.functions.casts import to_decimal
from curbline.operators.joins import union_all
from curbline.plans import trips


def reconcile_by_location(
    raw_df: DataFrame, clean_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return each table's row count and total amount per pickup location.

    ``balanced`` is true when raw equals clean plus rejected. An amount that overflows the money
    type can only belong to a rejected row, and is excluded from both sides.
    """
    amount = to_decimal(
        "total_amount", trips.MONEY.precision, trips.MONEY.scale, strict=False
    )
    layers = {
        "raw": trips.standardize(raw_df).select(
            "pu_location_id", amount.alias("amount")
        ),
        "clean": clean_df.select("pu_location_id", col("total_amount").alias("amount")),
        "rejected": rejected_df.select("pu_location_id", amount.alias("amount")),
    }
    totals_df = union_all(
        [
            df.groupBy("pu_location_id").agg(
                lit(layer).alias("layer"),
                count("*").alias("n"),
                F.sum("amount").alias("amount"),
            )
            for layer, df in layers.items()
        ]
    )
    pivoted_df = totals_df.groupBy("pu_location_id").agg(
        *(
            expr(f"sum(IF(layer = '{layer}', n, 0)) AS {layer}_rows")
            for layer in layers
        ),
        *(
            expr(
                f"coalesce(max(IF(layer = '{layer}', amount, NULL)), 0.00) AS {layer}_amount"
            )
            for layer in layers
        ),
    )
    return pivoted_df.selectExpr(
        "*",
        "raw_rows = clean_rows + rejected_rows"
        " AND raw_amount = clean_amount + rejected_amount AS balanced",
    )


def reconcile_by_date(
    staged_df: DataFrame,
    clean_df: DataFrame,
    rejected_df: DataFrame,
    quarantined_df: DataFrame,
) -> DataFrame:
    """Return each table's row count and the total clean amount per pickup date.

    The clean, rejected and quarantined counts should sum to the staged count.
    """
    tables = {
        "staged": staged_df,
        "clean": clean_df,
        "rejected": rejected_df,
        "quarantined": quarantined_df,
    }
    null_amount = lit(None).cast(trips.MONEY)
    combined_df = union_all(
        [
            df.select(
                trips.pickup_date(df),
                lit(name).alias("kind"),
                (col("total_amount") if name == "clean" else null_amount).alias(
                    "amount"
                ),
            )
            for name, df in tables.items()
        ]
    )
    return combined_df.groupBy("pickup_date").agg(
        *(expr(f"count_if(kind = '{name}') AS {name}_rows") for name in tables),
        expr("coalesce(sum(amount), 0.00) AS clean_amount"),
    )


def compute_daily_storage_stats(staged_df: DataFrame) -> DataFrame:
    """Count rows, valid trips, distinct keys and files per pickup date in a stored staged table."""
    with_file_df = staged_df.select("*", col("_metadata.file_path").alias("file"))
    return with_file_df.groupBy(trips.pickup_date(staged_df)).agg(
        count("*").alias("n_rows"),
        count_if(trips.is_valid()).alias("n_valid"),
        count_distinct("trip_id").alias("n_keys"),
        count_distinct("file").alias("n_files"),
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct trip keys and columns of each table, including empty tables."""
    return union_all(
        [
            df.agg(
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                count_distinct("trip_id").alias("n_keys"),
                lit(len(df.columns)).alias("n_columns"),
            )
            for name, df in tables.items()
        ]
    )


def count_rows_per_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows per pickup date, for reconciling tables that should match."""
    return union_all(
        [
            df.groupBy(lit(name).alias("table_name"), trips.pickup_date(df)).agg(
                count("*").alias("n_rows")
            )
            for name, df in tables.items()
        ]
    )


def build_run_summary(staged_df: DataFrame) -> DataFrame:
    """Return one row with the row counts and duplicate key counts of the three bronze tables."""
    key_counts_df = staged_df.groupBy("trip_id").agg(
        count("*").alias("n"), count_if(trips.is_valid()).alias("valid")
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(valid), 0) AS n_clean",
        "coalesce(sum(n - valid), 0) AS n_rejected",
        "count_if(n > 1) AS repeated_staged",
        "count_if(valid > 1) AS repeated_clean",
        "count_if(n - valid > 1) AS repeated_rejected",
        "count_if(n > 1) = 0 AS passed",
    )
