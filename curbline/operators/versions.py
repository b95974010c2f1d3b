"""Deduplication, duplicate analysis and version history for rows that share a key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from curbline.functions.keys import fingerprint
from curbline.functions.lists import concat_matching_names
from curbline.functions.names import quoted
from curbline.operators.joins import look_up
from curbline.operators.ordered import MAX_GROUP_ROWS, Ordering
from curbline.sources.scratch import materialize, materialize_with_count


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregate rather than a ranking window, so each task shuffles only one row per key.
    """
    payload = struct(*(name for name in df.columns if name != key))
    latest_df = df.groupBy(key).agg(max_by(payload, struct(*order_by)).alias("_row"))
    return latest_df.select(key, "_row.*").select(df.columns)


def deduplicate_by_key(df: DataFrame, key: str, count_as: str) -> DataFrame:
    """Keep one complete row per key and add the key's row count as ``count_as``.

    The chosen row does not depend on input order. Most keys are unique, and their rows are neither
    shuffled nor sorted.
    """
    dup_keys_df, n_dup_keys = materialize_with_count(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    unique_df = look_up(df, dup_keys_df, [key], "anti", n_dup_keys).withColumn(
        count_as, lit(1).cast("bigint")
    )
    payload = struct(*(name for name in df.columns if name != key))
    dup_groups = look_up(df, dup_keys_df, [key], "semi", n_dup_keys).groupBy(key)
    deduped_df = dup_groups.agg(
        F.min(payload).alias("_row"), count("*").alias(count_as)
    )
    return unique_df.unionByName(deduped_df.select(key, "_row.*", count_as))


def find_duplicate_candidates(
    df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return rows that are duplicated on ``columns``, plus rare hash-collision false positives.

    Only an eight-byte hash is shuffled per row, making this a cheap prefilter for costlier work.
    """
    hashed_df = df.withColumn("_mark", fingerprint(columns))
    dup_hashes_df = (
        hashed_df.groupBy("_mark").count().filter("count > 1").select("_mark")
    )
    return look_up(hashed_df, materialize(dup_hashes_df), ["_mark"], "semi").drop(
        "_mark"
    )


def explain_duplicates(
    df: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return ``n_rows``, ``n_versions`` and ``differing_columns`` for each duplicate key.

    A version is a distinct combination of ``compare_cols``, where null differs from any non-null
    value. Each named predicate in ``conditions`` adds a count of matching rows, and must reference
    only those columns.
    """
    versions_df = df.groupBy(key, *compare_cols).agg(count("*").alias("_copies"))
    diff_conditions = {
        name: expr(
            "min({0}) != max({0}) OR count({0}) BETWEEN 1 AND count(*) - 1".format(
                column
            )
        )
        for name, column in zip(compare_cols, map(quoted, compare_cols))
    }
    row_count = col("_copies")
    summary_df = versions_df.groupBy(key).agg(
        F.sum(row_count).alias("n_rows"),
        count("*").alias("n_versions"),
        *(
            F.sum(when(cond, row_count).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        concat_matching_names(diff_conditions).alias("differing_columns"),
    )
    return summary_df.filter("n_rows > 1")


def build_version_history(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change to ``tracked_cols``.

    ``valid_from`` is the first ``order_by`` column, and ``valid_to`` is the next version's start,
    or null for the current version. Rows that tie on ``order_by`` must be exact duplicates.
    """
    ordering = Ordering([key], order_by, max_group_rows)
    tracked_values = struct(*tracked_cols)

    def build_versions(ordered_df: DataFrame) -> DataFrame:
        ordered_df = ordering.with_previous(ordered_df, "_before", tracked_values)
        changed_df = ordered_df.filter(~tracked_values.eqNullSafe(col("_before"))).drop(
            "_before"
        )
        numbered_df = ordering.with_running_sum(changed_df, "version_no", lit(1))
        return ordering.with_next(numbered_df, "valid_to", col(order_by[0]))

    return ordering.apply(df, build_versions).select(
        key,
        col("version_no").cast("int"),
        *(name for name in df.columns if name != key),
        col(order_by[0]).alias("valid_from"),
        "valid_to",
    )
