"""Row-level diff of two tables, compared as multisets. No primary key is required."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    named_struct,
    pmod,
    shiftleft,
    shiftright,
    to_json,
    try_sum,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from curbline.functions.keys import fingerprint
from curbline.functions.names import quoted
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize_with_count

COUNT_COLUMNS = ("old_rows", "new_rows")
NUM_BUCKETS = 2**18

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Checksum(NamedTuple):
    """A row count and the sums of the high and low 32 bits of the row hashes."""

    rows: int = 0
    high: int = 0
    low: int = 0


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    old_checksum: Checksum | None = None,
) -> DataFrame:
    """Return each distinct row whose count differs, with its ``old_rows`` and ``new_rows`` counts.

    Columns are matched by name and must have the same types. Comparison is null-safe, strings are
    compared exactly, and nested values are compared as JSON.

    Two builds usually agree on nearly all rows, so those are not shuffled. A first pass hashes the
    rows into ``num_buckets`` buckets, where matching rows from the two sides cancel out. Only
    mismatched buckets are compared row by row. A collision in the 64-bit sums can hide a difference.

    With a single bucket, ``old_checksum`` can replace the scan of ``old`` in the first pass.
    """
    if old_checksum is not None and num_buckets != 1:
        raise ValueError("a checksum cannot be dealt to several buckets")
    _require_same_columns(old, new)
    value_cols = [f"value{i}" for i in range(len(old.columns))]
    keys = [
        _to_comparable(name, field.dataType)
        for name, field in zip(value_cols, old.schema)
    ]

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*map(quoted, old.columns), lit(sign)).toDF(*value_cols, "sign")

    union_df = (
        with_sign(old, -1)
        .union(with_sign(new, 1))
        .withColumn("mark", fingerprint(keys))
    )
    union_df = union_df.withColumn("bucket", pmod(xxhash64("mark"), lit(num_buckets)))
    mismatched_df, num_mismatched = materialize_with_count(
        _find_mismatched_buckets(union_df, old_checksum)
    )
    counts_df = (
        look_up(
            union_df if num_mismatched else union_df.limit(0),
            mismatched_df,
            ["bucket"],
            "semi",
            num_mismatched,
        )
        .groupBy(*keys)
        .agg(
            *(
                first(c).alias(c)
                for c, f in zip(value_cols, old.schema)
                if _is_nested(f.dataType)
            ),
            expr("count_if(sign < 0) AS old_rows"),
            expr("count_if(sign > 0) AS new_rows"),
        )
    )
    return (
        counts_df.filter("old_rows != new_rows")
        .select(*value_cols, *COUNT_COLUMNS)
        .toDF(*old.columns, *COUNT_COLUMNS)
    )


def observe_checksum(
    df: DataFrame, columns: Sequence[str], observation: Observation
) -> DataFrame:
    """Return ``df`` with an observation that records the ``Checksum`` of ``columns`` when read."""
    keys = [_to_comparable(quoted(name), df.schema[name].dataType) for name in columns]
    sums = [count("*"), *map(try_sum, _split_hash("_checksum_mark"))]
    hashed_df = df.withColumn("_checksum_mark", fingerprint(keys))
    metrics = (total.alias(name) for total, name in zip(sums, Checksum._fields))
    return hashed_df.observe(observation, *metrics).drop("_checksum_mark")


def checksums_match(baseline: Checksum = Checksum()) -> Column:
    """Return whether each hash (``mark``) in a group occurs equally often with ``sign`` 1 and -1.

    The high and low halves of the hashes are summed separately. A sum that still overflows is null
    and counts as a mismatch. ``baseline`` is the checksum of additional rows with a sign of -1.
    """
    sums = [
        F.sum("sign"),
        *(try_sum(col("sign") * half) for half in _split_hash("mark")),
    ]
    count_matches, high_matches, low_matches = (
        total.eqNullSafe(expected) for total, expected in zip(sums, baseline)
    )
    return count_matches & high_matches & low_matches


def _split_hash(hash_col: str) -> list[Column]:
    return [shiftright(hash_col, 32), shiftright(shiftleft(hash_col, 32), 32)]


def _find_mismatched_buckets(
    union_df: DataFrame, old_checksum: Checksum | None
) -> DataFrame:
    if old_checksum is None:
        buckets_df = union_df.groupBy("bucket").agg(checksums_match().alias("is_even"))
    else:
        is_match = checksums_match(old_checksum).alias("is_even")
        buckets_df = union_df.filter("sign > 0").agg(expr("0L AS bucket"), is_match)
    return buckets_df.filter("NOT is_even").select("bucket")


def _is_nested(kind: DataType) -> bool:
    return isinstance(kind, _NESTED_TYPES)


def _to_comparable(name: str, kind: DataType) -> Column:
    if _is_nested(kind):
        return to_json(named_struct(lit("value"), name), _TIMESTAMP_FORMAT_OPTIONS)
    return col(name)


def _require_same_columns(old: DataFrame, new: DataFrame) -> None:
    old_fields, new_fields = (
        {f"{name.lower()} {dtype}" for name, dtype in df.dtypes} for df in (old, new)
    )
    if old_fields != new_fields:
        raise ValueError(
            f"only one of the tables has: {', '.join(sorted(old_fields ^ new_fields))}"
        )
    if conflicts := {name.lower() for name in old.columns}.intersection(COUNT_COLUMNS):
        raise ValueError(f"the column name {min(conflicts)} is needed for the result")
