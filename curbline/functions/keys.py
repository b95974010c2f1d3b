"""Surrogate keys and row hashes derived from column values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    isnull,
    lit,
    md5,
    xxhash64,
)

# Key format: values cast to string and joined by SEPARATOR, with NULL_PLACEHOLDER for nulls.
# Persisted keys depend on both constants, so do not change them.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(columns: Iterable[Column | str]) -> Column:
    """Return a non-null, 32-character MD5 hex key computed from the columns' string values."""
    placeholder = lit(NULL_PLACEHOLDER)
    key_parts = [
        coalesce(call_function("string", column), placeholder) for column in columns
    ]
    return md5(concat_ws(SEPARATOR, *key_parts))


def fingerprint(columns: Iterable[Column | str], seed: int = 0) -> Column:
    """Return a fast 64-bit hash for sketches and prefilters that tolerate rare collisions.

    ``xxhash64`` skips nulls, so null flags are added to distinguish (null, 5) from (5, null).
    """
    columns = list(columns)
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
