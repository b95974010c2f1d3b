"""Comma-separated name lists for reporting which columns failed a check."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
