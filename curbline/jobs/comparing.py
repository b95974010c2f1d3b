"""Compare two stored tables, such as a model's current table and its candidate replacement."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from curbline.operators.differences import diff_rows
from curbline.sources.scratch import materialize
from curbline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Comparison:
    """The ``differences`` per distinct row, plus total rows added and removed with duplicates."""

    differences: DataFrame
    rows_gained: int
    rows_lost: int


def compare_tables(warehouse: Warehouse, old_table: str, new_table: str) -> Comparison:
    """Diff two warehouse or catalog tables that have the same columns. Neither is modified."""
    observation = Observation()
    diff_df = diff_rows(warehouse.read(old_table), warehouse.read(new_table)).observe(
        observation,
        expr("coalesce(sum(greatest(new_rows - old_rows, 0)), 0) AS rows_gained"),
        expr("coalesce(sum(greatest(old_rows - new_rows, 0)), 0) AS rows_lost"),
    )
    result = Comparison(materialize(diff_df), **observation.get)
    log.info(
        "%s gains %d rows and loses %d of %s",
        new_table,
        result.rows_gained,
        result.rows_lost,
        old_table,
    )
    return result
