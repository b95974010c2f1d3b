"""Build and validate the bronze layer: the staged, clean and rejected trip tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.jobs.checking import CheckReport, run_checks
from curbline.jobs.load import RAW_LAYER
from curbline.operators.checks import AcceptedValues, Check, NotNull, Unique
from curbline.plans import balances, repeats, trips
from curbline.sources.warehouse import BuildError, Table, Warehouse

log = logging.getLogger(__name__)

BRONZE_LAYER = "bronze"
QUARANTINE_TABLE = "stg_taxi_trips_quarantine"
DISTINCT_TABLE = "stg_taxi_trips_distinct"

BRONZE_CHECKS = (
    Unique(trips.STAGED_TABLE, "trip_id"),
    NotNull(trips.STAGED_TABLE, "trip_id"),
    NotNull(trips.STAGED_TABLE, "reason_flag"),
    AcceptedValues(trips.STAGED_TABLE, "reason_flag", trips.REASONS),
    Unique(trips.CLEAN_TABLE, "trip_id"),
    NotNull(trips.CLEAN_TABLE, "trip_id"),
    Unique(trips.REJECTED_TABLE, "trip_id"),
    NotNull(trips.REJECTED_TABLE, "trip_id"),
)


class Bronze:
    """A warehouse's bronze tables. ``layer=None`` uses the warehouse's default layer.

    Each build overwrites its table atomically, so a failure leaves the previous table in place.
    """

    def __init__(self, warehouse: Warehouse, layer: str | None = BRONZE_LAYER):
        self.warehouse = warehouse
        self.staged = warehouse.table(trips.STAGED_TABLE, layer)
        self.layer = self.staged.layer
        self.clean = warehouse.table(trips.CLEAN_TABLE, layer)
        self.rejected = warehouse.table(trips.REJECTED_TABLE, layer)
        self.quarantine = warehouse.table(QUARANTINE_TABLE, layer)
        self.distinct = warehouse.table(DISTINCT_TABLE, layer)

    def build(self, raw: DataFrame) -> None:
        """Rebuild all three tables. Clean and rejected reuse the keys computed during staging."""
        self.build_staged(raw)
        self.build_clean()
        self.build_rejected()

    def build_from_table(self, name: str) -> None:
        """Rebuild all three tables from a raw table or any catalog table or view.

        The source is never modified and may have any format, partitioning or column order. If it
        does not exist or lacks a trip column, the job fails before writing anything.
        """
        self.build(self.warehouse.read(name, RAW_LAYER))

    def build_staged(self, raw: DataFrame, stamp: str | None = None) -> None:
        self.staged.replace(trips.stage(raw), stamp=stamp)

    def build_clean(self, stamp: str | None = None) -> None:
        """Rebuild the clean table. Fails if a value in a valid trip overflows its target type."""
        self.clean.replace(trips.clean(self.staged.read()), stamp=stamp)
        if self.quarantine.exists():
            self.quarantine.replace(self.quarantine.read().limit(0), stamp=stamp)

    def build_rejected(self, stamp: str | None = None) -> None:
        self.rejected.replace(trips.rejected(self.staged.read()), stamp=stamp)

    def try_build_clean(self, source_df: DataFrame) -> BuildError | None:
        """Rebuild the clean table directly from ``source_df``, returning the error on failure."""
        try:
            self.clean.replace(trips.clean_from_source(source_df))
        except BuildError as error:
            log.error("%s keeps its previous contents: %s", self.clean, error)
            return error
        return None

    def build_clean_with_quarantine(self, stamp: str | None = None) -> None:
        """Like ``build_clean``, but quarantine trips that overflow instead of failing."""
        castable_df, uncastable_df = trips.split_uncastable(self.staged.read())
        self.quarantine.replace(uncastable_df, stamp=stamp)
        self.clean.replace(castable_df, stamp=stamp)

    def build_distinct(self, clean_df: DataFrame) -> CheckReport:
        """Deduplicate ``clean_df`` by trip id, write it and check the table for uniqueness."""
        self.distinct.replace(repeats.without_repeats(clean_df))
        return self.check([Unique(DISTINCT_TABLE, "trip_id")])

    def check(self, checks: Sequence[Check] = BRONZE_CHECKS) -> CheckReport:
        return run_checks(self.warehouse, checks, self.layer)

    def tables(self) -> list[Table]:
        return [self.staged, self.clean, self.rejected]

    def sizes(self) -> DataFrame:
        """Return row, distinct key and column counts for the three stored tables."""
        return balances.table_sizes(
            {table.name: table.read() for table in self.tables()}
        )
