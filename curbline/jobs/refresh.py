"""Full refresh: build and check the raw, staged, clean and rejected tables from a landed file."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from curbline.jobs.bronze import BRONZE_LAYER, Bronze
from curbline.jobs.checking import CheckReport
from curbline.jobs.load import LoadReport, load_file, raw_table
from curbline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh. ``load`` is None if an earlier attempt of this run loaded the file."""

    load: LoadReport | None
    checks: CheckReport


class Refresh:
    """A single, resumable run of the full refresh.

    Each table is stamped with the run that built it. Restarting with the ``run_id`` and file of an
    interrupted run skips the completed tables and builds the rest. With ``quarantine``, trips with
    oversized values are quarantined instead of failing the run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        path: str,
        *,
        run_id: str | None = None,
        layer: str | None = BRONZE_LAYER,
        quarantine: bool = False,
    ):
        self.warehouse = warehouse
        self.path = path
        self.run_id = run_id or uuid.uuid4().hex
        self.quarantine = quarantine
        self.raw = raw_table(warehouse)
        self.bronze = Bronze(warehouse, layer)
        self._load: LoadReport | None = None

    def run(self) -> RefreshReport:
        """Build all tables and check them. A failed build raises; a failed check is reported."""
        self.build()
        return RefreshReport(self._load, self.bronze.check())

    def build(self, stop_after: str | None = None) -> None:
        """Build the tables in order, up to and including the one named ``stop_after``."""
        steps = self._steps()
        if stop_after not in (None, *(table.name for table, _ in steps)):
            raise ValueError(f"the refresh builds no table named {stop_after!r}")
        stamp = f"{self.run_id} of {self.path}"
        input_changed = False
        for table, build in steps:
            current = table.current()
            if input_changed or current is None or current.stamp != stamp:
                build(stamp)
                input_changed = True
            else:
                log.info("run %s has already built %s", self.run_id, table)
            if table.name == stop_after:
                return

    def _steps(self) -> list[tuple[Table, Callable[[str], None]]]:
        bronze = self.bronze
        build_clean = (
            bronze.build_clean_with_quarantine
            if self.quarantine
            else bronze.build_clean
        )
        return [
            (self.raw, self._load_raw),
            (bronze.staged, lambda stamp: bronze.build_staged(self.raw.read(), stamp)),
            (bronze.clean, build_clean),
            (bronze.rejected, bronze.build_rejected),
        ]

    def _load_raw(self, stamp: str) -> None:
        self._load = load_file(self.warehouse, self.path, stamp=stamp)
