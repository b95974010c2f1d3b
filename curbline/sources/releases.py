"""Stage builds of multiple tables and publish them atomically."""

from __future__ import annotations

import json
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame

from curbline.sources.folders import Folder
from curbline.sources.warehouse import Build, BuildError, Table, Warehouse


class Release:
    """Context manager for an atomic multi-table publish. Unpublished builds are deleted on exit.

    Each build references its release and is committed only once the release's marker file exists.
    A single file therefore switches all the tables, and a crash before it is written changes none.
    Catalog entries are then updated one at a time; if an update fails, the release is rolled back.
    """

    def __init__(self, warehouse: Warehouse, name: str = ""):
        self.warehouse = warehouse
        self.id = _prefix(name) + uuid.uuid4().hex
        self._drafts: list[tuple[Table, Build]] = []

    def __enter__(self) -> Release:
        return self

    def __exit__(self, *_) -> None:
        for _, draft in self._drafts:
            draft.folder.remove()

    def build(self, table: Table, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Stage ``df`` as the table's next build, invisible to readers, and read it back."""
        draft = table.draft(df, self.id, stamp)
        self._drafts.append((table, draft))
        return table.spark.read.schema(draft.schema).parquet(draft.path)

    def publish(self) -> None:
        # Readers may open the builds from here on, so they must not be deleted even on failure.
        tables, self._drafts = [table for table, _ in self._drafts], []
        current_builds = {str(table): table.current() for table in tables}
        previous_paths = {
            name: build and build.folder.path for name, build in current_builds.items()
        }
        self.warehouse.releases.write_text(self.id, json.dumps(previous_paths))
        for count, table in enumerate(tables, start=1):
            try:
                table.announce()
            except Exception:
                _roll_back(self.warehouse, self.id, tables[:count])
                raise


def roll_back_release(table: Table, name: str) -> list[Table]:
    """Roll back the release ``name`` that published ``table``, and return all of its tables.

    The tables revert to their previous builds atomically and without copying data, and tables the
    release created are dropped. If any table has since been rebuilt or has lost its previous build,
    nothing changes. Checking ``name`` stops a repeated call from rolling back the previous release.
    """
    warehouse = table.warehouse
    release_id = table.require().release
    if not (release_id or "").startswith(_prefix(name)):
        raise BuildError(f"{table} is not as {name} published it")
    previous_paths = json.loads(warehouse.releases.read_text(release_id))
    tables = [*map(warehouse.table, previous_paths)]
    if rebuilt := [
        str(other) for other in tables if other.require().release != release_id
    ]:
        raise BuildError(
            f"{name} cannot be withdrawn; rebuilt since: {', '.join(rebuilt)}"
        )
    previous_folders = [
        Folder(table.spark, path) for path in previous_paths.values() if path
    ]
    if missing_paths := [
        folder.path for folder in previous_folders if not folder.names()
    ]:
        raise BuildError(
            f"{name} cannot be withdrawn; removed since: {', '.join(missing_paths)}"
        )
    _roll_back(warehouse, release_id, tables)
    return tables


def _roll_back(
    warehouse: Warehouse, release_id: str, registered_tables: list[Table]
) -> None:
    warehouse.releases.move(release_id, f"{release_id}.withdrawn")
    for table in registered_tables:
        if table.exists():
            table.announce()
        elif warehouse.catalog:
            warehouse.catalog.forget(table.layer, table.name)


def _prefix(name: str) -> str:
    """Return the release ID prefix for ``name``, hashed because it may not be a valid file name."""
    return f"{sha256(name.encode()).hexdigest()[:16]}-"
