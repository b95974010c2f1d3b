"""Parquet tables, organized into layers under one root directory and registered in Spark's catalog.

Spark always writes to a new directory, so a failed job leaves its table unchanged. A full build,
``<root>/<layer>/<table>/<build>``, becomes the current version when its descriptor is written.
Partition-level writes are staged and then renamed into the current build once they are complete.

Data from earlier runs is never deleted; ``Table.superseded`` lists it for a retention policy.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from curbline.functions.names import quoted
from curbline.sources import moves
from curbline.sources.catalog import Catalog
from curbline.sources.descriptions import DEFAULT_DESCRIPTIONS, Descriptions
from curbline.sources.folders import Folder, NewFolder
from curbline.sources.scratch import new_scratch_path
from curbline.sources.writing import enable_concurrent_writers

log = logging.getLogger(__name__)

_DESCRIPTOR_FILE = "_table.json"
_DESCRIPTIONS_DIR = "_descriptions"
_SUPERSEDED_DIR = "_superseded"
_REWRITE_DIR = "_rewrite"
_IDENTIFIER_PATTERN = r"[A-Za-z0-9]\w*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NUM_SALT_BUCKETS = 8
# Look up at most this many partitions directly by name, which avoids a full directory listing.
_FEW_PARTITIONS_THRESHOLD = 16
# Partitioned tables are rewritten often. Unlike Snappy, zstd halves the size of their hex keys.
_PARTITION_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class BuildError(RuntimeError):
    """Raised when a write fails. The table is left unchanged."""


@dataclass(frozen=True)
class Build:
    """A completed build (version) of a table.

    ``origin`` is "batch", "stream" if a file sink manages the files, or "adopted" for external
    files at ``adopted_path``. Only writers with the same origin may add to the build.
    ``stamp`` is an arbitrary tag that a job can use to identify its own build. A build that belongs
    to a ``release`` does not become current until that release is published.
    """

    folder: Folder
    schema: StructType
    partition_by: str | None = None
    stamp: str | None = None
    origin: str = "batch"
    adopted_path: str | None = None
    release: str | None = None

    @property
    def path(self) -> str:
        return self.adopted_path or self.folder.path


class Warehouse:
    """The tables under ``root``. With ``in_catalog``, they are exposed to SQL as ``layer.table``.

    ``prefix`` is prepended to layer names in the catalog, so several warehouses can share it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        default_layer: str = "default",
        in_catalog: bool = True,
        prefix: str = "",
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.releases = self._folder.child("_releases")
        self.default_layer = default_layer
        self.catalog = (
            Catalog(spark, prefix and _normalize_identifier(prefix))
            if in_catalog
            else None
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse for a dry run, without catalog registration."""
        return cls(spark, new_scratch_path(spark), in_catalog=False)

    @classmethod
    @contextmanager
    def scratch_in_catalog(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield a ``scratch`` warehouse with its own catalog schemas, which are dropped on exit."""
        warehouse = cls.scratch(spark)
        catalog = Catalog(
            spark, f"trial_{uuid.uuid4().hex}_", home=new_scratch_path(spark)
        )
        warehouse.catalog = catalog
        try:
            yield warehouse
        finally:
            warehouse.catalog = None
            for layer in catalog.layers():
                spark.sql(f"DROP SCHEMA {catalog.sql_name(layer)} CASCADE")

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return a handle to ``layer.name``, which need not exist. ``name`` may be qualified."""
        if "." in name:
            layer, name = name.split(".", 1)
        layer = (layer or "").strip() or self.default_layer
        return Table(self, _normalize_identifier(layer), _normalize_identifier(name))

    def layers(self) -> list[str]:
        """List the layers that have been written to."""
        return [
            name
            for name in self._folder.names()
            if re.fullmatch(_IDENTIFIER_PATTERN, name, re.ASCII)
        ]

    def tables(self, layer: str) -> list[Table]:
        """List the tables in ``layer`` that have been built."""
        names = self._folder.child(_normalize_identifier(layer)).names()
        candidates = (
            self.table(name, layer)
            for name in names
            if re.fullmatch(_IDENTIFIER_PATTERN, name, re.ASCII)
        )
        return [table for table in candidates if table.exists()]

    def read(self, name: str, layer: str | None = None) -> DataFrame:
        """Read a warehouse table, falling back to resolving ``name`` as a SQL identifier.

        The fallback supports quoted names, views, and tables in any format or catalog.
        """
        candidates = [name]
        if re.fullmatch(
            rf"({_IDENTIFIER_PATTERN}\.)?{_IDENTIFIER_PATTERN}", name, re.ASCII
        ):
            table = self.table(name, layer)
            if table.exists():
                return table.read()
            candidates.insert(
                0,
                (self.catalog or Catalog(self.spark)).sql_name(table.layer, table.name),
            )
        for candidate in candidates:
            if self.spark.catalog.tableExists(candidate):
                return self.spark.table(candidate)
        raise LookupError(f"there is no table named {name}")

    def declare(self, descriptions: Descriptions) -> None:
        """Store table and column descriptions to apply to future catalog registrations."""
        for layer in descriptions.layers:
            _normalize_identifier(layer)
        stored = self.declarations()
        if descriptions not in (Descriptions(), stored[0]):
            file_name = f"{len(stored):08d}.json"
            self._folder.child(_DESCRIPTIONS_DIR).write_text(
                file_name, descriptions.to_json()
            )

    def declarations(self) -> list[Descriptions]:
        """Return the stored descriptions, newest first, followed by the defaults."""
        folder = self._folder.child(_DESCRIPTIONS_DIR)
        files = [name for name in reversed(folder.names()) if name.endswith(".json")]
        return [
            *(Descriptions.from_json(folder.read_text(name)) for name in files),
            DEFAULT_DESCRIPTIONS,
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is alongside the tables it writes."""
        return f"{self.root}/_checkpoints/{_normalize_identifier(stream_name)}"


class Table:
    """A warehouse table, optionally partitioned by a single column."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.layer = layer
        self.name = name
        self._folder = Folder(self.spark, f"{warehouse.root}/{layer}/{name}")
        self._made_here: set[str] = set()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def current(self) -> Build | None:
        """Return the latest published build, or None if there is none."""
        for name in reversed(self._build_names()):
            folder = self._folder.child(name)
            if folder.holds(_DESCRIPTOR_FILE):
                metadata = json.loads(folder.read_text(_DESCRIPTOR_FILE))
                build = Build(
                    folder, StructType.fromJson(metadata.pop("schema")), **metadata
                )
                if build.release is None or self.warehouse.releases.holds(
                    build.release
                ):
                    return build
        return None

    def require(self) -> Build:
        """Return the latest published build, or raise ``LookupError`` if there is none."""
        build = self.current()
        if build is None:
            raise LookupError(f"table {self} has not been built")
        return build

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the others."""
        build = self.require()
        if moves.has_pending_moves(build.folder):
            return self._read_half_changed(build, partitions)
        if partitions is None:
            return self.spark.read.schema(build.schema).parquet(build.path)
        partition_dirs = _list_partition_dirs(
            build.folder, build.partition_by, partitions
        ).values()
        return self._read_entries(build, build.path, partition_dirs)

    def read_files(self, files: Collection[tuple]) -> DataFrame:
        """Read specific data files, each given as (partition value, file name)."""
        build = self.require()
        return self._read_entries(build, build.path, _resolve_file_paths(build, files))

    def files(self) -> Iterator[tuple[str | None, dict[str, int]]]:
        """Yield (partition value as a string, {file name: size in bytes}) for each partition."""
        build = self.require()
        for value, prefix in _get_file_prefixes(
            build.folder, build.partition_by
        ).items():
            yield value, Folder(self.spark, f"{build.path}/{prefix}").data_files()

    def partitions(self, values: Collection | None = None) -> list[str | None]:
        """List the existing partition values as strings, optionally filtered to ``values``."""
        build = self.require()
        return list(_list_partition_dirs(build.folder, build.partition_by, values))

    def superseded(self) -> list[str]:
        """List the paths of earlier builds and replaced partitions, which new readers never use."""
        build = self.require()
        build_paths = [f"{self._folder.path}/{name}" for name in self._build_names()]
        superseded_dir = build.folder.child(_SUPERSEDED_DIR)
        earlier_paths = build_paths[: build_paths.index(build.folder.path)]
        return [
            *earlier_paths,
            *(f"{superseded_dir.path}/{name}" for name in superseded_dir.names()),
        ]

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        stamp: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        cluster: bool = True,
    ) -> None:
        """Atomically overwrite the table's data and schema with ``df``.

        ``verify`` receives the data read back from storage and may raise to prevent it from being
        published. For ``cluster``, see ``replace_partitions``.
        """
        folder = self._new_build_folder()
        self._write(df, partition_by, folder, cluster)
        if verify is not None:
            verify(self.spark.read.schema(df.schema).parquet(folder.path))
        self._publish(folder, df.schema, partition_by=partition_by, stamp=stamp)

    def draft(self, df: DataFrame, release: str, stamp: str | None = None) -> Build:
        """Stage ``df`` as a full build, pending publication of its ``releases.Release``."""
        folder = self._new_build_folder()
        self._write(df, None, folder)
        return _finalize_build(folder, df.schema, release=release, stamp=stamp)

    def adopt(self, path: str) -> None:
        """Register existing Parquet files as the table. They are never copied or modified."""
        path = Folder(self.spark, path).path
        schema = self.spark.read.parquet(path).schema
        self._publish(
            self._new_build_folder(), schema, origin="adopted", adopted_path=path
        )

    def create(self, schema: StructType, *, partition_by: str | None = None) -> None:
        """Create the table if it does not exist; otherwise validate its schema and partitioning."""
        self._build_for(schema, partition_by)

    def announce(self, overrides: Descriptions = Descriptions()) -> None:
        """Sync the catalog entry with the current build, applying any description ``overrides``."""
        self._refresh(self.require(), overrides)

    def recover(self) -> Build | None:
        """Complete any interrupted commit. Writers call this before reading the table."""
        build = self.current()
        if build is not None and moves.has_pending_moves(build.folder):
            moves.apply_pending_moves(build.folder)
            self._refresh(build)
        return build

    def append(self, df: DataFrame, partition_by: str, *, cluster: bool = True) -> None:
        """Append ``df`` to a partitioned table, creating the table if it does not exist."""
        self._change(df, partition_by, replacing=None, cluster=cluster)

    def replace_partition(self, df: DataFrame, column: str, value: str | int) -> None:
        """Overwrite one partition with ``df``, which omits ``column``. No shuffle is needed."""
        if value == "":
            raise ValueError(f"{column} must not be empty")
        self._change(df.withColumn(column, lit(value)), column, replacing=[value])

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Collection = (),
        *,
        cluster: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``values``.

        ``df`` may be read from this table. Pass ``cluster=False`` to skip the shuffle and sort
        when each task already holds rows for only a few partitions.
        """
        self._change(df, column, replacing=values, cluster=cluster)

    def replace_files(
        self, df: DataFrame, column: str, files: Collection[tuple]
    ) -> None:
        """Append ``df`` without repartitioning and remove ``files``, in a single commit."""
        self._change(df, column, replacing=None, files=files)

    def rewrite_files(
        self,
        df: DataFrame,
        files: Collection[tuple],
        verify: Callable[[DataFrame], None],
    ) -> None:
        """Rewrite ``files`` from ``df``, aborting if ``verify`` raises on the new files.

        The old and new files must hold the same rows, so the table stays readable mid-commit.
        """
        build = self.require()
        folder = NewFolder(
            self.spark, f"{build.folder.path}/{_REWRITE_DIR}-{uuid.uuid4().hex}"
        )
        self._write(df, build.partition_by, folder)
        paths_to_add = _list_data_files(folder, build.partition_by)
        try:
            verify(self._read_entries(build, folder.path, paths_to_add))
        except Exception:
            folder.remove()
            raise
        try:
            self._swap(build, folder, _resolve_file_paths(build, files), paths_to_add)
        except Exception:
            # SQL readers would see the partially applied commit, so retry the renames immediately.
            self.recover()
            raise
        self._refresh_partitions(build, (), ())

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``stream_df`` exactly once using Spark's file sink."""
        build = self._build_for(stream_df.schema, None, origin="stream")
        return stream_df.writeStream.format("parquet").option("path", build.path)

    def _change(
        self,
        df: DataFrame,
        column: str,
        replacing: Collection | None,
        files: Collection = (),
        cluster: bool = False,
    ) -> None:
        build = self._build_for(df.schema, column)
        folder = NewFolder(self.spark, f"{build.path}/_change-{uuid.uuid4().hex}")
        self._write(df, column, folder, cluster)
        staged_dirs = _list_partition_dirs(folder, column)
        if replacing is None:
            paths_to_add = [
                f"{d}/{file}"
                for d in staged_dirs.values()
                for file in folder.child(d).names()
            ]
            paths_to_remove = _resolve_file_paths(build, files)
        else:
            paths_to_add = list(staged_dirs.values())
            paths_to_remove = _list_partition_dirs(
                build.folder, column, [*staged_dirs, *replacing]
            ).values()
        self._swap(build, folder, paths_to_remove, paths_to_add)
        dropped_partitions = {
            None if value is None else str(value) for value in replacing or ()
        } - set(staged_dirs)
        self._refresh_partitions(build, staged_dirs, dropped_partitions)

    def _swap(
        self,
        build: Build,
        folder: NewFolder,
        paths_to_remove: Collection[str],
        paths_to_add: Collection[str],
    ) -> None:
        """Move replaced paths out of the build, and new ones in from the staging ``folder``."""
        staging_dir = folder.path.rpartition("/")[2]
        renames = [
            (name, f"{self._retire_to(build, name, staging_dir)}/{name}")
            for name in paths_to_remove
        ]
        renames += [(f"{staging_dir}/{name}", name) for name in paths_to_add]
        moves.commit_moves(
            build.folder, renames, record_as=f"{staging_dir}/_moves.json"
        )
        self._made_here.update(f"{build.path}/{name}" for name in paths_to_add)
        folder.remove()

    def _read_entries(
        self, build: Build, base_path: str, paths: Collection[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(build.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in paths))

    def _read_half_changed(
        self, build: Build, partitions: Collection | None
    ) -> DataFrame:
        """Read the post-commit state of an interrupted rewrite, including files still staged."""
        *renames, (_, record_path) = moves.read_pending_moves(build.folder)
        staging_dir = record_path.partition("/")[0]
        if not staging_dir.startswith(_REWRITE_DIR):
            raise LookupError(
                f"table {self} is half changed; let its job end or run it again"
            )
        source_paths = {source for source, _ in renames}
        dfs = []
        for folder in (build.folder, build.folder.child(staging_dir)):
            paths = (
                _list_data_files(folder, build.partition_by, partitions) - source_paths
            )
            dfs.append(self._read_entries(build, folder.path, paths))
        return DataFrame.unionByName(*dfs)

    def _retire_to(self, build: Build, name: str, staging_dir: str) -> str:
        """Return the directory to move a replaced partition or file to.

        Data written by this instance is deleted with the staging directory rather than retained;
        otherwise a stream would fill the disk.
        """
        is_own_write = f"{build.path}/{name}" in self._made_here
        return (
            f"{staging_dir}/_replaced"
            if is_own_write
            else f"{_SUPERSEDED_DIR}/{staging_dir}"
        )

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        folder: NewFolder,
        cluster: bool = False,
    ) -> None:
        writer = (repartition_for_write(df, partition_by) if cluster else df).write
        if partition_by:
            writer = writer.partitionBy(partition_by).options(
                **_PARTITION_WRITE_OPTIONS
            )
            if not cluster:
                enable_concurrent_writers(df.sparkSession)
        try:
            writer.parquet(folder.path)
        except (PySparkException, Py4JJavaError) as error:
            folder.remove()
            raise BuildError(
                f"could not write {self}: {_get_root_error_message(error)}"
            ) from error

    def _build_for(
        self, schema: StructType, partition_by: str | None, origin: str = "batch"
    ) -> Build:
        """Return the current build after validating its layout, or create an empty one."""
        build = self.recover()
        if build is None:
            folder = self._new_build_folder()
            return self._publish(
                folder, schema, partition_by=partition_by, origin=origin
            )
        existing_layout = _describe_layout(
            build.schema, build.partition_by, build.origin
        )
        incoming_layout = _describe_layout(schema, partition_by, origin)
        if existing_layout != incoming_layout:
            raise BuildError(
                f"{self} holds {existing_layout} and cannot take {incoming_layout}"
            )
        return build

    def _publish(
        self, folder: Folder, schema: StructType, **metadata: str | None
    ) -> Build:
        build = _finalize_build(folder, schema, **metadata)
        self._refresh(build)
        log.info("published %s at %s", self, build.path)
        return build

    def _refresh(self, build: Build, overrides: Descriptions = Descriptions()) -> None:
        if catalog := self.warehouse.catalog:
            catalog.register(
                self.layer,
                self.name,
                build.path,
                build.schema,
                build.partition_by,
                declared=self.warehouse.declarations(),
                overriding=overrides,
            )

    def _refresh_partitions(
        self, build: Build, written: Collection, dropped: Collection
    ) -> None:
        catalog = self.warehouse.catalog
        if catalog and catalog.lies_at(self.layer, self.name, build.path):
            catalog.change_partitions(
                self.layer, self.name, build.partition_by, written, dropped
            )
        else:
            self._refresh(build)

    def _build_names(self) -> list[str]:
        return [
            name for name in self._folder.names() if re.fullmatch(r"\d{8}-\w+", name)
        ]

    def _new_build_folder(self) -> NewFolder:
        catalog = self.warehouse.catalog
        if catalog and catalog.is_managed(self.layer, self.name):
            raise BuildError(f"the catalog entry {self} belongs to someone else")
        version = max((int(name[:8]) for name in self._build_names()), default=0) + 1
        return NewFolder(
            self.spark, f"{self._folder.path}/{version:08d}-{uuid.uuid4().hex[:8]}"
        )


def repartition_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance ``df`` by the partition column to reduce the number of output files.

    Spark splits skewed partitions based on their size in bytes, but duplicate rows compress to
    almost nothing, so the rows are also salted. The salt is derived from the input partition ID
    because, unlike a random number, it is stable across task retries.
    """
    if partition_by is None:
        return df
    salted_df = df.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.hint("rebalance", partition_by, "_salt").drop("_salt")


def _finalize_build(
    folder: Folder, schema: StructType, **metadata: str | None
) -> Build:
    # Spark places the partition column last on read.
    ordered_fields = sorted(
        schema, key=lambda field: field.name == metadata.get("partition_by")
    )
    build = Build(folder, StructType(ordered_fields), **metadata)
    folder.write_text(
        _DESCRIPTOR_FILE, json.dumps({"schema": build.schema.jsonValue(), **metadata})
    )
    return build


def _list_partition_dirs(
    folder: Folder, column: str | None, values: Collection | None = None
) -> dict[str | None, str]:
    """Map partition values (as strings) to directory names, optionally filtered to ``values``."""
    if column is None:
        raise ValueError(f"{folder.path} is not partitioned")
    requested = (
        None if values is None else {None if v is None else str(v) for v in values}
    )
    dir_values = [
        _NULL_PARTITION if value is None else value for value in requested or ()
    ]
    if 0 < len(dir_values) <= _FEW_PARTITIONS_THRESHOLD and all(
        re.fullmatch(r"[\w-]+", v, re.ASCII) for v in dir_values
    ):
        entries = [
            f"{column}={raw}"
            for raw in sorted(dir_values)
            if folder.holds(f"{column}={raw}")
        ]
    else:
        entries = folder.names()
    partition_dirs = {}
    for name in entries:
        prefix, _, raw = name.partition("=")
        if prefix == column:
            partition_dirs[None if raw == _NULL_PARTITION else unquote(raw)] = name
    return {
        value: name
        for value, name in partition_dirs.items()
        if requested is None or value in requested
    }


def _get_file_prefixes(
    folder: Folder, column: str | None, values: Collection | None = None
) -> dict[str | None, str]:
    """Map partition values to file path prefixes. An unpartitioned table has one empty prefix."""
    if column is None:
        return {None: ""}
    return {
        value: f"{name}/"
        for value, name in _list_partition_dirs(folder, column, values).items()
    }


def _list_data_files(
    folder: Folder, column: str | None, values: Collection | None = None
) -> set[str]:
    prefixes = _get_file_prefixes(folder, column, values).values()
    return {
        prefix + name
        for prefix in prefixes
        for name in folder.child(prefix).data_files()
    }


def _resolve_file_paths(build: Build, files: Collection[tuple]) -> list[str]:
    if not files:
        return []
    prefixes = _get_file_prefixes(
        build.folder, build.partition_by, {value for value, _ in files}
    )
    return [
        prefixes[None if value is None else str(value)] + name for value, name in files
    ]


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(_IDENTIFIER_PATTERN, name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a name made of letters, digits and underscores"
        )
    return name.lower()


def _describe_layout(schema: StructType, partition_by: str | None, origin: str) -> str:
    columns = sorted(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = f" partitioned by {partition_by}" if partition_by else ""
    return f"{origin} rows of ({', '.join(columns)}){partition_clause}"


def _get_root_error_message(error: Exception) -> str:
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        return cause.toString().splitlines()[0]
    return str(error).splitlines()[0]
