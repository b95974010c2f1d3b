"""Catalog entries for stored tables, so that SQL users can discover and query them."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from curbline.functions.names import quoted, sql_string_literal
from curbline.sources.descriptions import Descriptions, resolve_description


class ColumnEntry(NamedTuple):
    name: str
    data_type: str
    is_partition: bool
    description: str | None

    def can_become(self, other: ColumnEntry) -> bool:
        """Return whether this column can be altered in place to match ``other``.

        Only the description of a non-partition column can be altered.
        """
        altered = (
            self if self.is_partition else self._replace(description=other.description)
        )
        return altered == other


@dataclass(frozen=True)
class TableEntry:
    description: str | None
    columns: list[ColumnEntry]

    def descriptions(self, name: str) -> Descriptions:
        """Return this entry's non-blank descriptions, using ``name`` as the table name."""

        def drop_blank(comments: dict) -> dict:
            return {
                key: text for key, text in comments.items() if text and text.strip()
            }

        columns = {column.name: column.description for column in self.columns}
        return Descriptions(
            tables=drop_blank({name: self.description}), columns=drop_blank(columns)
        )


@dataclass(frozen=True)
class Catalog:
    """The catalog entries of one warehouse, where each layer maps to the schema ``prefix + layer``.

    If ``home`` is set, the schema directories are located under it. The tables are external, so
    their data is not stored in those directories.
    """

    spark: SparkSession
    prefix: str = ""
    home: str | None = None

    def sql_name(self, layer: str, name: str | None = None) -> str:
        """Return the quoted SQL identifier of a layer, or of a table in it."""
        schema = quoted(self.prefix + layer)
        return f"{schema}.{quoted(name)}" if name else schema

    def layers(self) -> dict[str, str | None]:
        """Return the description of every schema with this catalog's prefix, keyed by layer."""
        schemas = self.spark.catalog.listDatabases(f"{self.prefix}*")
        return {
            s.name.removeprefix(self.prefix): s.description or None for s in schemas
        }

    def table_names(self, layer: str) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.sql_name(layer)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def entry(self, layer: str, name: str) -> TableEntry | None:
        table = self.sql_name(layer, name)
        catalog = self.spark.catalog
        if not catalog.tableExists(table):
            return None
        columns = [
            ColumnEntry(c.name, c.dataType, c.isPartition, c.description)
            for c in catalog.listColumns(table)
        ]
        return TableEntry(catalog.getTable(table).description, columns)

    def is_managed(self, layer: str, name: str) -> bool:
        """Return whether the name refers to a managed table or a view."""
        table = self.sql_name(layer, name)
        catalog = self.spark.catalog
        return (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        )

    def lies_at(self, layer: str, name: str, path: str) -> bool:
        """Return whether the table is registered with ``path`` as its location."""
        table = self.sql_name(layer, name)
        if not self.spark.catalog.tableExists(table):
            return False
        (details,) = self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()
        return json.loads(details).get("location") == path

    def create_layer(self, layer: str, description: str | None) -> None:
        """Create the layer's schema if it does not exist."""
        location = (
            f" LOCATION {sql_string_literal(f'{self.home}/{layer}')}"
            if self.home
            else ""
        )
        schema = self.sql_name(layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema}{_comment_clause(description)}{location}"
        )

    def describe_layer(self, layer: str, description: str) -> None:
        self.spark.sql(
            f"COMMENT ON SCHEMA {self.sql_name(layer)} IS {sql_string_literal(description)}"
        )

    def register(
        self,
        layer: str,
        name: str,
        path: str,
        schema: StructType,
        partition_by: str | None,
        *,
        declared: Sequence[Descriptions] = (),
        overriding: Descriptions = Descriptions(),
    ) -> None:
        """Point the external table ``layer.name`` at ``path``, creating it and its layer if absent.

        An entry with matching columns is altered in place, so it stays available to readers.
        Whether it is altered or recreated, descriptions come from ``overriding`` first, then from
        the existing entry (whoever wrote them), then from the first match in ``declared``.
        """
        if self.is_managed(layer, name):
            raise ValueError(f"{layer}.{name} is not an external table")
        self.create_layer(layer, resolve_description(declared, layer))
        table = self.sql_name(layer, name)
        existing = self.entry(layer, name)
        sources = [
            overriding,
            *([existing.descriptions(name)] if existing else []),
            *declared,
        ]

        def to_column_entry(field: StructField) -> ColumnEntry:
            description = resolve_description(sources, layer, name, field.name)
            data_type = field.dataType.simpleString()
            return ColumnEntry(
                field.name, data_type, field.name == partition_by, description
            )

        desired = TableEntry(
            resolve_description(sources, layer, name), [*map(to_column_entry, schema)]
        )
        # Changing a table's location does not update the locations of its partitions.
        if _can_alter_in_place(existing, desired) and (
            not partition_by or self.lies_at(layer, name, path)
        ):
            self._alter(table, existing, desired, path)
        else:
            self._recreate(table, desired, path)
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)

    def forget(self, layer: str, name: str) -> None:
        """Drop an external table from the catalog, leaving its data files in place."""
        if not self.is_managed(layer, name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(layer, name)}")

    def change_partitions(
        self, layer: str, name: str, column: str, added: Collection, dropped: Collection
    ) -> None:
        """Add and drop the given partitions in the catalog without scanning the others."""
        table = self.sql_name(layer, name)

        def to_partition_specs(values: Collection) -> list[str]:
            literals = (
                "NULL" if value is None else sql_string_literal(value)
                for value in values
            )
            return [f"PARTITION ({quoted(column)} = {literal})" for literal in literals]

        if added:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(to_partition_specs(added))}"
            )
        if dropped:
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS {', '.join(to_partition_specs(dropped))}"
            )
        self.spark.catalog.refreshTable(table)

    def _alter(
        self, table: str, existing: TableEntry, desired: TableEntry, path: str
    ) -> None:
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string_literal(path)}")
        if desired.description not in (None, existing.description):
            self.spark.sql(
                f"COMMENT ON TABLE {table} IS {sql_string_literal(desired.description)}"
            )
        for existing_column, column in zip(existing.columns, desired.columns):
            if column.description not in (None, existing_column.description):
                clause = f"{quoted(column.name)}{_comment_clause(column.description)}"
                self.spark.sql(f"ALTER TABLE {table} ALTER COLUMN {clause}")

    def _recreate(self, table: str, desired: TableEntry, path: str) -> None:
        columns = ", ".join(
            f"{quoted(c.name)} {c.data_type}{_comment_clause(c.description)}"
            for c in desired.columns
        )
        clauses = [
            f"PARTITIONED BY ({quoted(c.name)})"
            for c in desired.columns
            if c.is_partition
        ]
        clauses += [
            _comment_clause(desired.description),
            f"LOCATION {sql_string_literal(path)}",
        ]
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {' '.join(clauses)}"
        )


def _can_alter_in_place(existing: TableEntry | None, desired: TableEntry) -> bool:
    if existing is None or len(existing.columns) != len(desired.columns):
        return False
    return all(map(ColumnEntry.can_become, existing.columns, desired.columns))


def _comment_clause(description: str | None) -> str:
    return f" COMMENT {sql_string_literal(description)}" if description else ""
