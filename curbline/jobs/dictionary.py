"""Data dictionary: descriptions are declared once and persisted in the catalog."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from curbline.sources.catalog import Catalog
from curbline.sources.descriptions import Descriptions, resolve_description
from curbline.sources.literals import create_small_dataframe
from curbline.sources.warehouse import Warehouse

_DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, position int, data_type string,"
    " description string"
)


def describe(warehouse: Warehouse, descriptions: Descriptions = Descriptions()) -> None:
    """Create any missing standard or declared layers and write the descriptions to the catalog.

    Descriptions of the given layers, tables and columns are overwritten; all others are unchanged.
    The declarations are also persisted in the warehouse, so they apply to tables built later, and
    calling this without descriptions restores a lost catalog's tables and descriptions.
    """
    catalog = _get_catalog(warehouse)
    warehouse.declare(descriptions)
    stored = warehouse.declarations()
    existing = catalog.layers()
    for layer in _list_layers(warehouse):
        comment = (
            descriptions.of(layer)
            or existing.get(layer)
            or resolve_description(stored, layer)
        )
        catalog.create_layer(layer, comment)
        if comment != existing.get(layer, comment):
            catalog.describe_layer(layer, comment)
        for table in warehouse.tables(layer):
            table.announce(descriptions)


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row for each layer, table and column currently in the catalog.

    Names below a row's level are null, and only column rows have a ``position`` and ``data_type``.
    Tables created in these layers by other writers are included. No data files are read.
    """
    catalog = _get_catalog(warehouse)
    layer_names = _list_layers(warehouse)
    layers = {
        layer: comment
        for layer, comment in catalog.layers().items()
        if layer in layer_names
    }
    return create_small_dataframe(
        warehouse.spark, _iter_catalog_entries(catalog, layers), _DICTIONARY_SCHEMA
    )


def _iter_catalog_entries(
    catalog: Catalog, layers: dict[str, str | None]
) -> Iterator[tuple]:
    for layer, description in layers.items():
        yield layer, None, None, None, None, description
        for name in catalog.table_names(layer):
            table = catalog.entry(layer, name)
            yield layer, name, None, None, None, table.description
            for position, column in enumerate(table.columns, start=1):
                yield layer, name, column.name, position, column.data_type, column.description


def _list_layers(warehouse: Warehouse) -> list[str]:
    declared = {
        layer.lower() for entry in warehouse.declarations() for layer in entry.layers
    }
    return sorted(declared.union(warehouse.layers()))


def _get_catalog(warehouse: Warehouse) -> Catalog:
    if warehouse.catalog is None:
        raise ValueError("this warehouse stays out of the catalog")
    return warehouse.catalog
