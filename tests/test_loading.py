"""Tests that loads are atomic and partition changes update the catalog without a full repair."""

import pyarrow as pa
import pytest

from curbline import Warehouse
from curbline.jobs import load
from curbline.sources.catalog import Catalog
from tests.building import (
    FILE_ARROW_SCHEMA,
    override_types,
    make_trip,
    df_from_tuples,
    write,
)
from tests.comparing import column, to_sorted_rows


def test_load_merges_schemas_across_files(warehouse, tmp_path):
    write(tmp_path / "files" / "a.parquet", [make_trip()])
    extended_schema = FILE_ARROW_SCHEMA.append(pa.field("note", pa.string()))
    write(tmp_path / "files" / "b.parquet", [make_trip(note="late")], extended_schema)
    load.load_file(warehouse, str(tmp_path / "files"))
    assert column(load.raw_table(warehouse).read(), "note") == ["late", None]


def test_rejects_files_with_conflicting_column_types(warehouse, tmp_path):
    write(tmp_path / "files" / "a.parquet", [make_trip()])
    write(
        tmp_path / "files" / "b.parquet",
        [make_trip(extra="x")],
        override_types(FILE_ARROW_SCHEMA, extra=pa.string()),
    )
    with pytest.raises(ValueError, match="different types"):
        load.load_file(warehouse, str(tmp_path / "files"))


def test_load_with_missing_rows_is_not_published(warehouse, tmp_path, monkeypatch):
    load.load_file(warehouse, write(tmp_path / "a.parquet", [make_trip()] * 3))
    monkeypatch.setattr(load, "encode_raw", lambda df: df.filter("VendorID = 1"))
    with pytest.raises(load.LoadError):
        load.load_file(
            warehouse,
            write(tmp_path / "b.parquet", [make_trip(), make_trip(vendor_id=1)]),
        )
    assert load.raw_table(warehouse).read().count() == 3


def test_partition_writes_update_catalog_incrementally(spark, tmp_path, monkeypatch):
    def make_df(*rows):
        return df_from_tuples(spark, rows, "n int, part string")

    table = Warehouse(spark, str(tmp_path / "warehouse")).table("changes.parts")
    table.replace(make_df((1, "a"), (2, "b")), partition_by="part")
    monkeypatch.setattr(
        Catalog, "register", lambda *_, **__: pytest.fail("registered anew")
    )
    table.append(make_df((3, None), (4, "c/d")), "part")
    table.replace_partitions(make_df((5, "b")), "part", ["a"])
    assert to_sorted_rows(spark.table("changes.parts")) == [
        (3, None),
        (4, "c/d"),
        (5, "b"),
    ]
