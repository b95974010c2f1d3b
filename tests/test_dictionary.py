"""Tests for catalog descriptions and for building from externally managed catalog tables."""

import json
import uuid

import pytest

from curbline import Warehouse
from curbline.jobs.bronze import Bronze
from curbline.jobs.dictionary import build_data_dictionary, describe
from curbline.operators.columns import MissingColumnsError
from curbline.plans import trips
from curbline.queries.layers import describe_layers
from curbline.sources.descriptions import Descriptions
from tests.building import df_from_dicts, make_trip, trip_on
from tests.comparing import collect_dicts, to_sorted_rows

LAYERS = ("raw", "bronze", "silver", "gold", "monitoring")


@pytest.fixture
def listed(spark):
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        yield warehouse


@pytest.fixture
def theirs(spark):
    """Create an external schema containing a partitioned ORC trips table with reordered columns."""
    schema = f"theirs_{uuid.uuid4().hex}"
    df = df_from_dicts(spark, [make_trip(), trip_on(1, vendor_id=None)])
    spark.sql(f"CREATE SCHEMA {schema}")
    writer = df.select(sorted(df.columns)).write.format("orc").partitionBy("VendorID")
    writer.saveAsTable(f"{schema}.landed")
    return schema


def collect_descriptions(warehouse: Warehouse) -> dict:
    return {
        ".".join(filter(None, row[:3])): row.description
        for row in build_data_dictionary(warehouse).collect()
    }


def test_most_qualified_name_takes_precedence():
    descriptions = Descriptions(
        columns={"id": "any", "Things.ID": "things", "a.things.id": "ours"}
    )
    paths = [
        ("a", "things", "id"),
        ("b", "things", "Id"),
        ("a", "x", "id"),
        ("a", "things", "n"),
    ]
    assert [descriptions.of(*path) for path in paths] == ["ours", "things", "any", None]


@pytest.mark.parametrize(
    "wrong", [{"views": {}}, {"tables": []}, {"tables": {"t": " "}}, [1]]
)
def test_rejects_invalid_descriptions(wrong):
    with pytest.raises(ValueError):
        Descriptions.from_json(json.dumps(wrong))


def test_describe_updates_only_matching_catalog_entries(spark, listed):
    df = spark.range(2).selectExpr("id", "id AS trip_id", "id AS day")
    listed.table("bronze.things").replace(df)
    listed.table("bronze.days").replace(df, partition_by="day")
    before = collect_descriptions(listed)
    special_text = "it's a \\ and a\nsecond `line`; ü"
    descriptions = Descriptions(
        layers={"bronze": special_text, "sandbox": "For trials"},
        tables={"things": special_text},
        columns={"things.id": special_text, "day": "The day"},
    )
    describe(listed, descriptions)
    changed = {
        name: text
        for name, text in collect_descriptions(listed).items()
        if text != before.get(name)
    }
    assert {name: changed.pop(name) for name in [*changed] if "bronze" in name} == {
        **dict.fromkeys(["bronze", "bronze.things", "bronze.things.id"], special_text),
        **dict.fromkeys(["bronze.things.day", "bronze.days.day"], "The day"),
    }
    assert set(changed) == {*LAYERS, "sandbox"} - {"bronze"}
    column_info = spark.sql(
        f"DESCRIBE {listed.catalog.sql_name('bronze', 'things')}"
    ).first()
    assert (column_info.col_name, column_info.comment) == ("id", special_text)
    assert spark.table(listed.catalog.sql_name("bronze", "days")).count() == 2


def test_descriptions_persist_after_rebuild_with_new_schema(spark, listed):
    describe(
        listed,
        Descriptions(tables={"things": "Declared first"}, columns={"later": "New"}),
    )
    table = listed.table("gold.things")
    table.replace(spark.range(1))
    name = listed.catalog.sql_name("gold", "things")
    spark.sql(f"ALTER TABLE {name} ALTER COLUMN id COMMENT 'By hand'")
    table.replace(spark.range(1).selectExpr("1 AS later", "string(id) AS id"))
    expected = {"gold.things": "Declared first", "gold.things.id": "By hand"}
    assert (
        collect_descriptions(listed).items()
        >= (expected | {"gold.things.later": "New"}).items()
    )


def test_restores_catalog_from_warehouse(spark, listed):
    listed.table("gold.things").replace(spark.range(3))
    for text in ("First", "Second", "Second"):
        describe(listed, Descriptions(tables={"things": text}))
    assert len(listed.declarations()) == 3
    restored = Warehouse(spark, listed.root, prefix="restored_")
    describe(restored)
    assert collect_descriptions(restored) == collect_descriptions(listed)
    assert (
        collect_descriptions(restored)["gold.things"],
        spark.table("restored_gold.things").count(),
    ) == (
        "Second",
        3,
    )


@pytest.mark.parametrize("folder", ["awkward_folder", "empty_folder"])
def test_data_dictionary_describes_bronze_tables(spark, request, folder):
    schemas = spark.catalog.listDatabases()
    rows = collect_dicts(describe_layers(spark, str(request.getfixturevalue(folder))))
    assert spark.catalog.listDatabases() == schemas
    entries = {
        (row["layer"], row["table_name"], row["column_name"]): row for row in rows
    }
    assert len(rows) == len(entries) == 70

    staged_types = {f.name: f.source_type.simpleString() for f in trips.FIELDS}
    staged_types |= dict.fromkeys(trips.TIME_COLUMNS, "bigint") | {
        "reason_flag": "string"
    }
    clean_types = {
        name: data_type.simpleString() for name, data_type in trips.CLEAN_TYPES.items()
    }
    tables = {
        trips.STAGED_TABLE: staged_types,
        trips.CLEAN_TABLE: clean_types,
        trips.REJECTED_TABLE: staged_types,
    }
    for table, types in tables.items():
        for position, (name, data_type) in enumerate(
            ({"trip_id": "string"} | types).items(), start=1
        ):
            row = entries["bronze", table, name]
            assert (row["position"], row["data_type"]) == (position, data_type)
    assert {key[0] for key in entries if key[1] is None} == set(LAYERS)
    described_columns = (None, "trip_id", "vendor_id", "reason_flag", "payment_type")
    assert all(
        row["description"]
        for key, row in entries.items()
        if key[2] in described_columns
    )
    for name in trips.TIME_COLUMNS:
        assert (
            "nanoseconds" in entries["bronze", trips.STAGED_TABLE, name]["description"]
        )
        assert (
            "nanoseconds"
            not in entries["bronze", trips.CLEAN_TABLE, name]["description"]
        )


@pytest.mark.parametrize(
    "name", ["{}.landed", "spark_catalog.{}.LANDED", "`{}`.`landed`"]
)
def test_stages_external_table_by_any_identifier_without_modifying_it(
    spark, warehouse, theirs, name
):
    def snapshot_source() -> tuple:
        metadata = spark.sql(f"DESCRIBE EXTENDED {theirs}.landed").collect()
        return metadata, sorted(spark.table(f"{theirs}.landed").inputFiles())

    bronze = Bronze(warehouse)
    before = snapshot_source()
    bronze.build_from_table(name.format(theirs))
    expected_df = trips.stage(
        df_from_dicts(spark, [make_trip(), trip_on(1, vendor_id=None)])
    )
    assert to_sorted_rows(bronze.staged.read()) == to_sorted_rows(expected_df)
    assert (bronze.clean.read().count(), snapshot_source()) == (2, before)


def test_missing_table_or_column_leaves_bronze_unchanged(spark, warehouse, theirs):
    bronze = Bronze(warehouse)
    bronze.build_from_table(f"{theirs}.landed")
    build_paths = [table.require().path for table in bronze.tables()]
    spark.sql(
        f"CREATE VIEW {theirs}.narrow AS SELECT * EXCEPT (extra) FROM {theirs}.landed"
    )
    with pytest.raises(MissingColumnsError, match="extra"):
        bronze.build_from_table(f"spark_catalog.{theirs}.narrow")
    for name in (f"spark_catalog.{theirs}.absent", "nowhere.landed", "absent"):
        with pytest.raises(LookupError, match="no table named"):
            bronze.build_from_table(name)
    assert [table.require().path for table in bronze.tables()] == build_paths
