"""Tests for table writes, replacement and naming, and for scratch storage."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit

from curbline import BuildError, Warehouse
from curbline.sources import scratch
from tests.building import df_from_tuples
from tests.comparing import column, to_sorted_rows

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)


def with_failing_column(df):
    return df.withColumn("id", expr("IF(id < 0, id, raise_error('no'))"))


def make_dated_df(spark, *rows):
    return df_from_tuples(spark, rows, "id bigint, day date")


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_replace_updates_rows_and_schema_without_affecting_open_readers(
    spark, warehouse
):
    table = warehouse.table("bronze.things")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(1).selectExpr("'x' AS Name"))
    assert (table.read().columns, column(table.read(), "Name")) == (["Name"], ["x"])
    assert column(snapshot_df, "id") == [0, 1, 2]
    assert len(table.superseded()) == 1


def test_failed_replace_preserves_table_and_leaves_no_orphan_files(spark, warehouse):
    table = warehouse.table("things")
    with pytest.raises(BuildError):
        table.replace(with_failing_column(spark.range(1)))
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(BuildError, match="could not write default.things.*no"):
        table.replace(with_failing_column(spark.range(1)))
    assert column(table.read(), "id") == [0, 1]
    assert table.superseded() == []


def test_uncommitted_build_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("things")
    table.replace(spark.range(2))
    spark.range(9).write.parquet(f"{warehouse.root}/default/things/00000002-abandoned")
    assert Warehouse(spark, warehouse.root).table("things").read().count() == 2
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_layer_names_are_normalized_and_have_a_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), default_layer="sandbox")
    assert str(warehouse.table("Things", " BRONZE ")) == "bronze.things"
    assert str(warehouse.table("things")) == "sandbox.things"
    with pytest.raises(ValueError):
        warehouse.table("things", "../elsewhere")
    with pytest.raises(LookupError, match="sandbox.things"):
        warehouse.table("things").read()


def test_catalog_reflects_every_write(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("followed.things")
    table.replace(spark.range(2))
    assert spark.table("followed.things").count() == 2
    table.replace(spark.range(3))
    assert spark.table("followed.things").count() == 3
    table.replace(make_dated_df(spark, (1, MONDAY)), partition_by="day")
    assert to_sorted_rows(spark.table("followed.things")) == [(1, MONDAY)]
    table.append(make_dated_df(spark, (2, TUESDAY), (3, None)), partition_by="day")
    table.replace_partitions(make_dated_df(spark, (4, TUESDAY)), "day", [MONDAY])
    assert to_sorted_rows(spark.table("followed.things")) == [(3, None), (4, TUESDAY)]
    assert all(to_local_path(directory).exists() for directory in table.superseded())


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.sql("CREATE SCHEMA theirs")
    spark.range(5).write.saveAsTable("theirs.things")
    with pytest.raises(BuildError, match="belongs to someone else"):
        Warehouse(spark, str(tmp_path)).table("theirs.things").replace(spark.range(1))
    assert spark.table("theirs.things").count() == 5


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    table = warehouse.table("things")
    table.replace(
        make_dated_df(spark, (1, MONDAY), (2, TUESDAY), (3, None)), partition_by="day"
    )
    assert column(table.read([None, MONDAY]), "id") == [1, 3]
    table.replace_partitions(
        table.read([MONDAY]).withColumn("id", col("id") * 10), "day", [None]
    )
    assert to_sorted_rows(table.read()) == [(2, TUESDAY), (10, MONDAY)]
    with pytest.raises(BuildError):
        table.replace_partitions(
            with_failing_column(table.read()), "day", [MONDAY, TUESDAY]
        )
    assert to_sorted_rows(table.read()) == [(2, TUESDAY), (10, MONDAY)]


def test_superseded_partitions_are_deleted_only_if_written_by_same_run(
    spark, warehouse
):
    warehouse.table("things").replace(
        make_dated_df(spark, (0, MONDAY)), partition_by="day"
    )
    table = warehouse.table("things")
    for row_id in (1, 2, 3):
        table.replace_partitions(make_dated_df(spark, (row_id, MONDAY)), "day")
    (superseded_dir,) = table.superseded()
    assert column(spark.read.parquet(superseded_dir), "id") == [0]
    assert len(list(to_local_path(warehouse.root).rglob("*.parquet"))) == 2


def test_duplicate_rows_are_written_by_multiple_tasks(spark, warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = warehouse.table("things")
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        lit(1).alias("id"), lit(MONDAY)
    )
    table.replace(duplicates_df.toDF("id", "day"), partition_by="day")
    assert len(table.read().inputFiles()) >= 4


def test_partition_value_can_be_any_non_empty_string(spark, warehouse):
    table = warehouse.table("things")
    partition_value = "2023-01-01T00:00+01/00%"
    table.replace_partition(spark.range(2), "run", partition_value)
    table.replace_partition(spark.range(1), "run", "007")
    assert column(table.read(), "run") == ["007", partition_value, partition_value]
    table.replace_partition(spark.range(0), "run", partition_value)
    assert column(table.read(), "run") == ["007"]
    with pytest.raises(ValueError):
        table.replace_partition(spark.range(1), "run", "")


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("things")
    table.append(make_dated_df(spark, (1, MONDAY)), "day")
    with pytest.raises(BuildError, match="cannot take"):
        table.append(
            make_dated_df(spark, (1, MONDAY)).withColumn("id", lit(1.5)), "day"
        )


def test_external_files_are_read_in_place_and_never_modified(
    spark, warehouse, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    table = warehouse.table("things")
    table.adopt(str(tmp_path / "theirs"))
    assert table.read().count() == 2
    with pytest.raises(BuildError, match="holds adopted rows"):
        table.append(spark.range(1), "id")
    table.replace(spark.range(1))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 2
    assert not any("theirs" in directory for directory in table.superseded())


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scratch_file, *_ = scratch.materialize(spark.range(2)).inputFiles()
        assert to_local_path(scratch_file).is_relative_to(
            to_local_path(scratch.get_shared_folder(spark))
        )
    assert not to_local_path(scratch_file).exists()
    assert outer_scope_df.count() == 2


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
