"""Tests that compaction reduces file counts, preserves rows and leaves tables intact on failure."""

import itertools

import pytest
from pyspark.sql import Observation

from curbline import BuildError, Table, Warehouse
from curbline.jobs import compacting
from curbline.jobs.compacting import CompactionReport, compact
from curbline.sources.folders import Folder
from tests.building import FEED_ARROW_SCHEMA, at, df_from_tuples
from tests.comparing import column, to_sorted_rows
from tests.watching import watched_reads


def create_fragmented_table(warehouse: Warehouse) -> Table:
    """Create a table with duplicate rows, two three-file partitions and one single-file partition."""
    table = warehouse.table("bronze.things")
    schema = "id int, part string"
    table.append(df_from_tuples(warehouse.spark, [(0, "whole")], schema), "part")
    for row_id in (1, 1, None):
        df = df_from_tuples(
            warehouse.spark, [(row_id, "a b/c"), (row_id, None)], schema
        )
        table.append(df, "part")
    return warehouse.table("bronze.things")


def count_files_by_partition(table: Table) -> dict:
    return {partition: len(sizes) for partition, sizes in table.files()}


@pytest.mark.parametrize("files_per_change", [10_000, 2])
def test_compaction_merges_small_files_and_is_idempotent(
    spark, monkeypatch, files_per_change
):
    monkeypatch.setattr(compacting, "FILES_PER_CHANGE", files_per_change)
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        table = create_fragmented_table(warehouse)
        name = warehouse.catalog.sql_name("bronze", "things")
        rows = to_sorted_rows(spark.table(name))
        untouched_files = table.read(["whole"]).inputFiles()
        assert compact(warehouse, str(table)) == CompactionReport(7, 3)
        assert to_sorted_rows(table.read()) == to_sorted_rows(spark.table(name)) == rows
        assert table.read(["whole"]).inputFiles() == untouched_files
        files = set(table.read().inputFiles())
        assert compact(warehouse, str(table)) == CompactionReport(3, 3)
        assert set(table.read().inputFiles()) == files


def test_compacted_files_are_near_target_size(spark, warehouse):
    table = warehouse.table("plain")
    target_bytes = 100_000
    table.replace(
        spark.range(0, 60_000, numPartitions=40).selectExpr("xxhash64(id) AS id")
    )
    report = compact(warehouse, "plain", target_bytes)
    ((_, sizes),) = table.files()
    assert report.files_before == 40 and 5 <= report.files_after <= 7
    assert all(
        target_bytes / 2 <= size <= target_bytes for size in sorted(sizes.values())[1:]
    )
    assert table.read().distinct().count() == table.read().count() == 60_000
    compact(warehouse, "plain", target_bytes)
    assert list(table.files()) == [(None, sizes)]


def test_highly_compressible_duplicates_are_spread_across_tasks(spark, warehouse):
    table = warehouse.table("copies")
    table.replace(spark.range(0, 800_000, numPartitions=16).selectExpr("0 AS id"))
    assert compact(warehouse, "copies", target_bytes=800_000) == CompactionReport(16, 4)
    files = list(table.files())
    compact(warehouse, "copies", target_bytes=800_000)
    assert (list(table.files()), table.read().count()) == (files, 800_000)


@pytest.mark.parametrize("renames_made", [0, 1, 7, 9])
def test_table_stays_readable_after_compaction_crash(
    warehouse, monkeypatch, renames_made
):
    table = create_fragmented_table(warehouse)
    move = Folder.move
    calls = itertools.count()
    rows = to_sorted_rows(table.read())

    def move_or_crash(folder: Folder, source: str, target: str) -> None:
        if next(calls) >= renames_made:
            raise SystemExit
        move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "move", move_or_crash)
        compact(warehouse, str(table))
    assert to_sorted_rows(table.read()) == rows
    assert column(table.read([None]), "id") == [1, 1, None]
    assert compact(warehouse, str(table)).files_after == 3
    assert to_sorted_rows(table.read()) == rows


def test_catalog_table_is_complete_after_failed_rename(spark, monkeypatch):
    move, calls = Folder.move, itertools.count()

    def flaky_move(folder: Folder, source: str, target: str) -> None:
        if next(calls) == 3:
            raise OSError("the store is busy")
        move(folder, source, target)

    with Warehouse.scratch_in_catalog(spark) as warehouse:
        table = create_fragmented_table(warehouse)
        name = warehouse.catalog.sql_name("bronze", "things")
        rows = to_sorted_rows(spark.table(name))
        monkeypatch.setattr(Folder, "move", flaky_move)
        with pytest.raises(OSError, match="busy"):
            compact(warehouse, str(table))
        assert to_sorted_rows(spark.table(name)) == rows


def test_files_with_missing_rows_are_not_committed(warehouse, monkeypatch):
    table = create_fragmented_table(warehouse)
    look_up = compacting.look_up
    monkeypatch.setattr(
        compacting, "look_up", lambda *args: look_up(*args).dropna(subset="id")
    )
    with pytest.raises(BuildError, match="do not hold the same rows"):
        compact(warehouse, str(table))
    assert count_files_by_partition(table) == {"whole": 1, "a b/c": 3, None: 3}


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.replace(1, 2, "id"),
        lambda df: df.fillna(0, "id"),
        lambda df: df.filter("id > 5"),
    ],
    ids=["changed", "filled", "emptied"],
)
def test_files_with_mismatched_rows_are_not_committed(warehouse, monkeypatch, damage):
    table = create_fragmented_table(warehouse)
    look_up = compacting.look_up
    monkeypatch.setattr(compacting, "look_up", lambda *args: damage(look_up(*args)))
    with pytest.raises(BuildError, match="do not hold the same rows"):
        compact(warehouse, str(table))
    assert count_files_by_partition(table) == {"whole": 1, "a b/c": 3, None: 3}


def test_verification_does_not_rescan_source_files(spark, warehouse):
    table = warehouse.table("odd")
    edge_case_exprs = [
        "nullif(id % 2, 0) AS `a.b`",
        "double('NaN') AS mark",
        "map('k', array(id % 2)) AS sign",
    ]
    table.replace(
        spark.range(0, 12, numPartitions=4).selectExpr(
            *edge_case_exprs, "string(NULL) AS text"
        )
    )
    rows = sorted(map(str, table.read().collect()))
    source_file = table.read().inputFiles()[0]
    with watched_reads() as reads:
        assert compact(warehouse, "odd") == CompactionReport(4, 1)
    assert sorted(map(str, table.read().collect())) == rows
    assert reads.of(source_file) == 2


def test_double_counted_checksum_falls_back_to_rescan(warehouse, monkeypatch):
    table = create_fragmented_table(warehouse)
    get_metrics = Observation.get.fget
    rows = to_sorted_rows(table.read())
    doubled_metrics = property(
        lambda obs: {name: 2 * value for name, value in get_metrics(obs).items()}
    )
    monkeypatch.setattr(Observation, "get", doubled_metrics)
    source_file = table.read([None]).inputFiles()[0]
    with watched_reads() as reads:
        assert compact(warehouse, str(table)) == CompactionReport(7, 3)
    assert (to_sorted_rows(table.read()), reads.of(source_file)) == (rows, 3)


def test_compacts_empty_files(spark, warehouse):
    table = warehouse.table("empty")
    empty_df = spark.range(0)
    table.replace(empty_df)
    empty_df.write.mode("append").parquet(table.require().path)
    assert compact(warehouse, "empty") == CompactionReport(2, 1)
    assert table.read().count() == 0


def test_compaction_rejects_external_files(spark, warehouse, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "theirs"))
    warehouse.table("things").adopt(str(tmp_path / "theirs"))
    with pytest.raises(BuildError, match="someone else"):
        compact(warehouse, "things")
