"""Test the CLI commands, chained as a scheduler would run them."""

import json

import pytest

from curbline import Warehouse
from curbline.cli import CHECK_FAILED, JOB_FAILED, main
from curbline.jobs.marts import MARTS
from tests.building import (
    FEED_ARROW_SCHEMA,
    ZONE_ARROW_SCHEMA,
    at,
    make_delivery,
    df_from_dicts,
    make_trip,
    trip_on,
    write,
)
from tests.comparing import assert_tables_equal, column, run_reference_query


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args) -> int:
        return main(
            [*map(str, args), "--warehouse", str(tmp_path / "warehouse")], spark
        )

    return run_command


def test_exit_code_distinguishes_check_failures_from_job_failures(
    run, spark, tmp_path, capsys
):
    assert run("check") == JOB_FAILED
    assert run("refresh", tmp_path / "absent.parquet") == JOB_FAILED
    assert run("refresh", write(tmp_path / "sound.parquet", [make_trip()])) == 0
    assert (
        run("refresh", write(tmp_path / "twice.parquet", [make_trip(), make_trip()]))
        == CHECK_FAILED
    )
    assert (
        run("refresh", write(tmp_path / "huge.parquet", [make_trip(extra=1e9)]))
        == JOB_FAILED
    )
    assert spark.table("bronze.stg_taxi_trips_clean").count() == 2
    assert run("dedupe") == 0

    checks_path = tmp_path / "checks.json"
    check_config = {
        "check": "accepted_values",
        "table": "stg_taxi_trips",
        "column": "vendor_id",
    }
    checks_path.write_text(json.dumps([check_config | {"values": [1]}]))
    assert run("check", "--checks", checks_path) == CHECK_FAILED
    capsys.readouterr()
    assert run("superseded", "bronze.stg_taxi_trips_clean") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_monthly_pipeline_runs_step_by_step(run, spark, tmp_path):
    first_path = write(
        tmp_path / "first.parquet", [make_trip(), trip_on(1, trip_distance=0.0)]
    )
    feed_path = write(
        tmp_path / "feed.parquet",
        [make_delivery(1, at(days=3), trip_on(1))],
        FEED_ARROW_SCHEMA,
    )
    steps = [
        ("load", first_path),
        ("bronze",),
        ("replay", feed_path),
        ("merge", feed_path),
        ("append", write(tmp_path / "second.parquet", [make_trip(), trip_on(2)])),
        ("check",),
        ("log-run", "january"),
        ("backfill", "january", first_path),
        ("versions", feed_path),
    ]
    assert [run(*step) for step in steps] == [0] * len(steps)
    assert spark.table("bronze.stg_taxi_trips_clean").count() == 3
    assert spark.table("bronze.stg_taxi_trips_rejected").count() == 0
    assert column(spark.table("gold.daily_zone_totals"), "trips") == [1, 1, 1]
    assert column(spark.table("monitoring.quality_runs"), "n_clean") == [3]


def test_overflowing_trips_fail_without_writes_or_are_quarantined(run, spark, tmp_path):
    def get_row_counts() -> list[int]:
        suffixes = ("", "_clean", "_rejected", "_quarantine")
        tables = (
            Warehouse(spark, str(tmp_path / "warehouse")).table(
                f"bronze.stg_taxi_trips{suffix}"
            )
            for suffix in suffixes
        )
        return [table.read().count() if table.exists() else 0 for table in tables]

    first_path = write(
        tmp_path / "first.parquet", [make_trip(), trip_on(1, trip_distance=0.0)]
    )
    second_path = write(
        tmp_path / "second.parquet", [trip_on(2), trip_on(1, total_amount=1e9)]
    )
    overflow_feed_path = write(
        tmp_path / "huge.parquet",
        [make_delivery(1, at(days=3), trip_on(1, trip_distance=1e7))],
        FEED_ARROW_SCHEMA,
    )
    valid_feed_path = write(
        tmp_path / "sound.parquet",
        [make_delivery(2, at(days=4), trip_on(1))],
        FEED_ARROW_SCHEMA,
    )
    assert run("refresh", first_path) == 0
    for step in (
        ("append", second_path),
        ("merge", overflow_feed_path),
        ("replay", overflow_feed_path),
    ):
        assert (run(*step), get_row_counts()) == (JOB_FAILED, [2, 1, 1, 0])
    assert (run("replay", overflow_feed_path, "--quarantine"), get_row_counts()) == (
        0,
        [2, 1, 1, 0],
    )
    assert (run("append", second_path, "--quarantine"), get_row_counts()) == (
        0,
        [4, 2, 1, 1],
    )
    assert (run("merge", overflow_feed_path, "--quarantine"), get_row_counts()) == (
        0,
        [4, 2, 0, 2],
    )
    assert (run("merge", valid_feed_path), get_row_counts()) == (0, [4, 3, 0, 1])
    assert column(spark.table("gold.daily_zone_totals"), "trips") == [1, 1, 1]
    assert (run("refresh", first_path), get_row_counts()) == (0, [2, 1, 1, 0])


def test_stages_existing_table_and_adds_catalog_descriptions(run, spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS ext")
    df_from_dicts(spark, [make_trip(), trip_on(1)]).write.saveAsTable("ext.landed")
    source_files = spark.table("ext.landed").inputFiles()
    assert run("bronze", "--table", "ext.landed", "--layer", "described") == 0
    assert spark.table("described.stg_taxi_trips_clean").count() == 2
    assert spark.table("ext.landed").inputFiles() == source_files
    assert (
        "valid trips"
        in spark.catalog.getTable("described.stg_taxi_trips_clean").description
    )
    assert "MD5" in spark.catalog.listColumns("described.stg_taxi_trips")[0].description


def test_builds_marts_from_stored_clean_table(run, spark, awkward_folder):
    assert run("refresh", awkward_folder / "yellow_trips.parquet") == CHECK_FAILED
    zones_path = awkward_folder / "taxi_zones.parquet"
    codes_path = awkward_folder / "trip_codes.parquet"
    assert run("marts", "--zones", zones_path, "--codes", codes_path) == 0
    for name in MARTS:
        assert_tables_equal(
            spark.table(name),
            run_reference_query(name.replace(".", "_"), awkward_folder),
        )


def test_offer_publishes_unless_audit_fails(run, spark, tmp_path):
    zones_path = write(tmp_path / "zones.parquet", [], ZONE_ARROW_SCHEMA)
    checks_path = tmp_path / "checks.json"
    trips_path = write(
        tmp_path / "trips.parquet", [make_trip(), trip_on(1, fare_amount=-5.0)]
    )
    offer_args = (
        "offer",
        "january",
        trips_path,
        "--zones",
        zones_path,
        "--layer",
        "offered",
    )
    assert run(*offer_args) == CHECK_FAILED
    assert not spark.catalog.tableExists("offered.stg_taxi_trips_clean")
    refunds_sql = "SELECT * FROM stg_taxi_trips_clean WHERE fare_amount < 0"
    check_config = {
        "name": "refunds",
        "table": "stg_taxi_trips_clean",
        "sql": refunds_sql,
    }
    checks_path.write_text(json.dumps([check_config | {"error_above": "50%"}]))
    assert run(*offer_args, "--checks", checks_path) == 0
    assert spark.table("offered.stg_taxi_trips_clean").count() == 2
    assert column(spark.table("monitoring.offers"), "status") == ["warn"]
    audit_args = ("audit", "--zones", zones_path, "--layer", "offered")
    assert (run(*audit_args), run(*audit_args, "--checks", checks_path)) == (
        CHECK_FAILED,
        0,
    )
    (published_source,) = column(spark.table("monitoring.offers"), "source_name")
    withdraw_args = ("withdraw", published_source, "--layer", "offered")
    assert (run(*withdraw_args), run(*withdraw_args)) == (0, JOB_FAILED)


def test_refreshes_all_layers_and_applies_descriptions(
    run, spark, awkward_folder, tmp_path, capsys
):
    zones_path = awkward_folder / "taxi_zones.parquet"
    codes_path = awkward_folder / "trip_codes.parquet"
    trips_path = write(tmp_path / "trips.parquet", [make_trip()])
    descriptions_path = tmp_path / "descriptions.json"
    assert (
        run("refresh-all", trips_path, "--zones", zones_path, "--codes", codes_path)
        == 0
    )
    assert spark.table("monitoring.table_sizes").count() == 13
    descriptions_path.write_text(
        json.dumps({"tables": {"gold.top_routes": "For the planning office"}})
    )
    assert run("describe", "--descriptions", descriptions_path) == 0
    assert (
        spark.catalog.getTable("gold.top_routes").description in capsys.readouterr().out
    )


def test_loads_json_then_compacts_and_diffs_tables(run, spark, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for name, text in (
        ("old", '{"n": 1}\n{"n": "one"}'),
        ("new", '{"n": 2}\n{"n": 2}'),
    ):
        (landing_dir / name).write_text(text)
        assert (
            run(
                "load",
                landing_dir,
                "--format",
                "json",
                "--schema",
                "n int",
                "--table",
                name,
            )
            == 0
        )
    assert run("compact", "raw.new") == run("diff", "raw.old", "raw.new") == 0
    stdout = capsys.readouterr().out
    assert "read 4 rows, loaded 3, set 1 aside" in stdout
    assert "2 files became 1" in stdout and "2 rows gained, 0 lost" in stdout
    assert column(spark.table("raw.new"), "n") == [1, 2, 2]


def test_streaming_commands_log_progress_and_alerts(
    run, spark, awkward_folder, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    files = {path.stem: path for path in awkward_folder.iterdir()}
    assert run("follow-metered", files["yellow_trips"], "--progress") == 0
    assert run("follow-recent", files["trip_feed"], "--horizon", "1 day") == 0
    assert (
        run("follow-overdue", files["trip_feed"], "--notices", files["feed_batches"])
        == 0
    )
    assert column(spark.table("monitoring.stream_progress"), "stream") == [
        "bronze_increments"
    ]
    assert spark.table("monitoring.overdue_batches").count() == 8
    assert run("follow-rejects", files["trip_feed"]) == 0
    alerts_df = spark.table("monitoring.unmended_rejects")
    assert_tables_equal(
        alerts_df, run_reference_query("stream_unmended_rejects", awkward_folder)
    )


def test_as_of_command_writes_point_in_time_snapshot(spark, tmp_path):
    versions = [
        make_delivery(n, at(days=n), make_trip(passenger_count=float(n)))
        for n in (1, 2, 3)
    ]
    feed_path = write(tmp_path / "feed.parquet", versions, FEED_ARROW_SCHEMA)
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["as-of", feed_path, "--at", "2023-01-03T12:00", "--output", output_path],
            spark,
        )
        == 0
    )
    assert column(spark.read.parquet(output_path), "passenger_count") == [2]


def test_query_command_writes_result(spark, awkward_folder, tmp_path):
    output_path = str(tmp_path / "result")
    args = [
        "query",
        "rule_overlap_counts",
        str(awkward_folder),
        "--output",
        output_path,
    ]
    assert main(args, spark) == 0
    assert_tables_equal(
        spark.read.parquet(output_path),
        run_reference_query("rule_overlap_counts", awkward_folder),
    )
