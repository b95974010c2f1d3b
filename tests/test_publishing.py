"""Tests for SQL quality checks, the write-audit-publish flow and the refresh of all layers."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from curbline import BuildError, Warehouse
from curbline.jobs import layers, marts, publishing
from curbline.jobs.bronze import Bronze
from curbline.jobs.publishing import OfferBlocked, offer, publish_log_table
from curbline.operators.sql_checks import SqlCheck, evaluate
from curbline.sources.catalog import Catalog
from curbline.sources.releases import Release
from tests.building import (
    CODE_ARROW_SCHEMA,
    ZONE_ARROW_SCHEMA,
    df_from_dicts,
    make_trip,
    trip_on,
    write,
)
from tests.comparing import column, to_sorted_rows

REJECTS_CHECK = SqlCheck(
    "rejects", "stg_taxi_trips", "TABLE stg_taxi_trips_rejected", 0, "25%"
)


def make_month_df(spark, valid_count: int, invalid_count: int):
    return df_from_dicts(
        spark,
        [
            *map(trip_on, range(valid_count)),
            *[make_trip(trip_distance=0.0)] * invalid_count,
        ],
    )


def sizes(bronze: Bronze) -> list[int]:
    return [table.read().count() for table in bronze.tables()]


def get_build_paths(warehouse: Warehouse, *layer_names: str) -> dict:
    return {
        str(t): t.require().path
        for layer in layer_names
        for t in warehouse.tables(layer)
    }


@pytest.mark.parametrize(
    ("limits", "failures", "rows", "status"),
    [
        (("1%", "10%"), 10, 1000, "pass"),
        (("1%", "10%"), 11, 1000, "warn"),
        (("1%", "10%"), 100, 1000, "warn"),
        (("1%", "10%"), 101, 1000, "error"),
        (("0%", "0.7%"), 7, 1000, "warn"),
        (("0%", "0%"), 0, 0, "pass"),
        ((2, None), 10**9, 1, "warn"),
        ((None, 2), 2, 1, "pass"),
    ],
)
def test_threshold_triggers_only_when_strictly_exceeded(limits, failures, rows, status):
    assert SqlCheck("any", "t", "", *limits).status(failures, rows) == status


@pytest.mark.parametrize(
    "wrong", [{"warn_above": 0.1}, {"error_above": "-1%"}, {"severity": 1}]
)
def test_invalid_check_definitions_are_rejected(wrong):
    with pytest.raises(ValueError):
        SqlCheck.declare({"name": "any", "table": "t", "sql": "TABLE t"} | wrong)


def test_check_execution_errors_are_reported_without_stopping_other_checks(spark):
    tables = {"numbers": spark.range(100), "odd name": spark.range(5)}
    statements = [
        "SELEKT 1",
        "SELECT missing FROM numbers",
        "SELECT * FROM numbers WHERE assert_true(id < 0) IS NULL",
        "DROP TABLE numbers",
        "SELECT * FROM numbers WHERE id RLIKE '^9{1,2}$';",
        "WITH few AS (TABLE `odd name`) SELECT * FROM numbers JOIN few USING (id) -- a remark",
    ]
    checks = [
        SqlCheck(str(n), "numbers", sql, 2, "5%") for n, sql in enumerate(statements)
    ]
    results = [result[2:] for result in evaluate(checks, tables)]
    assert results == [*[(100, None, "error")] * 4, (100, 2, "pass"), (100, 5, "warn")]
    assert not spark.catalog.tableExists("numbers")
    with pytest.raises(ValueError, match="unknown tables: absent"):
        evaluate([SqlCheck("any", "absent", "SELECT 1")], tables)


def test_publish_is_blocked_by_errors_but_not_warnings(spark, warehouse):
    bronze = Bronze(warehouse)
    with pytest.raises(
        OfferBlocked, match="first is not published; checks in error: rejects"
    ):
        offer(bronze, "first", make_month_df(spark, 1, 1), [REJECTS_CHECK])
    assert not any(table.exists() for table in bronze.tables())
    assert offer(
        bronze, "second", make_month_df(spark, 3, 1), [REJECTS_CHECK]
    ).checks_with("warn") == ["rejects"]
    with pytest.raises(OfferBlocked):
        offer(bronze, "third", make_month_df(spark, 5, 2), [REJECTS_CHECK])
    with pytest.raises(BuildError, match="extra"):
        offer(
            bronze,
            "fourth",
            df_from_dicts(spark, [make_trip(extra=1e9)]),
            [REJECTS_CHECK],
        )
    assert sizes(bronze) == [4, 3, 1]
    assert len(list(Path(urlparse(warehouse.root).path).glob("bronze/*/*"))) == 3
    log_df = publish_log_table(warehouse).read()
    assert to_sorted_rows(
        log_df.select("source_name", "status", "published", "published_rows")
    ) == [
        ("first", "error", False, 0),
        ("second", "warn", True, 3),
        ("third", "error", False, 3),
    ]


def test_readers_see_previous_version_while_checks_run(spark, monkeypatch):
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        bronze, observed_counts = Bronze(warehouse), []
        bronze.build(make_month_df(spark, 3, 0))
        published_table = warehouse.catalog.sql_name("bronze", "stg_taxi_trips_clean")
        lost_trips_sql = f"TABLE {published_table} EXCEPT TABLE stg_taxi_trips_clean"

        def evaluate_spy(*args):
            observed_counts.append(sizes(bronze))
            return evaluate(*args)

        monkeypatch.setattr(publishing, "evaluate", evaluate_spy)
        check = SqlCheck(
            "lost_trips", "stg_taxi_trips_clean", lost_trips_sql, error_above=None
        )
        (result,) = offer(
            bronze, "smaller", make_month_df(spark, 1, 1), [check]
        ).verdicts
        assert (observed_counts, result.failures) == ([[3, 3, 0]], 2)
        assert (sizes(bronze), spark.table(published_table).count()) == ([2, 1, 1], 1)


def test_failing_rows_are_stored_when_publish_is_blocked(spark, warehouse):
    bronze = Bronze(warehouse)
    checks = [replace(REJECTS_CHECK, store_failures=True)]
    with pytest.raises(OfferBlocked):
        offer(bronze, "january", make_month_df(spark, 1, 2), checks)
    failure_log = publishing.failure_log_table(warehouse)
    failures_df = failure_log.read().selectExpr(
        "check_name", "failure:reason_flag::string"
    )
    assert to_sorted_rows(failures_df) == [("rejects", "Invalid trip_distance")] * 2
    offer(bronze, "january", make_month_df(spark, 3, 0), checks)
    assert failure_log.read().count() == 0


def test_release_rolls_back_when_catalog_registration_fails(spark, monkeypatch):
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        existing_table, new_table, failing_table = (
            warehouse.table(name, "gold") for name in ("kept", "new", "refused")
        )
        existing_table.replace(spark.range(1))
        original_register = Catalog.register

        def failing_register(
            catalog: Catalog, layer: str, name: str, *args, **kwargs
        ) -> None:
            assert name != "refused", "the metastore is down"
            original_register(catalog, layer, name, *args, **kwargs)

        monkeypatch.setattr(Catalog, "register", failing_register)
        with pytest.raises(AssertionError, match="metastore"), Release(
            warehouse
        ) as release:
            for table in (existing_table, new_table, failing_table):
                release.build(table, spark.range(2))
            release.publish()
        assert (
            existing_table.read().count(),
            new_table.exists(),
            failing_table.exists(),
        ) == (1, False, False)
        assert warehouse.catalog.table_names("gold") == ["kept"]
        assert spark.table(warehouse.catalog.sql_name("gold", "kept")).count() == 1


def test_release_without_commit_marker_leaves_tables_unchanged(spark, warehouse):
    tables = [warehouse.table("one"), warehouse.table("two")]
    uncommitted_release = Release(warehouse)
    committed_release = Release(warehouse)
    for table in tables:
        table.replace(spark.range(1))
        committed_release.build(table, spark.range(2))
        uncommitted_release.build(table, spark.range(3))
    assert [table.read().count() for table in tables] == [1, 1]
    committed_release.publish()
    assert [table.read().count() for table in tables] == [2, 2]


def test_refresh_all_updates_layers_and_preserves_downstream_tables_on_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def refresh(run_id: str, *rows: dict):
        path = write(tmp_path / f"{run_id}.parquet", rows)
        lookups = df_from_dicts(spark, [], ZONE_ARROW_SCHEMA), df_from_dicts(
            spark, [], CODE_ARROW_SCHEMA
        )
        return layers.refresh_all(warehouse, path, *lookups, run_id=run_id)

    def get_logged_counts(run_id: str) -> dict:
        entries = layers.size_log_table(warehouse).read([run_id]).collect()
        return {entry.table_name: (entry.n_rows, entry.n_trips) for entry in entries}

    assert not refresh(
        "first", make_trip(), make_trip(), make_trip(trip_distance=0.0)
    ).checks.passed
    assert get_logged_counts("first") == {
        **dict.fromkeys(["yellow_taxi_trips_raw", "stg_taxi_trips"], (3, 3)),
        **dict.fromkeys(["stg_taxi_trips_clean", "enriched_trips"], (2, 2)),
        **dict.fromkeys(
            ["daily_revenue", "payment_mix", "peak_fleet", "route_stats"], (1, 2)
        ),
        **dict.fromkeys(["top_routes", "zone_weekly_trend"], (1, 2)),
        "stg_taxi_trips_rejected": (1, 1),
        "revenue_rollup": (3, 6),
        "zone_hourly_flow": (2, 2),
    }
    assert (
        column(layers.check_log_table(warehouse).read(), "passed")
        == [False] * 2 + [True] * 6
    )

    downstream_paths = get_build_paths(warehouse, "silver", "gold")
    clean_table = Bronze(warehouse).clean
    with pytest.raises(BuildError, match="stg_taxi_trips_clean"):
        refresh("oversized", make_trip(extra=1e9))
    assert (
        clean_table.read().count(),
        get_build_paths(warehouse, "silver", "gold"),
    ) == (2, downstream_paths)

    with monkeypatch.context() as patch, pytest.raises(
        BuildError, match="gold.top_routes"
    ):
        failing_column = raise_error("no").cast("int").alias("trips")
        patch.setitem(
            marts.MARTS,
            "gold.top_routes",
            lambda inputs: inputs.clean.select(failing_column),
        )
        refresh("second", make_trip())
    assert get_build_paths(warehouse, "silver", "gold") == downstream_paths
    upstream_paths = get_build_paths(warehouse, "raw", "bronze")
    refresh("second", make_trip())
    assert get_build_paths(warehouse, "raw", "bronze") == upstream_paths
    assert (
        get_logged_counts("first")["top_routes"],
        get_logged_counts("second")["top_routes"],
    ) == ((1, 2), (1, 1))
