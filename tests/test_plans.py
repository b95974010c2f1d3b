"""Tests for the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import xxhash64

from curbline.jobs.bronze import Bronze
from curbline.models import anomalies
from curbline.operators import sampling
from curbline.operators.columns import encode_raw
from curbline.plans import feed, gold, repeats, silver, trips, violations
from curbline.queries.inputs import CODES, FEED, MONTH, ZONES, Inputs
from curbline.sources.scratch import materialize

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def inputs(spark, data_root, settings) -> Inputs:
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return Inputs(spark, str(data_root / "sf0.001"))


def test_bronze_transforms_each_compile_to_single_codegen_stage(inputs):
    source_df = inputs.read(MONTH)
    staged_df = materialize(inputs.staged())
    output_dfs = [
        encode_raw(source_df),
        trips.stage(source_df, widen=True),
        trips.clean(staged_df),
        trips.rejected(staged_df),
        *trips.split_uncastable(staged_df),
        trips.clean_from_source(source_df),
        violations.find_total_mismatches(trips.clean_from_source(source_df)),
    ]
    for df in output_dfs:
        assert not re.search("Exchange|Python|Arrow", get_query_plan(df))
        (method_bytes,) = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert int(method_bytes) < MAX_COMPILED_METHOD_BYTES


def test_validity_filter_is_pushed_down_to_scan(inputs, warehouse):
    bronze = Bronze(warehouse)
    bronze.build_staged(inputs.read(MONTH))
    assert "EqualTo(reason_flag,Valid)" in get_query_plan(
        trips.clean(bronze.staged.read())
    )
    assert "Not(EqualTo(reason_flag,Valid))" in get_query_plan(
        trips.rejected(bronze.staged.read())
    )


def test_report_prunes_unused_columns_and_expressions(inputs):
    plan = get_query_plan(gold.zone_weekly_trend(inputs.clean()))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    required_columns = [*trips.TIME_COLUMNS, "trip_distance", "pu_location_id"]
    assert [
        trips.SOURCE_TO_STAGED_NAMES[name] for name in scanned_columns
    ] == required_columns
    assert "IsNotNull(tpep_pickup_datetime)" in plan
    assert "md5" not in plan


def test_small_lookups_are_broadcast_by_size_and_not_by_hint(inputs, settings):
    def get_enrichment_plan() -> str:
        lookups = inputs.read(ZONES), inputs.read(CODES)
        return get_query_plan(silver.enriched_trips(inputs.clean(), *lookups))

    assert "Exchange hashpartitioning" not in get_enrichment_plan()
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in get_enrichment_plan()


def test_anomaly_scoring_does_not_shuffle_trips(inputs, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Exchange hashpartitioning" not in get_query_plan(
        anomalies.with_anomaly_score(inputs.valid())
    )


@pytest.mark.parametrize(
    "report", [repeats.without_repeats, repeats.refunds, violations.inspection_sample]
)
def test_semi_join_filters_rows_before_shuffle(inputs, report):
    df = inputs.labelled() if report is violations.inspection_sample else inputs.clean()
    last_shuffle_plan = get_query_plan(report(df).select("*")).split(
        "Exchange hashpartitioning", 1
    )[1]
    assert "LeftSemi, BuildRight" in last_shuffle_plan


def test_skew_handling_adds_no_shuffle_or_join_for_small_groups(inputs):
    plan = get_query_plan(feed.build_trip_version_history(inputs.read(FEED)))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_rank_limits_apply_before_shuffle(inputs):
    sample_df = sampling.sample_row_hashes(
        inputs.labelled().withColumn("_hash", xxhash64("*")), ["vendor_id"], 100
    )
    for df in (sample_df, gold.top_routes(inputs.clean(), inputs.read(ZONES))):
        assert re.search(r"WindowGroupLimit .* Partial", get_query_plan(df))
