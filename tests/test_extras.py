"""Tests that staging preserves the names and types of undeclared columns."""

from datetime import date
from curbline.operators.extras import explode_extra_columns, pack_extra_columns
from tests.building import DRIFTED_ARROW_SCHEMA
from tests.comparing import column, to_sorted_rows


def test_converts_types_unsupported_by_variant(spark):
    df = spark.sql(
        "SELECT 1 AS id, double('NaN') AS gone, NULL AS void, map(2, 'b') AS by_number,"
        " map('a', array(named_struct('wait', INTERVAL 5 SECOND))) AS by_text"
    )
    assert to_sorted_rows(explode_extra_columns(pack_extra_columns(df, ["ID"]))) == [
        (1, "by_number", '[{"key":2,"value":"b"}]'),
        (1, "by_text", """{"a":[{"wait":"INTERVAL '05' SECOND"}]}"""),
    ]
