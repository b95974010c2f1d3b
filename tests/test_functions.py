"""Tests for cast, timestamp, key and validation rule expressions on individual values."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from curbline.functions import casts, times
from curbline.functions.keys import NULL_PLACEHOLDER, fingerprint, surrogate_key
from curbline.functions.rules import Rule, first_failed_rule, passes_all_rules
from tests.building import EPOCH, NAN, to_epoch_nanos, df_from_tuples

INFINITY = float("inf")


def evaluate(spark, expression, values, data_type="double") -> list:
    df = df_from_tuples(spark, list(enumerate(values)), f"position int, x {data_type}")
    result = df.select("position", expression.alias("y")).toArrow().sort_by("position")
    return result["y"].to_pylist()


def round_half_up(value: float, scale: int) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


def test_to_decimal_rounds_printed_value_half_away_from_zero(spark):
    values = [1.005, -0.125, 2.675, 1.0049999999999997, -0.0, 0.004, 99999999.994, None]
    expected = ["1.01", "-0.13", "2.68", "1.00", "0.00", "0.00", "99999999.99", None]
    actual = evaluate(spark, casts.to_decimal("x", 10, 2), values)
    assert actual == [text and Decimal(text) for text in expected]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-9e5, 9e5), max_size=50), st.integers())
def test_rounding_matches_decimal_arithmetic(spark, values, seed):
    rng = random.Random(seed)
    values += [
        rng.randrange(-(10**9), 10**9) / 10 ** rng.choice([4, 5]) for _ in range(300)
    ]
    for cast, scale in ((casts.to_decimal("x", 10, 4), 4), (casts.to_bigint("x"), 0)):
        assert evaluate(spark, cast, values) == [
            round_half_up(value, scale) for value in values
        ]


def test_to_bigint_rounds_instead_of_truncating(spark):
    values = [1.7, 2.5, -2.5, 0.49999999999999994, 9e18, None]
    assert evaluate(spark, casts.to_bigint("x"), values) == [
        2,
        3,
        -3,
        0,
        9 * 10**18,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_with_column_name_regardless_of_ansi_mode(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    for value in (99999999.995, -1e8, INFINITY, NAN):
        with pytest.raises(PySparkException, match=r"x does not fit decimal\(10,2\)"):
            evaluate(spark, casts.to_decimal("x", 10, 2), [value])
    with pytest.raises(PySparkException, match="x does not fit bigint"):
        evaluate(spark, casts.to_bigint("x"), [2.0**63])
    with pytest.raises(PySparkException, match="does not fit 64-bit nanoseconds"):
        evaluate(
            spark, times.epoch_nanos("x"), [datetime(2262, 4, 12)], "timestamp_ntz"
        )


def test_overflow_can_be_detected_or_cast_to_null(spark):
    values = [999999.99994, 999999.99995, -INFINITY, None]
    overflows = evaluate(spark, casts.overflows_decimal("x", 10, 4), values)
    lenient = evaluate(spark, casts.to_decimal("x", 10, 4, strict=False), values)
    assert overflows == [False, True, True, False]
    assert lenient == [Decimal("999999.9999"), None, None, None]
    assert evaluate(spark, casts.overflows_bigint("x"), [9e18, -1e19, None]) == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe", "UTC"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2022, 11, 6, 1, 30, 0, 1),
        datetime(2023, 10, 1, 2, 15),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2262, 4, 11),
    ]
    epoch_nanos = evaluate(spark, times.epoch_nanos("x"), timestamps, "timestamp_ntz")
    hours = evaluate(
        spark, times.floor_time("x", times.HOUR), timestamps, "timestamp_ntz"
    )
    assert epoch_nanos == [to_epoch_nanos(ts) for ts in timestamps]
    assert evaluate(spark, times.from_epoch("x"), epoch_nanos, "bigint") == timestamps
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_nanoseconds_are_floored(spark):
    epoch_nanos = [1672533130123456999, -1, 999, -(2**63), 2**63 - 1]
    actual = evaluate(spark, times.from_epoch("x"), [*epoch_nanos, None], "bigint")
    assert actual == [
        *(EPOCH + timedelta(microseconds=nanos // 1000) for nanos in epoch_nanos),
        None,
    ]
    dates = evaluate(spark, times.epoch_nanos_to_date("x"), [-1, 0], "bigint")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


def test_infers_epoch_unit_from_magnitude(spark):
    scales = {
        -5: 9,
        0: 9,
        1: 0,
        10**10 - 1: 0,
        10**10: 3,
        10**13: 6,
        10**16 - 1: 6,
        10**16: 9,
    }
    expected = [
        EPOCH + timedelta(microseconds=n * 10**6 // 10**scale)
        for n, scale in scales.items()
    ]
    epoch_values = [*scales, None]
    assert evaluate(spark, times.infer_epoch_scale("x"), epoch_values, "bigint") == [
        *scales.values(),
        None,
    ]
    assert evaluate(spark, times.from_mixed_epoch("x"), epoch_values, "bigint") == [
        *expected,
        None,
    ]


def test_surrogate_key_is_md5_of_stringified_values(spark):
    texts = {
        14.0: "14.0",
        1e7: "1.0E7",
        0.0001: "1.0E-4",
        -16.504: "-16.504",
        None: NULL_PLACEHOLDER,
    }
    keys = evaluate(spark, surrogate_key([lit(2), "x"]), list(texts))
    assert keys == [
        hashlib.md5(f"2-{text}".encode()).hexdigest() for text in texts.values()
    ]


def test_fingerprint_depends_on_null_position(spark):
    df = df_from_tuples(spark, [(None, 5), (5, None)], "a bigint, b bigint")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 2


def test_reports_first_failed_rule_and_treats_null_as_failure(spark):
    rules = [Rule("low", "Too low", "x > 0"), Rule("odd", "Odd", "x % 2 = 0")]
    values = [2, 3, -3, None]
    labels = evaluate(spark, first_failed_rule(rules), values, "int")
    assert labels == ["Valid", "Odd", "Too low", "Too low"]
    assert evaluate(spark, passes_all_rules(rules), values, "int") == [
        True,
        False,
        False,
        None,
    ]
    assert evaluate(spark, first_failed_rule([], passed="Fine"), [1], "int") == ["Fine"]
