"""Unsupervised anomaly scoring for trips.

Each signal measures how frequent a value is given its context, such as a duration among trips of
the same distance. A value can be common overall but rare in its context, which is the kind of
error that single-column validation rules miss.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    hour,
    inline,
    lit,
    struct,
    when,
)

from curbline.functions.keys import fingerprint
from curbline.operators.joins import look_up
from curbline.plans import trips
from curbline.sources.scratch import materialize_partitions

_NULL_BIN = -1000
_MAX_BIN = 60

# Penalty per bin of distance from the modal bin, which separates equally rare values.
_SMOOTHING_PER_BIN = 0.25


class AnomalySignal(NamedTuple):
    """An integer bin (``band``) in a ``context``. If ``ordered``, distant bins score higher."""

    name: str
    context: Sequence[Column | str]
    band: Column
    ordered: bool = True


def build_signals() -> list[AnomalySignal]:
    distance_bin = _log_bin("trip_distance", unit=0.25)
    tip_ratio_bin = _log_bin("try_divide(tip_amount, abs(fare_amount))", unit=0.1)
    charges_sql = " + ".join(f"coalesce({name}, 0D)" for name in trips.CHARGE_COLUMNS)
    return [
        AnomalySignal(
            "duration_for_distance",
            [distance_bin],
            _log_bin("duration_seconds", unit=60),
        ),
        AnomalySignal(
            "fare_for_distance",
            [distance_bin, "rate_code_id"],
            _log_bin("fare_amount", unit=1),
        ),
        AnomalySignal("distance_for_route", trips.ROUTE_COLUMNS, distance_bin),
        AnomalySignal("tip_for_payment", ["payment_type"], tip_ratio_bin),
        AnomalySignal(
            "total_for_charges",
            [],
            _log_bin(f"total_amount - ({charges_sql})", unit=0.25),
        ),
        AnomalySignal(
            "hour_for_zone", ["pu_location_id"], hour("pickup_datetime"), ordered=False
        ),
    ]


def with_anomaly_score(valid_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (0 for a trip that is typical on every signal) and ``main_cause``.

    Each signal contributes the log ratio of the modal bin's count to the count of the trip's bin
    within its context, so a context with few trips cannot produce a high score. The input is
    scanned twice: once to count the bins and once to join the scores back to each trip.
    """
    signals = build_signals()
    null_bin = lit(_NULL_BIN)
    names = [signal.name for signal in signals]
    binned_df = valid_df.withColumn(
        "duration_seconds", trips.duration_seconds()
    ).select(
        *valid_df.columns,
        *(
            fingerprint(signal.context).alias(f"{signal.name}_context")
            for signal in signals
        ),
        *(
            coalesce(signal.band, null_bin).alias(f"{signal.name}_band")
            for signal in signals
        ),
    )
    scored_df = binned_df
    for name, surprisal_df in materialize_partitions(
        _compute_surprisal(binned_df, signals), "signal", names
    ).items():
        join_keys = [f"{name}_context", f"{name}_band"]
        scored_df = look_up(
            scored_df, surprisal_df.toDF(*join_keys, name), join_keys, "left"
        )
    max_surprisal = greatest(*names)
    cause = coalesce(*(when(col(name) == max_surprisal, name) for name in names))
    return scored_df.select(
        *valid_df.columns,
        expr(" + ".join(names)).alias("anomaly_score"),
        when(max_surprisal > 0, cause).alias("main_cause"),
    )


def _log_bin(value_sql: str, unit: float) -> Column:
    """Bin a SQL expression on a signed log scale, each bin about 40% wider than the previous."""
    magnitude = f"least(rint(2 * log2(1 + abs({value_sql}) / {unit}D)), {_MAX_BIN})"
    return expr(f"int(nanvl(signum({value_sql}) * {magnitude}, NULL))")


def _compute_surprisal(
    binned_df: DataFrame, signals: Sequence[AnomalySignal]
) -> DataFrame:
    """Compute ``surprise`` per signal, context and bin. The window spans only a context's bins."""
    signal_structs = [
        struct(
            lit(signal.name).alias("signal"),
            lit(signal.ordered).alias("ordered"),
            col(f"{signal.name}_context").alias("context"),
            col(f"{signal.name}_band").alias("band"),
        )
        for signal in signals
    ]
    modal_bin = F.max(struct("count", "band")).over(
        Window.partitionBy("signal", "context")
    )
    is_comparable = expr(f"ordered AND {_NULL_BIN} NOT IN (band, usual.band)")
    bin_distance = when(is_comparable, expr("abs(band - usual.band)")).otherwise(0)
    surprisal = expr("ln(usual.count / count)") + _SMOOTHING_PER_BIN * bin_distance
    return (
        binned_df.select(inline(array(*signal_structs)))
        .groupBy("signal", "ordered", "context", "band")
        .count()
        .withColumn("usual", modal_bin)
        .select("signal", "context", "band", surprisal.alias("surprise"))
    )
