"""Expected fare estimates based on rate code, distance and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, when

from curbline.operators.regression import MedianRegression, BinnedVariable
from curbline.plans import trips

# Rate codes from 1 to this value each get their own segment; null and unknown codes share one.
_MAX_RATE_CODE = 6


def with_expected_fare(history_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Fit on the valid trips in ``history_df`` and add ``expected_fare`` to ``trips_df``.

    The prediction uses no amount columns from ``trips_df``, so it can be used to audit actual fares.
    """
    model = _build_model()
    return trips_df.withColumn("expected_fare", model.predict(model.fit(history_df)))


def _build_model() -> MedianRegression:
    miles = BinnedVariable(col("trip_distance"), bands=2)
    # Clamp the duration to speeds of roughly 2 to 60 mph so bad timestamps cannot skew the fare.
    minutes = least(
        greatest(trips.duration_seconds() / 60, miles.finite), 10 + 30 * miles.finite
    )
    is_known_code = col("rate_code_id").isin(*range(1, _MAX_RATE_CODE + 1))
    return MedianRegression(
        segment=when(is_known_code, col("rate_code_id").cast("int")).otherwise(0),
        segments=_MAX_RATE_CODE + 1,
        features=[miles, BinnedVariable(minutes, bands=2)],
        target=BinnedVariable(col("fare_amount"), bands=6),
        least=0.01,
    )
