"""Trip duration estimates based on distance and pickup time of week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, weekday

from curbline.operators.regression import MedianRegression, BinnedVariable
from curbline.plans import trips


def with_estimated_duration(history_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Fit on the valid trips in ``history_df`` and add ``estimated_seconds`` to ``trips_df``.

    ``trips_df`` needs a pickup time and a distance, but no dropoff. A separate curve is fitted for
    each weekday and weekend hour because traffic differs between them.
    """
    is_weekend = (weekday(trips.pickup_date(history_df)) >= 5).cast("int")
    model = MedianRegression(
        segment=24 * is_weekend + hour("pickup_datetime"),
        segments=48,
        features=[BinnedVariable(col("trip_distance"), bands=3)],
        target=BinnedVariable(trips.duration_seconds(), bands=7),
        least=1.0,
    )
    return trips_df.withColumn(
        "estimated_seconds", model.predict(model.fit(history_df))
    )
