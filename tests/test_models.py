"""Tests that the models beat simple baselines on held-out trips and handle edge cases."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_date

from curbline.models import anomalies, demand, durations, fares
from curbline.operators.clustering import ConvergenceError, kmeans
from curbline.plans import trips
from curbline.queries import estimates
from curbline.queries.inputs import LAST_WEEK_START, MONTH, NEXT_MONTH, ZONES, Inputs
from tests.building import at, df_from_dicts, make_trip, df_from_tuples
from tests.comparing import column, collect_dicts, to_sorted_rows

SCALE_FACTORS = ["sf0.001", "sf0.1"]


def values(table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(float)


def make_metered_trip(miles: float, minutes: float, start=None, **overrides) -> dict:
    """Build a synthetic trip with a base fare of 3, plus 2 per mile and 0.5 per minute."""
    start = start or {}
    fare = round(3 + 2 * miles + 0.5 * minutes, 2)
    defaults = {
        "pickup_datetime": at(**start),
        "dropoff_datetime": at(**start, minutes=minutes),
        "trip_distance": miles,
        "fare_amount": fare,
        "tip_amount": round(0.2 * fare, 2),
        "total_amount": round(fare + round(0.2 * fare, 2) + 4.5, 2),
    }
    return make_trip(**(defaults | overrides))


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_fare_model_beats_median_baseline_on_next_month(spark, data_root, scale):
    inputs = Inputs(spark, str(data_root / scale))
    predictions = estimates.learn_expected_fare(spark, inputs.folder).toArrow()
    fare = values(predictions, "fare_amount")
    predicted = values(predictions, "expected_fare")
    median_fare = np.median(
        values(inputs.valid().where("fare_amount > 0").toArrow(), "fare_amount")
    )
    assert len(fare) == inputs.valid(NEXT_MONTH).count()
    assert np.median(abs(fare - predicted)[fare > 0]) <= 0.1 * np.median(
        abs(fare - median_fare)[fare > 0]
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_duration_model_beats_median_baseline_on_next_month(spark, data_root, scale):
    inputs = Inputs(spark, str(data_root / scale))
    predictions = estimates.estimate_missing_dropoffs(spark, inputs.folder).toArrow()
    actual = values(predictions, "actual_seconds")
    predicted = values(predictions, "estimated_seconds")
    train_seconds = values(
        inputs.valid().select(trips.duration_seconds().alias("s")).toArrow(), "s"
    )
    baseline_error = np.median(
        abs(actual - np.median(train_seconds[train_seconds > 0]))[actual > 0]
    )
    assert np.isnan(actual).any()
    assert np.median(abs(actual - predicted)[actual > 0]) <= 0.4 * baseline_error


@pytest.mark.parametrize("factor", [0.1, 1000.0])
def test_fare_model_accuracy_is_invariant_to_currency_scale(spark, data_root, factor):
    inputs = Inputs(spark, str(data_root / "sf0.001"))

    def median_absolute_error(scale: float) -> float:
        train_df = inputs.valid().withColumn("fare_amount", col("fare_amount") * scale)
        predictions = fares.with_expected_fare(
            train_df, inputs.valid(NEXT_MONTH)
        ).toArrow()
        return np.nanmedian(
            abs(
                values(predictions, "fare_amount")
                - values(predictions, "expected_fare") / scale
            )
        )

    assert median_absolute_error(factor) == pytest.approx(
        median_absolute_error(1.0), abs=0.05
    )


def test_models_fit_long_trips_without_clipping(spark):
    train_df = trips.valid(
        df_from_dicts(
            spark, [make_metered_trip(miles, 2 * miles) for miles in range(200, 900, 5)]
        )
    )
    test_df = trips.valid(df_from_dicts(spark, [make_metered_trip(800, 1600)]))
    predictions = durations.with_estimated_duration(
        train_df, fares.with_expected_fare(train_df, test_df)
    )
    assert to_sorted_rows(predictions.select("expected_fare", "estimated_seconds")) == [
        pytest.approx((2403, 96_000), rel=0.01)
    ]


def test_fare_model_is_robust_to_outliers(spark):
    rng = random.Random(1)
    miles = [rng.uniform(0.5, 15) for _ in range(1500)]
    train_trips = [make_metered_trip(m, m * rng.uniform(2, 6)) for m in miles]
    train_trips += [
        make_metered_trip(m, 3 * m, rate_code_id=2.0, fare_amount=58.0)
        for m in miles[:200]
    ]
    train_trips += [make_metered_trip(m, 3 * m, fare_amount=900.0) for m in miles[:100]]
    train_trips += [
        make_metered_trip(2, 8, trip_distance=outlier) for outlier in (140.0, 190000.0)
    ] * 15
    test_trips = [
        make_metered_trip(4, 10, fare_amount=None),
        make_metered_trip(4, 20),
        make_metered_trip(9, 20, rate_code_id=2.0),
    ]
    train_trips, test_trips = (
        trips.valid(df_from_dicts(spark, rows)) for rows in (train_trips, test_trips)
    )
    predictions = fares.with_expected_fare(train_trips, test_trips)
    assert column(predictions, "expected_fare") == pytest.approx([16, 21, 58], rel=0.02)


@pytest.mark.parametrize("history", ["awkward", "empty"])
def test_predictions_are_finite_for_edge_case_trips(
    spark, awkward_folder, empty_folder, history
):
    train_df = Inputs(
        spark, str(awkward_folder if history == "awkward" else empty_folder)
    ).valid()
    edge_case_df = Inputs(spark, str(awkward_folder)).valid(NEXT_MONTH)
    with_fare_df = fares.with_expected_fare(train_df, edge_case_df)
    predictions = durations.with_estimated_duration(train_df, with_fare_df).toArrow()
    for name in ("expected_fare", "estimated_seconds"):
        assert np.isfinite(values(predictions, name)).all()
        assert values(predictions, name).min() > 0


def test_predictions_are_independent_of_training_data_partitioning(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    train_dfs = inputs.valid(), inputs.valid().repartition(7)
    first, second = (
        fares.with_expected_fare(df, inputs.valid(NEXT_MONTH)) for df in train_dfs
    )
    assert to_sorted_rows(first) == to_sorted_rows(second)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    inputs = Inputs(spark, str(data_root / scale))
    result = estimates.forecast_zone_demand(spark, inputs.folder).toPandas()
    valid_pdf = inputs.valid().select("pu_location_id", "pickup_datetime").toPandas()
    counts = valid_pdf.groupby(
        [valid_pdf.pu_location_id, valid_pdf.pickup_datetime.dt.floor("h")]
    ).size()

    def get_lagged_counts(lag_days: int) -> np.ndarray:
        zone_hours = zip(
            result.location_id, result.hour_start - np.timedelta64(lag_days, "D")
        )
        return counts.reindex(list(zone_hours), fill_value=0).to_numpy()

    actual = get_lagged_counts(0)
    forecast = result.forecast_trips.to_numpy()
    assert (
        len(result.drop_duplicates(["location_id", "hour_start"]))
        == len(result)
        == 265 * 168
    )
    assert (result.actual_trips == actual).all()
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) <= 0.75 * np.mean(
        (get_lagged_counts(7) - actual) ** 2
    )
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_forecast_has_no_data_leakage_from_target_week(spark, awkward_folder):
    inputs = Inputs(spark, str(awkward_folder))
    history_df = inputs.valid(MONTH).where(
        to_date("pickup_datetime") < lit(LAST_WEEK_START)
    )
    with_future, without_future = (
        demand.forecast_week(df, inputs.read(ZONES), LAST_WEEK_START).drop(
            "actual_trips"
        )
        for df in (inputs.valid(MONTH), history_df)
    )
    assert to_sorted_rows(with_future) == to_sorted_rows(without_future)


@pytest.mark.parametrize("first_day", [date(2023, 1, 22), date(2023, 6, 4)])
def test_constant_daily_demand_yields_constant_forecast(spark, first_day):
    rows = [
        make_metered_trip(1, 5, {"days": day, "hours": 8})
        for day in range(21)
        for _ in range(10)
    ]
    zones_df = df_from_tuples(spark, [(100,), (7,)], "location_id bigint")
    forecast_df = demand.forecast_week(
        trips.valid(df_from_dicts(spark, rows)), zones_df, first_day
    )
    nonzero_df = forecast_df.where("forecast_trips > 0.001").selectExpr(
        "location_id", "hour(hour_start)", "forecast_trips"
    )
    assert to_sorted_rows(nonzero_df) == [(100, 8, pytest.approx(10))] * 7


def assert_converged(
    vectors: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> None:
    assert set(labels) == set(range(k))
    cluster_masks = (labels == cluster for cluster in range(k))
    centroids = [
        np.average(vectors[mask], axis=0, weights=weights[mask])
        for mask in cluster_masks
    ]
    distances = ((vectors[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(labels)), labels] <= distances.min(axis=1) + 1e-12
    ).all()


def test_zones_are_assigned_to_nearest_centroid(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    result = estimates.cluster_zones_by_demand(spark, inputs.folder).toPandas()
    valid_pdf = inputs.valid().select("pu_location_id", "pickup_datetime").toPandas()
    counts = valid_pdf.groupby(
        [valid_pdf.pu_location_id, valid_pdf.pickup_datetime.dt.hour]
    ).size()
    counts = counts.unstack(fill_value=0)
    result = result.set_index("pu_location_id").loc[counts.index]
    totals = counts.sum(axis=1).to_numpy()
    assert (result.trips == totals).all()
    assert_converged(
        counts.to_numpy() / totals[:, None], totals, result.cluster_id.to_numpy(), 4
    )


@pytest.mark.parametrize("distinct, k", [(200, 4), (5000, 4), (4, 4), (2, 2)])
def test_kmeans_converges_on_large_and_small_inputs(spark, distinct, k):
    rng = random.Random(2)
    vectors = [[n % 4 + rng.gauss(0, 0.3), rng.gauss(0, 0.3)] for n in range(distinct)]
    rows = [(vector, rng.randint(1, 99)) for vector in vectors * 2]
    points_df = df_from_tuples(spark, rows, "v array<double>, w bigint")
    result = kmeans(points_df, "v", "w", 4).toPandas()
    assert_converged(
        np.stack(result.v), result.w.to_numpy(), result.cluster_id.to_numpy(), k
    )


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(500).selectExpr("array(sqrt(id)) AS v", "1 AS w")
    with pytest.raises(ConvergenceError):
        kmeans(points_df, "v", "w", 4, max_iterations=1)


def test_injected_anomalies_score_highest_with_correct_cause(spark):
    rng = random.Random(3)
    miles_by_destination = {1: 1.0, 2: 4.0, 3: 12.0}

    def make_typical_trip(destination: int, **overrides) -> dict:
        miles = miles_by_destination[destination] * rng.uniform(0.9, 1.1)
        return make_metered_trip(
            miles, miles * rng.uniform(3, 4), do_location_id=destination, **overrides
        )

    anomalies_by_cause = {
        "duration_for_distance": make_typical_trip(1, dropoff_datetime=at(minutes=45)),
        "fare_for_distance": make_typical_trip(
            1, fare_amount=48.0, tip_amount=9.6, total_amount=62.1
        ),
        "distance_for_route": make_metered_trip(12, 42, do_location_id=1),
        "tip_for_payment": make_metered_trip(
            4, 14, do_location_id=2, tip_amount=50.0, total_amount=72.5
        ),
        "total_for_charges": make_typical_trip(2, total_amount=47.0),
        "hour_for_zone": make_metered_trip(4, 14, {"hours": 12}, do_location_id=2),
    }
    rows = [
        make_typical_trip(rng.choice(list(miles_by_destination))) for _ in range(900)
    ]
    rows += [
        row | {"store_and_fwd_flag": cause} for cause, row in anomalies_by_cause.items()
    ]
    scored_rows = collect_dicts(
        anomalies.with_anomaly_score(trips.valid(df_from_dicts(spark, rows)))
    )
    top_rows = sorted(scored_rows, key=lambda row: -row["anomaly_score"])[
        : len(anomalies_by_cause)
    ]
    assert len(scored_rows) == len(rows)
    assert {row["store_and_fwd_flag"] for row in top_rows} == set(anomalies_by_cause)
    assert all(row["main_cause"] == row["store_and_fwd_flag"] for row in top_rows)


def test_anomaly_scores_are_finite_for_edge_case_trips(spark, awkward_folder):
    valid_df = Inputs(spark, str(awkward_folder)).valid(NEXT_MONTH)
    scores = values(anomalies.with_anomaly_score(valid_df).toArrow(), "anomaly_score")
    assert len(scores) == valid_df.count()
    assert np.isfinite(scores).all()
    assert scores.min() >= 0
