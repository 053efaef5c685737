"""Tests that models beat baselines on held-out trips, avoid data leakage and handle edge cases."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.made_up import ZONE_FIELDS, make_df, make_trip, make_trips_df
from tripstrata.audits.records import find_implausible_trips, unexplained_amount
from tripstrata.models import queries
from tripstrata.models.anomalies import with_anomaly_scores
from tripstrata.models.demand import forecast_demand
from tripstrata.models.passengers import with_expected_passengers
from tripstrata.models.rhythms import cluster_zones
from tripstrata.models.trip_estimates import TripEstimator, fit_trip_estimator
from tripstrata.sources.data_folder import read_valid_trips, read_trips
from tripstrata.sources.files import Folder


@pytest.fixture(scope="module", params=["small_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def kept(spark, data_dir):
    trips_pdf = read_valid_trips(spark, data_dir).toPandas()
    return trips_pdf.assign(
        file_month=trips_pdf.month_start.astype(str).str[:7],
        seconds=(trips_pdf.dropoff_ts - trips_pdf.pickup_ts).dt.total_seconds(),
    )


def median_absolute_error(actual, predicted):
    return np.median(np.abs(actual - predicted))


def sum_squared_error(actual, predicted):
    return float(np.sum(np.square(np.asarray(actual - predicted))))


def generate_typical_trips(count):
    """Generate trips between four zones at about 10 mph, with distance-based fares."""
    rng, trips = random.Random(9), []
    for _ in range(count):
        pickup_zone = rng.randint(1, 4)
        dropoff_zone = rng.randint(1, 4)
        miles = (1 + 2 * abs(pickup_zone - dropoff_zone)) * rng.uniform(0.7, 1.4)
        fare = round(3 + 2.5 * miles * rng.uniform(0.95, 1.05), 2)
        tip = round(fare * rng.choice([0, 0.2]), 2)
        pickup = datetime(2023, 3, 1) + timedelta(minutes=rng.randrange(120 * 24 * 60))
        trips.append(
            make_trip(
                pickup,
                minutes=6 * miles * rng.uniform(0.8, 1.25),
                pulocationid=pickup_zone,
                dolocationid=dropoff_zone,
                trip_distance=miles,
                passenger_count=rng.choice(
                    [1, 1, 2, 4] if pickup.weekday() >= 5 else [1]
                ),
                fare_amount=fare,
                tip_amount=tip,
                total_amount=fare + tip,
            )
        )
    return trips


def test_amount_model_beats_median_baseline(spark, data_dir, kept):
    predictions = queries.predict_trip_amount(spark, data_dir).toPandas()
    baseline = kept[kept.file_month < "2023-05"].total_amount.median()
    assert len(predictions) == (kept.file_month >= "2023-05").sum()
    error = median_absolute_error(
        predictions.total_amount, predictions.predicted_amount
    )
    assert error <= 0.5 * median_absolute_error(predictions.total_amount, baseline)


def test_duration_model_beats_median_baseline(spark, data_dir, kept):
    predictions = queries.predict_trip_duration(spark, data_dir).toPandas()
    plausible_trips = kept[(kept.seconds > 0) & (kept.seconds <= 6 * 3600)]
    baseline = plausible_trips[plausible_trips.file_month < "2023-05"].seconds.median()
    seconds = (predictions.dropoff_ts - predictions.pickup_ts).dt.total_seconds()
    assert len(predictions) == (plausible_trips.file_month >= "2023-05").sum()
    assert median_absolute_error(
        seconds, predictions.predicted_seconds
    ) <= 0.5 * median_absolute_error(seconds, baseline)


def test_passenger_model_beats_mean_baseline(spark, data_dir):
    predictions = queries.impute_passenger_count(spark, data_dir).dropna(
        subset="recorded_passengers"
    )
    predictions = predictions.toPandas()
    baseline = predictions[
        predictions.file_month < "2023-05"
    ].recorded_passengers.mean()
    holdout = predictions[predictions.file_month >= "2023-05"]
    error = sum_squared_error(holdout.recorded_passengers, holdout.expected_passengers)
    assert error <= 0.97 * sum_squared_error(holdout.recorded_passengers, baseline)


def test_demand_forecast_beats_previous_month_mean_baseline(spark, data_dir, kept):
    forecast = queries.forecast_hourly_demand(spark, data_dir).toPandas()
    pickup_month = kept.pickup_ts.dt.strftime("%Y-%m")
    may_trips = kept[(pickup_month == "2023-05") & (kept.file_month < "2023-06")]
    baseline = forecast.service.map(may_trips.service.value_counts() / 744)
    assert len(forecast) == 2 * 720
    assert forecast.actual_trips.sum() == (pickup_month == "2023-06").sum()
    max_error_ratio = 0.6 if forecast.actual_trips.sum() >= 4000 else 1
    error = sum_squared_error(forecast.actual_trips, forecast.predicted_trips)
    assert error <= max_error_ratio * sum_squared_error(forecast.actual_trips, baseline)


def test_clusters_explain_variance_in_zone_profiles(spark, data_dir, kept):
    clusters = (
        queries.cluster_zones_by_hour(spark, data_dir)
        .toPandas()
        .set_index("pulocationid")
    )
    counts = (
        kept.groupby(["pulocationid", kept.pickup_ts.dt.hour])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assert clusters.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert clusters.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters.cluster_id).transform("mean")
    assert sum_squared_error(profiles, centroids) <= 0.75 * sum_squared_error(
        profiles, profiles.mean()
    )


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.predict_trip_amount, "predicted_amount"),
        (queries.predict_trip_duration, "predicted_seconds"),
        (queries.impute_passenger_count, "expected_passengers"),
        (queries.trip_anomaly_scores, "anomaly_score"),
    ],
)
def test_predictions_are_finite_and_positive_for_edge_cases(
    spark, awkward_data, query, column
):
    predictions = query(spark, awkward_data).toPandas()[column]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions > 0).all()
    )


def test_edge_case_trips_are_not_dropped_or_duplicated(spark, awkward_data):
    valid_df = read_valid_trips(spark, awkward_data)
    timestamped_df = read_trips(spark, awkward_data).dropna(
        subset=["pickup_ts", "dropoff_ts"]
    )
    for query, expected_df in [
        (queries.predict_trip_amount, valid_df.where("month_start >= '2023-05-01'")),
        (queries.impute_passenger_count, timestamped_df.where("total_amount > 0")),
        (queries.trip_anomaly_scores, read_trips(spark, awkward_data)),
    ]:
        columns = ["service", "pickup_ts", "pulocationid"]
        assert_rows_equal(
            query(spark, awkward_data).select(columns),
            expected_df.select(columns).collect(),
        )


def test_holdout_months_do_not_leak_into_training(spark):
    original_df = make_trips_df(spark, generate_typical_trips(1500))
    factor = F.when(F.col("month_start") >= "2023-05-01", 7).otherwise(1)
    perturbed_df = original_df.withColumns(
        {name: F.col(name) * factor for name in ("total_amount", "passenger_count")}
    )

    def fit_predict(trips_df):
        estimator = fit_trip_estimator(trips_df, F.col("total_amount"), "2023-05")
        predictions_df = with_expected_passengers(
            estimator.estimate(trips_df, "amount"),
            make_df(spark, ZONE_FIELDS, []),
            "2023-05",
        )
        return predictions_df.select(
            "pickup_ts", "trip_distance", "amount", "expected_passengers"
        ).collect()

    for row, perturbed_row in zip(
        sorted(fit_predict(original_df)), sorted(fit_predict(perturbed_df)), strict=True
    ):
        assert row[2:] == pytest.approx(perturbed_row[2:], rel=1e-4)


def test_estimator_falls_back_to_route_when_distance_is_invalid(spark):
    estimator = fit_trip_estimator(
        make_trips_df(spark, generate_typical_trips(1500)),
        F.col("fare_amount"),
        "2023-05",
    )
    trips = [
        make_trip(dolocationid=4, trip_distance=miles) for miles in (7, None, 0, 50000)
    ]
    for row in estimator.estimate(make_trips_df(spark, trips), "fare").collect():
        assert row.fare == pytest.approx(3 + 2.5 * 7, rel=0.1)


def test_estimator_save_and_load_preserves_predictions(spark, tmp_path):
    trips_df = make_trips_df(spark, generate_typical_trips(300))
    folder = Folder(spark, str(tmp_path / "model"))
    fitted = fit_trip_estimator(
        trips_df, F.col("total_amount"), "2023-05", uses_rate_code=True
    )
    fitted.save(folder)
    loaded = TripEstimator.load(folder)
    assert_rows_equal(
        loaded.estimate(trips_df, "amount"),
        fitted.estimate(trips_df, "amount").collect(),
    )


def test_models_return_defaults_without_training_data(spark):
    trips_df = make_trips_df(spark, [make_trip("2023-06-01 10:00")])
    estimator = fit_trip_estimator(trips_df, F.col("total_amount"), "2023-05")
    assert estimator.estimate(trips_df, "amount").first().amount == 1
    zones_df = make_df(spark, ZONE_FIELDS, [])
    assert (
        with_expected_passengers(trips_df, zones_df, "2023-05")
        .first()
        .expected_passengers
        == 1
    )
    forecast = forecast_demand(trips_df, "2023-06").collect()
    assert [row.predicted_trips for row in forecast] == [0] * 1440


def test_forecast_is_robust_to_outages_duplicates_and_late_files(spark):
    days = [
        datetime(2023, 4, 1) + timedelta(days=day) for day in range(61) if day != 55
    ]
    normal_trips = [
        make_trip(day.replace(hour=hour))
        for day in days
        for hour in [8] * 20 + [17] * 10
    ]
    duplicates = [make_trip("2023-05-16 08:00")] * 900
    late_trips = [make_trip("2023-05-20 03:00", file_month="2023-06")] * 500
    forecast_df = forecast_demand(
        make_trips_df(spark, normal_trips + duplicates + late_trips), "2023-06"
    )
    for row in forecast_df.where("service = 'yellow'").collect():
        expected = {8: 20, 17: 10}.get(row.hour_start.hour, 0)
        assert row.predicted_trips == pytest.approx(expected, rel=0.2, abs=0.1)


def test_forecast_ignores_misdated_trips_spanning_more_hours_than_file_months(spark):
    hours = [
        datetime(2023, 4, 1) + timedelta(hours=offset) for offset in range(91 * 24)
    ]
    misdated_trips = [
        make_trip(
            hour - timedelta(weeks=52 * years), file_month="2023-05", tip_amount=1
        )
        for hour in hours
        for years in (1, 2)
    ]
    # Use tip_amount as the number of copies to generate for each trip.
    normal_trips = [make_trip(hour, tip_amount=20 + 10 * hour.hour) for hour in hours]
    copy_index = F.explode(F.sequence(F.lit(1), F.col("tip_amount").cast("int")))
    trips_df = make_trips_df(spark, normal_trips + misdated_trips).withColumn(
        "copy", copy_index
    )
    for row in forecast_demand(trips_df, "2023-06", ["yellow"]).collect():
        assert row.predicted_trips == pytest.approx(row.actual_trips, rel=0.01)


def test_forecast_adapts_to_recent_tenfold_growth(spark):
    days = [datetime(2023, 1, 1, 8) + timedelta(days=day) for day in range(151)]
    rows = [
        make_trip(day) for day in days for _ in range(100 if day.month == 5 else 10)
    ]
    forecast_df = forecast_demand(make_trips_df(spark, rows), "2023-06", ["yellow"])
    assert forecast_df.agg(F.sum("predicted_trips")).first()[0] == pytest.approx(
        30 * 100
    )


def test_passengers_are_estimated_per_vendor(spark):
    passengers_by_vendor = {
        vendor: 1 + index / 2 for index, vendor in enumerate([None, *range(11)])
    }
    rows = [
        make_trip(vendor_id=vendor, passenger_count=count)
        for vendor, count in passengers_by_vendor.items()
    ] * 400
    unseen_vendor_trip = make_trip("2023-06-01 08:00", vendor_id=99)
    trips_df = make_trips_df(spark, [*rows, unseen_vendor_trip])
    zones_df = make_df(spark, ZONE_FIELDS, [])
    predictions_df = with_expected_passengers(trips_df, zones_df, "2023-05")
    estimates = dict(
        predictions_df.select("vendor_id", "expected_passengers").distinct().collect()
    )
    assert estimates == pytest.approx({**passengers_by_vendor, 99: 3.75}, abs=0.15)


def test_anomaly_signal_for_rejected_trips_reflects_null_column(spark):
    base_trip = {"pickup": "2023-04-03 12:00", "minutes": 18, "trip_distance": 3}
    base_trip |= {"fare_amount": 10.5, "tip_amount": 0, "total_amount": 10.5}
    null_columns = ("passenger_count", "total_amount", "pickup_ts", "dropoff_ts")
    rows = [
        make_trip(**base_trip | {name: None}, store_and_fwd_flag=name)
        for name in null_columns
    ] * 200
    scored_df = with_anomaly_scores(
        make_trips_df(spark, generate_typical_trips(1000) + rows)
    )
    signal = F.when(F.col("anomaly_score") > 4, F.col("main_signal"))
    actual_df = scored_df.select("store_and_fwd_flag", signal).dropna(
        subset="store_and_fwd_flag"
    )
    assert_rows_equal(
        actual_df, [*zip(null_columns, (None, "amount", "duration", "duration"))] * 200
    )


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_zones_cluster_by_hourly_profile_regardless_of_volume(spark, rhythms):
    rows = [
        make_trip(
            f"2023-01-10 {5 * profile + hour:02d}:00", pulocationid=10 * profile + scale
        )
        for profile in range(rhythms)
        for scale in (1, 2, 5)
        for hour in [0, 1] * 10 * scale
    ]
    excluded_rows = [make_trip(pulocationid=99)] * 19 + [
        make_trip(pulocationid=None)
    ] * 30
    assignments = cluster_zones(make_trips_df(spark, rows + excluded_rows)).collect()
    assert len(assignments) == 3 * rhythms
    assert all(row.peak_hour == row.pulocationid // 10 * 5 for row in assignments)
    assert len({(row.peak_hour, row.cluster_id) for row in assignments}) == rhythms
    assert len({row.cluster_id for row in assignments}) == rhythms


def test_injected_anomalies_get_highest_scores(spark):
    base_trip = {"pickup": "2023-04-03 12:00", "minutes": 18, "trip_distance": 3}
    base_trip |= {"fare_amount": 10.5, "tip_amount": 0, "total_amount": 10.5}
    anomalies = {
        "distance": {"trip_distance": 30},
        "duration": {"minutes": 150},
        "amount": {"fare_amount": 70, "total_amount": 70},
        "charges": {"fare_amount": 5},
        "date": {"file_month": "2024-04"},
    }
    injected = [
        make_trip(**base_trip | overrides, store_and_fwd_flag=name)
        for name, overrides in anomalies.items()
    ]
    scored_df = with_anomaly_scores(
        make_trips_df(spark, generate_typical_trips(3000) + injected)
    )
    top_rows = scored_df.orderBy(F.desc("anomaly_score")).take(len(anomalies))
    assert {row.store_and_fwd_flag: row.main_signal for row in top_rows} == {
        n: n for n in anomalies
    }


def test_detects_anomaly_on_single_trip_route(spark):
    outlier = make_trip(pulocationid=77, trip_distance=4000, fare_amount=10)
    scored_df = with_anomaly_scores(
        make_trips_df(spark, [*generate_typical_trips(500), outlier])
    )
    top_row = scored_df.orderBy(F.desc("anomaly_score")).first()
    assert (top_row.pulocationid, top_row.main_signal) == (77, "distance")


def test_anomaly_scores_have_high_recall_and_low_false_positive_rate(
    spark, medium_data
):
    scored_df = with_anomaly_scores(read_valid_trips(spark, medium_data))
    normal_df = scored_df.exceptAll(
        find_implausible_trips(scored_df).drop("reason")
    ).where(
        (F.abs(unexplained_amount()) < 0.01)
        & F.expr("trunc(pickup_ts, 'month') = month_start")
    )
    flagged_rate = F.expr("avg(int(anomaly_score > 4))")
    assert find_implausible_trips(scored_df).select(flagged_rate).first()[0] > 0.9
    assert normal_df.select(flagged_rate).first()[0] < 0.01
