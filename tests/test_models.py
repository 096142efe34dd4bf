"""Model tests against simple baselines on held-out trips and known patterns in synthetic trips."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import run_sql, collect_sorted_rows
from tests.deliveries import APRIL, FEBRUARY, FHV, JANUARY, MARCH, MAY, make_trip
from tripmart.columns import PICKUP
from tripmart.models.anomalies import trip_anomaly_scores
from tripmart.models.demand_patterns import hourly_demand_forecast, zone_demand_clusters
from tripmart.models.parties import all_fleet_passenger_estimate, group_ride_model
from tripmart.models.prices import monthly_price_regression
from tripmart.models.travel_time import trip_duration_model
from tripmart.sql import (
    METERED_FILES,
    SECONDS,
    SELECTED_FILES,
    TRIP_VALUES,
    YELLOW_FILES,
    build_layer_ctes,
)

PLAUSIBLE_TRIP_FILTER = "0 < trip_distance <= 100 and minutes <= 180"


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def load_reference_trips(source, layer, files=YELLOW_FILES, identity=TRIP_VALUES):
    query = f"{build_layer_ctes(files, identity)} SELECT *, {SECONDS} / 60 AS minutes FROM {layer}"
    return run_sql(query, source).to_pandas()


def make_fifty_trips(hour, passenger_count):
    return [
        make_trip(f"{hour}:{minute}", passenger_count=passenger_count)
        for minute in range(10, 60)
    ]


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_price_regression_matches_least_squares_fit(spark, source):
    trips = load_reference_trips(
        source, "gold", identity=f"{TRIP_VALUES}, trip_distance"
    ).query(PLAUSIBLE_TRIP_FILTER)
    expected = []
    for month, month_trips in trips.groupby("pickup_month"):
        design_matrix = np.column_stack(
            [np.ones(len(month_trips)), month_trips.trip_distance, month_trips.minutes]
        )
        coefficients, (sse,), *_ = np.linalg.lstsq(
            design_matrix, month_trips.total_amount
        )
        expected.append(
            pytest.approx(
                (
                    month,
                    len(month_trips),
                    *coefficients,
                    (sse / len(month_trips)) ** 0.5,
                ),
                1e-8,
            )
        )
    assert collect_sorted_rows(monthly_price_regression(spark, source)) == expected


def test_price_regression_returns_nulls_when_rank_deficient(spark, landing):
    def make_trips(month, pairs):
        return [
            make_trip(f"{month}-02 10:00", 3 + 2 * d + t / 2, t, trip_distance=d)
            for d, t in pairs
        ]

    landing.add(JANUARY, make_trips("01", [(1.0, 5), (2.0, 20), (4.0, 12)]))
    landing.add(FEBRUARY, make_trips("02", [(0.1, 4), (0.2, 5), (0.3, 6), (0.7, 10)]))
    landing.add(MARCH, make_trips("03", [(0.1, 5), (0.1, 6), (0.1, 9)]))
    landing.add(APRIL, make_trips("04", [(1.0, 5)]))
    assert collect_sorted_rows(monthly_price_regression(spark, landing.source)) == [
        pytest.approx((1, 3, 3.0, 2.0, 0.5, 0.0)),
        *(
            (month, trip_count, None, None, None, None)
            for month, trip_count in ((2, 4), (3, 3), (4, 1))
        ),
    ]


def test_group_model_is_no_worse_than_hourly_rate_baseline(spark, sample_source):
    trips = load_reference_trips(
        sample_source, "gold", identity=f"{TRIP_VALUES}, pulocationid"
    )
    train_trips = trips[trips.pickup_month < 5]
    hourly_group_rates = (
        (train_trips.passenger_count >= 2).groupby(train_trips.pickup_hour).mean()
    )
    predictions = to_pandas(group_ride_model(spark, sample_source))
    baseline_brier_score = (
        (predictions[PICKUP].dt.hour.map(hourly_group_rates) - predictions.is_group)
        ** 2
    ).mean()
    assert len(predictions) == len(trips) - len(train_trips)
    assert (
        (predictions.group_probability - predictions.is_group) ** 2
    ).mean() <= baseline_brier_score


def test_group_model_trains_on_earlier_months_only(spark, landing):
    def predict_probabilities():
        return set(
            collect_sorted_rows(
                group_ride_model(spark, landing.source), PICKUP, "group_probability"
            )
        )

    landing.add(
        MAY,
        [
            make_trip("05-02 01:00"),
            make_trip("05-02 08:00", pulocationid=None, vendorid=None),
        ],
    )
    assert {probability for _, probability in predict_probabilities()} == {None}
    for hour, passenger_count in (("01", 3), ("08", 1)):
        landing.add(APRIL, make_fifty_trips(f"04-04 {hour}", passenger_count))
    probabilities_before = predict_probabilities()
    (_, night_probability), (_, morning_probability) = sorted(probabilities_before)
    assert 0 <= morning_probability < 0.1 and 0.9 < night_probability <= 1
    landing.add(
        MAY,
        [make_trip("05-02 01:00", float(n), passenger_count=1) for n in range(20, 90)],
    )
    assert predict_probabilities() == probabilities_before


def test_duration_model_outperforms_linear_distance_baseline(spark, sample_source):
    dedup_key = "pickup, dropoff, pulocationid, dolocationid, trip_distance"
    trips = load_reference_trips(sample_source, "silver", identity=dedup_key).query(
        PLAUSIBLE_TRIP_FILTER
    )
    train_trips = trips[trips.pickup_month < 5]
    baseline_model = np.polynomial.Polynomial.fit(
        train_trips.trip_distance, train_trips.minutes, 1
    )
    predictions = to_pandas(trip_duration_model(spark, sample_source))
    baseline_mae = (
        (baseline_model(predictions.trip_distance) - predictions.actual_minutes)
        .abs()
        .mean()
    )
    assert len(predictions) == len(trips) - len(train_trips)
    assert (
        predictions.predicted_minutes - predictions.actual_minutes
    ).abs().mean() < baseline_mae


def test_duration_model_has_no_target_leakage(spark, landing):
    def predict_minutes():
        return to_pandas(trip_duration_model(spark, landing.source)).predicted_minutes

    unseen_features = {"pulocationid": None, "dolocationid": 999, "trip_distance": 4.0}
    landing.add(
        MAY,
        [
            make_trip("05-02 10:00", minutes=minutes, **unseen_features)
            for minutes in (1, 170)
        ],
    )
    assert predict_minutes().isna().tolist() == [True, True]
    landing.add(
        APRIL,
        [make_trip("04-02 10:00", minutes=3 * d, trip_distance=d) for d in (1.0, 9.0)],
    )
    assert predict_minutes().tolist() == pytest.approx([12.0, 12.0])


def test_predictions_are_in_range_for_edge_case_trips(spark, odd_source):
    assert (
        to_pandas(group_ride_model(spark, odd_source))
        .group_probability.between(0, 1)
        .all()
    )
    assert (
        to_pandas(trip_duration_model(spark, odd_source))
        .predicted_minutes.between(0.01, 180)
        .all()
    )


def test_forecast_error_is_within_tolerance_of_hour_of_week_baseline(spark, source):
    hours = pd.date_range("2023-01-01", "2023-05-31 23:00", freq="h")
    pickup_hours = load_reference_trips(source, "silver").pickup.dt.floor("h")
    counts = pickup_hours.value_counts().reindex(hours, fill_value=0)
    train_counts = counts[:-168]
    actual = counts[-168:]
    hour_of_week_means = train_counts.groupby(
        [train_counts.index.weekday, train_counts.index.hour]
    ).mean()
    baseline = np.array(
        [hour_of_week_means[hour.weekday(), hour.hour] for hour in actual.index]
    )
    forecast = to_pandas(hourly_demand_forecast(spark, source)).sort_values(
        "hour_start"
    )
    assert forecast.hour_start.tolist() == actual.index.tolist()
    assert forecast.actual_trips.tolist() == actual.tolist()
    assert math.dist(forecast.forecast_trips, actual) <= 1.05 * math.dist(
        baseline, actual
    )


def test_forecast_excludes_holdout_week_from_training(spark, landing):
    def collect_forecast():
        return collect_sorted_rows(
            hourly_demand_forecast(spark, landing.source),
            "hour_start",
            "forecast_trips",
        )

    landing.add(MAY, [make_trip(f"05-{day:02d} 10:00") for day in range(1, 25)])
    forecast_before = collect_forecast()
    landing.add(
        MAY, [make_trip("05-25 00:00", float(amount)) for amount in range(1, 50)]
    )
    assert collect_forecast() == forecast_before
    assert {
        hour_start.hour for hour_start, trip_count in forecast_before if trip_count != 0
    } == {10}


def test_zone_clusters_converge_with_inertia_no_worse_than_peak_hour_baseline(
    spark, source
):
    trips = load_reference_trips(
        source, "silver", SELECTED_FILES, "pickup, dropoff, pulocationid"
    )
    counts = pd.crosstab(trips.pulocationid, trips.pickup_hour)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    zones = to_pandas(zone_demand_clusters(spark, source)).sort_values("pulocationid")
    assigned_distances, nearest_distances = brute_force.distances_to_centroids(
        profiles, zones.cluster_id.to_numpy()
    )
    baseline_distances, _ = brute_force.distances_to_centroids(
        profiles, zones.peak_hour.to_numpy() // 6
    )
    assert zones.total_trips.tolist() == counts.sum(axis=1).tolist()
    assert zones.peak_hour.tolist() == counts.idxmax(axis=1).tolist()
    assert set(zones.cluster_id) == {0, 1, 2, 3}
    assert zones.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert assigned_distances == pytest.approx(nearest_distances, abs=1e-9)
    assert (assigned_distances**2).sum() <= (baseline_distances**2).sum() + 1e-12


def test_imputes_missing_passenger_counts_from_pickup_hour(spark, landing):
    for hour, passenger_count in (("01", 4), ("08", 1)):
        landing.add(APRIL, make_fifty_trips(f"04-04 {hour}", passenger_count))
    landing.add(
        MAY, [make_trip("05-02 01:00", passenger_count=count) for count in (2, 0, None)]
    )
    landing.add(
        FHV, [make_trip("05-02 01:30", pulocationid=None), make_trip("05-02 08:30")] * 2
    )
    night_row, morning_row = collect_sorted_rows(
        all_fleet_passenger_estimate(spark, landing.source)
    )
    night_mean = (50 * 4 + 2) / 51
    assert night_row == pytest.approx(
        (1, 4, 1, 3, 2.0, night_mean, (2 + 3 * night_mean) / 4), abs=0.05
    )
    assert morning_row == pytest.approx((8, 1, 0, 1, None, 1.0, 1.0), abs=0.05)


def test_imputes_masked_passenger_counts_from_hour_and_zone(spark, landing):
    rng = random.Random(5)

    def generate_trips(month, zones):
        for i in range(3000):
            hour, zone = rng.choice([1, 8]), rng.choice(zones)
            passenger_count = (
                1 + (hour == 1) * rng.randrange(3) + (zone == 7) * rng.randrange(3)
            )
            pickup = f"{month}-{1 + i % 28:02d} {hour:02d}:00"
            yield make_trip(
                pickup, 1.0 + i, passenger_count=passenger_count, pulocationid=zone
            )

    holdout_trips = list(generate_trips("05", [7, 7, 7, None]))
    landing.add(APRIL, list(generate_trips("04", [7, 1, None])))
    landing.add(MAY, [trip | {"passenger_count": None} for trip in holdout_trips])
    ground_truth = pd.DataFrame(holdout_trips)
    expected_means = (
        ground_truth.passenger_count.groupby(ground_truth.pickup.dt.hour)
        .mean()
        .to_dict()
    )
    hourly_df = all_fleet_passenger_estimate(spark, landing.source)
    estimates = dict(
        collect_sorted_rows(hourly_df, "pickup_hour", "avg_passenger_count")
    )
    assert estimates == pytest.approx(expected_means, abs=0.1)


def test_passenger_estimate_covers_all_silver_trips_in_month(spark, source):
    trips = load_reference_trips(source, "silver", SELECTED_FILES).query(
        "pickup_month == 5"
    )
    hourly_estimates = to_pandas(all_fleet_passenger_estimate(spark, source)).set_index(
        "pickup_hour"
    )
    assert (
        hourly_estimates.total_trips.to_dict()
        == trips.pickup_hour.value_counts().to_dict()
    )
    assert (hourly_estimates.avg_passenger_count >= 1).all()


def test_large_observed_and_imputed_passenger_counts_match(spark, landing):
    landing.add(
        JANUARY,
        [make_trip("05-02 10:00", passenger_count=count) for count in (20, None)],
    )
    (row,) = all_fleet_passenger_estimate(spark, landing.source).collect()
    assert row.avg_counted_passengers == row.avg_estimated_passengers == 20


def test_extreme_amounts_rank_by_magnitude_without_masking_smaller_outliers(
    spark, landing
):
    amounts = [12 + i / 100 for i in range(2_000)] + [900.0, 1e7, 1e200]
    landing.add(JANUARY, [make_trip("01-02 10:00", amount) for amount in amounts])
    anomalies_df = trip_anomaly_scores(spark, landing.source).where("is_anomaly")
    (low_score, low_amount), (mid_score, mid_amount), (high_score, high_amount) = (
        collect_sorted_rows(anomalies_df, "anomaly_score", "total_amount")
    )
    assert [low_amount, mid_amount, high_amount] == amounts[
        -3:
    ] and low_score < mid_score < high_score


def test_flags_injected_meter_faults_as_anomalies(spark, landing):
    def make_metered_trip(index, **overrides):
        base_trip = make_trip(
            f"01-02 10:{index % 60:02d}", 12 + index / 100, 10 + index % 3
        )
        return base_trip | {"trip_distance": 2 + index % 5 / 10} | overrides

    duration_outlier = make_trip("01-02 10:00", 13.0, minutes=900, trip_distance=2.0)
    outliers = [
        make_metered_trip(1, total_amount=400.0),
        make_metered_trip(2, trip_distance=3000.0),
        duration_outlier,
    ]
    landing.add(
        JANUARY,
        [
            *map(make_metered_trip, range(300)),
            make_metered_trip(3, total_amount=None),
            *outliers,
        ],
    )
    scores_df = trip_anomaly_scores(spark, landing.source)
    flagged_rows = collect_sorted_rows(
        scores_df.where("is_anomaly"), "main_signal", "total_amount"
    )
    assert flagged_rows == [("amount", 400.0), ("distance", 12.02), ("duration", 13.0)]


def test_all_metered_silver_trips_have_finite_anomaly_scores(spark, source):
    scores = to_pandas(trip_anomaly_scores(spark, source))
    assert len(scores) == len(load_reference_trips(source, "silver", METERED_FILES))
    assert np.isfinite(scores.anomaly_score).all()
    assert scores.is_anomaly.mean() < 0.05


@pytest.mark.parametrize(
    "job",
    [
        monthly_price_regression,
        group_ride_model,
        trip_duration_model,
        zone_demand_clusters,
        all_fleet_passenger_estimate,
        trip_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
