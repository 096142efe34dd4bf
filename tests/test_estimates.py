"""Check sketches, sampling and iterative analyses against exact results computed locally."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import run_sql, collect_sorted_rows
from tests.deliveries import FEBRUARY, JANUARY, make_trip
from tripmart.analyses import estimates
from tripmart.analyses.revenue import clipped_monthly_revenue
from tripmart.analyses.zones import zone_flow_rank
from tripmart.sql import (
    METERED_FILES,
    SELECTED_FILES,
    TRIP_VALUES,
    YELLOW_FILES,
    build_layer_ctes,
)


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def get_gold_amounts(source, files, group_keys):
    trips_pdf = run_sql(f"{build_layer_ctes(files)} FROM gold", source).to_pandas()
    return {
        key: np.sort(group.total_amount) for key, group in trips_pdf.groupby(group_keys)
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, source):
    amounts_by_group = get_gold_amounts(
        source, METERED_FILES, ["taxi_type", "pickup_month"]
    )
    rows = collect_sorted_rows(estimates.approx_amount_quantiles(spark, source))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in amounts_by_group for p in (25, 50, 75, 95, 99)
    ]
    for fleet, month, percentile, trip_count, amount in rows:
        ranks = np.flatnonzero(amounts_by_group[fleet, month] == amount) + 1
        assert trip_count == len(amounts_by_group[fleet, month])
        assert (
            abs(ranks - trip_count * percentile / 100).min() <= 0.001 * trip_count + 1
        )


def test_approx_distinct_counts_are_within_three_percent(spark, source):
    counts_sql = f"""{build_layer_ctes(SELECTED_FILES)}
        SELECT taxi_type, span, count(*), count(DISTINCT ({TRIP_VALUES}))
        FROM (SELECT *, unnest([pickup::DATE::VARCHAR, strftime(pickup, '%Y-%m'), 'all']) AS span
              FROM passing)
        GROUP BY ALL ORDER BY ALL"""
    exact_counts = [
        tuple(row.values()) for row in run_sql(counts_sql, source).to_pylist()
    ]
    assert collect_sorted_rows(estimates.approx_distinct_trips(spark, source)) == [
        (*fields, pytest.approx(distinct_count, rel=0.03, abs=3))
        for *fields, distinct_count in exact_counts
    ]


def test_ten_percent_sample_size_and_mean_are_within_tolerance(spark, source):
    sample_stats = {
        row[0]: row[1:]
        for row in collect_sorted_rows(estimates.sampled_monthly_revenue(spark, source))
    }
    assert sample_stats
    for month, amounts in get_gold_amounts(
        source, YELLOW_FILES, "pickup_month"
    ).items():
        sample_size, sample_mean = sample_stats.get(month, (0, None))
        assert abs(sample_size - len(amounts) / 10) <= 1.5 * len(amounts) ** 0.5 + 1
        assert (
            not sample_size
            or abs(sample_mean - amounts.mean()) <= 6 * amounts.std() / sample_size**0.5
        )


def test_sample_is_unaffected_by_duplicates_and_row_order(spark, landing):
    trips = [
        make_trip("01-02 10:00", float(amount), vendorid=None)
        for amount in range(1, 300)
    ]
    landing.add(JANUARY, trips)
    baseline = collect_sorted_rows(
        estimates.sampled_monthly_revenue(spark, landing.source)
    )
    landing.add(FEBRUARY, trips[::-1] * 3)
    assert (
        collect_sorted_rows(estimates.sampled_monthly_revenue(spark, landing.source))
        == baseline
        != []
    )


def test_clipped_revenue_matches_brute_force(spark, source):
    assert collect_sorted_rows(clipped_monthly_revenue(spark, source)) == [
        pytest.approx((month, len(amounts), *brute_force.clip(amounts)), rel=1e-9)
        for month, amounts in get_gold_amounts(
            source, YELLOW_FILES, "pickup_month"
        ).items()
    ]


def test_zone_flow_rank_matches_brute_force(spark, source):
    routes_sql = f"""{build_layer_ctes(SELECTED_FILES, "pickup, dropoff, pulocationid, dolocationid")}
        SELECT pulocationid, dolocationid, count(*) FROM silver
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL"""
    edges = [tuple(row.values()) for row in run_sql(routes_sql, source).to_pylist()]
    assert collect_sorted_rows(zone_flow_rank(spark, source)) == [
        (
            zone,
            sum(
                trip_count
                for pickup_zone, _, trip_count in edges
                if pickup_zone == zone
            ),
            sum(
                trip_count
                for _, dropoff_zone, trip_count in edges
                if dropoff_zone == zone
            ),
            pytest.approx(score, rel=1e-7),
        )
        for zone, score in brute_force.stationary_distribution(edges).items()
    ]


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_amount_quantiles,
        estimates.approx_distinct_trips,
        estimates.sampled_monthly_revenue,
        clipped_monthly_revenue,
        zone_flow_rank,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
