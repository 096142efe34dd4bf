"""Tests for boundary conditions and tie-breaking, with hand-computed expected results."""

from tests.compare import collect_sorted_rows
from tests.deliveries import APRIL, FEBRUARY, FHVHV, JANUARY, MAY, ZONES, at, make_trip
from tripmart.analyses.charges import revenue_components
from tripmart.analyses.durations import peak_concurrent_trips
from tripmart.analyses.revenue import net_monthly_revenue, revenue_change_decomposition
from tripmart.analyses.tariffs import matched_ride_prices
from tripmart.analyses.zones import top_zones_by_month
from tripmart.audits.amounts import amount_outliers
from tripmart.audits.completeness import vendor_feed_gaps
from tripmart.audits.lineage import mart_lineage


def test_amount_equal_to_upper_fence_is_not_an_outlier(spark, landing):
    # The quartiles are 10.1 and 10.2; in floating point, 10.2 + 3 * (10.2 - 10.1) is below 10.5.
    amounts = [10.0, 10.1, 10.11, 10.12, 10.13, 10.2, 10.5, 10.51]
    landing.add(JANUARY, [make_trip("01-02 10:00", amount) for amount in amounts])
    outliers_df = amount_outliers(spark, landing.source)
    assert collect_sorted_rows(outliers_df, "total_amount", "upper_fence") == [
        (10.51, 10.5)
    ]


def test_interval_of_exactly_one_hour_is_not_a_feed_gap(spark, landing):
    landing.add(
        JANUARY, [make_trip(f"01-02 {time}") for time in ("10:30", "11:30", "12:30:01")]
    )
    gaps_df = vendor_feed_gaps(spark, landing.source)
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end") == [
        (at("01-02 11:30"), at("01-02 12:30:01"))
    ]


def test_peak_concurrency_treats_dropoff_time_as_exclusive(spark, landing):
    pickups = ("01-02 10:00", "01-02 10:10", "01-03 10:00", "01-03 10:09:59")
    landing.add(JANUARY, [make_trip(pickup, minutes=10) for pickup in pickups])
    peaks = collect_sorted_rows(
        peak_concurrent_trips(spark, landing.source), "peak_trips", "peak_at"
    )
    assert peaks == [(1, at("01-02 10:00")), (2, at("01-03 10:09:59"))]


def test_zone_ranking_breaks_revenue_ties_by_lowest_id(spark, landing):
    # In floating point, 0.1 + 0.2 is greater than 0.3.
    fares = [(7, 0.1), (7, 0.2), (3, 0.3), (9, 0.31)]
    landing.add(
        JANUARY,
        [make_trip("01-02 10:00", fare, pulocationid=zone) for zone, fare in fares],
    )
    landing.add(ZONES, [])
    ranks = collect_sorted_rows(
        top_zones_by_month(spark, landing.source), "zone_rank", "pulocationid"
    )
    assert ranks == [(1, 9), (2, 3), (3, 7)]


def test_partial_refund_reduces_revenue_without_matching_a_charge(spark, landing):
    amounts_by_time = {
        "10:00": (20.0, -20.0),
        "11:00": (30.0, -29.99),
        "12:00": (10.0,),
    }
    landing.add(
        JANUARY,
        [
            make_trip(f"01-02 {time}", amount)
            for time, amounts in amounts_by_time.items()
            for amount in amounts
        ],
    )
    assert collect_sorted_rows(net_monthly_revenue(spark, landing.source)) == [
        ("yellow", 1, 3, 2, 1, 60.0, 10.01, 20.0)
    ]


def test_added_or_removed_distance_band_contributes_only_to_mix_effect(spark, landing):
    trips = [
        ("01", 1.0, 10.0),
        ("01", 2.0, 20.0),
        ("02", 0.5, 12.0),
        ("02", 2.01, 40.0),
    ]
    landing.add(
        JANUARY,
        [
            make_trip(f"{month}-02 10:00", amount, trip_distance=miles)
            for month, miles, amount in trips
        ],
    )
    assert collect_sorted_rows(revenue_change_decomposition(spark, landing.source)) == [
        (2, 1, 11.0, 10.0, 1.0)
    ]


def test_revenue_components_deduplicates_trips_with_different_charges(spark, landing):
    duplicates = [
        make_trip("01-02 10:00", 10.0, fare_amount=fare, tip_amount=1.0)
        for fare in (8.0, None)
    ]
    landing.add(
        JANUARY, [*duplicates, make_trip("01-03 10:00", 40.0, fare_amount=30.0)]
    )
    components = dict(
        collect_sorted_rows(
            revenue_components(spark, landing.source), "component", "avg_amount"
        )
    )
    assert (
        components["fare_amount"],
        components["tip_amount"],
        components["unexplained"],
    ) == (19.0, 0.5, 5.5)
    assert sum(components.values()) == 25.0


def test_lineage_impact_counts_only_trips_unique_to_each_file(spark, landing):
    shared_trip = make_trip("01-31 23:00", 10.0)
    landing.add(JANUARY, [shared_trip, shared_trip, make_trip("01-02 10:00", 10.15)])
    landing.add(FEBRUARY, [shared_trip, make_trip("02-02 10:00", 7.0)])
    assert collect_sorted_rows(mart_lineage(spark, landing.source).drop("mart")) == [
        (1, JANUARY, 2, 1, 2, 10.08, 10.0),
        (1, FEBRUARY, 1, 0, 2, 10.08, 10.08),
        (2, FEBRUARY, 1, 1, 1, 7.0, None),
    ]


def test_taxi_trip_matches_nearest_then_earliest_then_cheapest_app_trip(spark, landing):
    taxi_pickups = ("01 01:30", "02 02:30", "03 03:59", "04 04:00", "05 05:00")
    landing.add(
        MAY, [make_trip(f"05-{time}", 0.4, tip_amount=0.1) for time in taxi_pickups]
    )
    landing.add(
        APRIL, [make_trip("04-30 06:00"), make_trip("05-01 07:00", dolocationid=3)]
    )
    app_fares = [
        ("01 02:30", 5.0),
        ("02 01:29:59", 6.0),
        ("03 03:57", 7.0),
        ("03 04:00", 8.0),
        ("04 03:55", 9.0),
        ("04 03:55", 0.1),
        ("04 04:05", 0.05),
    ]
    app_trips = [
        make_trip(f"05-{time}", base_passenger_fare=fare, tolls=0.2)
        for time, fare in app_fares
    ]
    landing.add(
        FHVHV,
        [*app_trips, make_trip("05-05 05:00", base_passenger_fare=1.0, dolocationid=1)],
    )
    zones = enumerate(["Core", "Outer", None], start=1)
    landing.add(
        ZONES,
        [
            {"locationid": zone, "service_zone": service_zone}
            for zone, service_zone in zones
        ],
    )
    assert collect_sorted_rows(matched_ride_prices(spark, landing.source)) == [
        (1, 1, 1, 1, 0.3, 5.2),
        (2, 1, 0, 0, None, None),
        (3, 1, 1, 1, 0.3, 8.2),
        (4, 1, 1, 0, 0.3, 0.3),
        (5, 1, 0, 0, None, None),
    ]
