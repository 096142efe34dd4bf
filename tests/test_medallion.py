"""End-to-end pipeline tests on hand-written trips, each covering one rule, boundary or tie."""

import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.deliveries import (
    FHV,
    FHVHV,
    GREEN,
    GREEN_APRIL,
    JANUARY,
    MAY,
    LandingZone,
    at,
    make_trip,
)
from tripmart.analyses.mart_figures import month_over_month, peak_and_trough_hours
from tripmart.columns import DROPOFF, PICKUP
from tripmart.config import STANDARD, RunConfig
from tripmart.errors import DamagedFileError, NotPublishedError
from tripmart.operators import cleaning
from tripmart.operators.rules import silver_rules
from tripmart.plans import medallion
from tripmart.plans.gold import publish_gold
from tripmart.plans.marts import OCCUPANCY, REVENUE, export_marts
from tripmart.plans.medallion import run_medallion
from tripmart.plans.refresh import refresh_session
from tripmart.plans.reports import monthly_revenue_report, preview_mart, publish_report
from tripmart.plans.silver import publish_silver, silver_trips
from tripmart.sources.spines import create_local_table
from tripmart.sources.workspace import get_persisted_names, materialize


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    landing = LandingZone(tmp_path_factory.mktemp("edges"))
    base_trip = make_trip("05-03 02:00", 20.0, passenger_count=4)
    january_trips = [
        make_trip("01-01 00:00", 10.00),
        make_trip("01-15 08:00", 10.15, passenger_count=2),
        make_trip(None),
        make_trip("2022-12-31 23:59:59"),
        make_trip("02-01 00:00:10", 30.0, vendorid=None, passenger_count=1.9),
        make_trip("01-20 10:00", passenger_count=0.9),
        base_trip | {"passenger_count": 4.6, "trip_distance": 3.0},
    ]
    may_trips = [
        make_trip("06-01 00:00", minutes=0),
        make_trip("05-31 23:59:59", 40.0, passenger_count=3),
        *(make_trip("05-02 06:00", minutes=minutes) for minutes in (0, -1, None)),
        base_trip,
        base_trip | {"total_amount": -20.0},
        make_trip("05-04 12:00", passenger_count=None),
    ]
    green_trips = [
        make_trip(pickup) for pickup in ("05-05 02:30", "05-05 06:00", "04-30 23:50")
    ]
    landing.add(JANUARY, january_trips)
    landing.add(MAY, may_trips)
    landing.add(GREEN, [base_trip, *green_trips, make_trip("05-05 07:00", 0.0)])
    landing.add(GREEN_APRIL, [make_trip("05-01 09:00")])
    landing.add(FHV, [make_trip("05-06 09:00", pulocationid=zone) for zone in (1, 2)])
    landing.add(FHVHV, [make_trip("05-06 09:00")])
    return landing.source


@pytest.fixture(scope="module")
def session(spark):
    return spark.newSession()


@pytest.fixture(scope="module")
def run(session, source):
    return run_medallion(session, source)


def test_audit_attributes_rejected_rows_to_first_failed_rule(run):
    assert collect_sorted_rows(run.audit) == [
        ("fhv", 2, 0, 0, 0, 0, 1, 1),
        ("fhvhv", 1, 0, 0, 0, 0, 0, 1),
        ("green", 5, 0, 0, 0, 0, 0, 5),
        ("yellow", 15, 1, 1, 1, 3, 1, 8),
    ]


def test_publishes_layers_and_sorted_marts_as_views(run, session):
    assert session.table("vw_bronze_yellow_trips").count() == 15
    assert session.table("vw_silver_taxi_consumption").count() == 15
    assert session.table("vw_gold_universal_trips").count() == 9
    monthly_rows = session.sql("SELECT * FROM vw_gold_monthly_revenue").collect()
    hourly_rows = session.sql("SELECT * FROM vw_gold_hourly_passengers").collect()
    assert monthly_rows == [(1, 10.08, 2), (2, 30.0, 1), (5, 30.0, 2)]
    assert hourly_rows == [(2, 3.0, 3), (6, 1.0, 1), (23, 3.0, 1)]


def test_revenue_report_flags_earliest_peak_and_weights_months_equally(run):
    assert run.reports[REVENUE].collect() == [
        (1, "Jan", 10.08, "$10.08", 2, False, 30.0, 23.36),
        (2, "Fev", 30.0, "$30.00", 1, True, 30.0, 23.36),
        (5, "Mai", 30.0, "$30.00", 2, False, 30.0, 23.36),
    ]


def test_passenger_report_labels_hours_and_periods(run):
    assert run.reports[OCCUPANCY].collect() == [
        (2, "02h", "Madrugada", 3.0, "3.00", 3, 1.0),
        (6, "06h", "Manhã", 1.0, "1.00", 1, 1.0),
        (23, "23h", "Noite", 3.0, "3.00", 1, 1.0),
    ]


def test_previews_and_exports_are_sorted_by_key(run, session):
    assert [
        row.pickup_month for row in preview_mart(session, REVENUE, 2).collect()
    ] == [1, 2]
    assert preview_mart(session, OCCUPANCY).count() == 3
    assert export_marts(run.gold)[OCCUPANCY].to_pydict() == {
        "pickup_hour": [2, 6, 23],
        "avg_passenger_count": [3.0, 1.0, 3.0],
        "total_trips": [3, 1, 1],
    }


def test_previews_use_default_row_limits_unless_overridden(new_session, source):
    for mart, limit in ((REVENUE, 20), (OCCUPANCY, 24)):
        for row_count in (limit, limit + 1):
            new_session.range(row_count, 0, -1).createOrReplaceTempView(
                f"vw_gold_{mart}"
            )
            expected = [(n, n, row_count > limit) for n in range(1, limit + 1)]
            assert preview_mart(new_session, mart).collect() == expected
    assert monthly_revenue_report(new_session, source, preview_rows=1).count() == 3
    assert collect_sorted_rows(new_session.table("vw_preview_monthly_revenue")) == [
        (1, 1, 10.08, 2, True)
    ]


def count_view_rows(session):
    views = (row.viewName for row in session.sql("SHOW VIEWS").collect())
    return {view: session.table(view).count() for view in views}


def test_reruns_retain_only_one_silver_table_and_caller_tables(new_session, source):
    caller_df = materialize(new_session.range(3), "callers")
    persisted_before = get_persisted_names(new_session)
    refresh_log_df = refresh_session(new_session, [source, f"{source}/nowhere", source])
    assert collect_sorted_rows(
        refresh_log_df.filter("taxi_type = 'yellow'").drop("taxi_type")
    ) == [
        (1, "published", 8, 5, 0),
        (2, "failed", 8, 5, 0),
        (3, "published", 8, 5, 0),
    ]
    silver_trips(new_session, source)
    (retained_name,) = get_persisted_names(new_session) - persisted_before
    assert retained_name.startswith("silver") and caller_df.count() == 3
    assert all(count_view_rows(new_session).values())


def test_early_or_late_failure_publishes_nothing(
    new_session, source, landing, monkeypatch
):
    run_medallion(new_session, source)
    counts_before = count_view_rows(new_session)
    persisted_before = get_persisted_names(new_session)
    landing.add(JANUARY, [make_trip("01-02 10:00")])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(medallion, "publish_report", None)
        run_medallion(new_session, landing.source)
    # Simulate corrupt row data in a file with a valid footer.
    (part_file,) = landing.path(JANUARY).iterdir()
    part_file.write_bytes(b"PAR1" + b"\xff" * 300 + part_file.read_bytes()[304:])
    with pytest.raises(DamagedFileError, match=JANUARY):
        run_medallion(new_session, landing.source)
    assert (
        count_view_rows(new_session) == counts_before
        and get_persisted_names(new_session) <= persisted_before
    )


def test_returns_all_tied_peak_hours(spark, source):
    extremes = collect_sorted_rows(
        peak_and_trough_hours(spark, source), "extreme", "pickup_hour"
    )
    assert extremes == [("peak", 2), ("peak", 23), ("trough", 6)]


def test_month_over_month_skips_months_without_trips(spark, source):
    monthly_df = month_over_month(spark, source)
    changes = collect_sorted_rows(
        monthly_df, "previous_month", "amount_change", "direction"
    )
    assert changes == [(None, None, None), (1, 19.92, "up"), (2, 0.0, "flat")]


def test_rerun_replaces_all_tables_and_logs_audit(
    new_session, odd_source, source, caplog
):
    run_medallion(new_session, odd_source)
    config = RunConfig(first_month=4, fleets=("green", "fhv"), revenue_fleet="green")
    with caplog.at_level(logging.INFO, "tripmart"):
        run_medallion(new_session, source, config)
    assert collect_sorted_rows(new_session.table("vw_gold_monthly_revenue")) == [
        (4, 10.0, 1),
        (5, 12.5, 4),
    ]
    assert ["GREEN", "raw_rows", "6"] in [
        message.split() for message in caplog.messages
    ]


@pytest.mark.parametrize(
    "step", [publish_silver, publish_gold, lambda spark: publish_report(spark, REVENUE)]
)
def test_publish_requires_upstream_layer(new_session, step):
    with pytest.raises(NotPublishedError, match="vw_"):
        step(new_session)


timestamp_strategy = st.none() | st.sampled_from(
    ["2022-02-01", "01-01 00", "05-31 23:59", "06-01 00"]
).map(at)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), timestamp_strategy, timestamp_strategy),
        min_size=20,
        max_size=60,
    )
)
def test_cleaning_is_idempotent_and_audit_counts_reconcile(spark, rows):
    schema = f"taxi_type string, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz"
    trips_df = create_local_table(spark, rows, schema)
    rules = silver_rules(STANDARD)
    counts_df = cleaning.count_trips_and_rejects(trips_df, rules)
    clean_rows = collect_sorted_rows(cleaning.select_clean_trips(counts_df))
    reversed_rules = dict(reversed(rules.items()))
    assert (
        collect_sorted_rows(
            cleaning.clean(cleaning.clean(trips_df, reversed_rules), rules)
        )
        == clean_rows
    )
    for fleet, raw_count, *dropped_counts, clean_count in collect_sorted_rows(
        cleaning.audit(counts_df, rules, "abc")
    ):
        assert (
            raw_count
            == sum(dropped_counts) + clean_count
            == sum(row[0] == fleet for row in rows)
        )
        assert clean_count == sum(row[0] == fleet for row in clean_rows)
