"""Tests that data quality and drift checks detect bad source data."""

import pytest

from tests.compare import collect_sorted_rows
from tests.deliveries import FEBRUARY, FHV, JANUARY, MARCH, make_trip
from tripmart.audits.drift import monthly_value_drift
from tripmart.audits.gate import delivery_quality_gate, enforce_quality_gate
from tripmart.audits.origins import for_hire_base_quality
from tripmart.config import RunConfig
from tripmart.errors import QualityGateError

FIRST_QUARTER_CONFIG = RunConfig(last_month=3, passenger_month=3, fleets=("yellow",))


def test_quality_gate_accepts_valid_delivery(spark, sample_source):
    enforce_quality_gate(delivery_quality_gate(spark, sample_source))


def test_quality_gate_rejects_invalid_and_missing_files(spark, landing):
    landing.add(
        JANUARY, [make_trip("01-02 10:00")] * 19 + [make_trip("01-02 10:00", None)]
    )
    landing.add(
        FEBRUARY, [make_trip("02-02 10:00")] * 18 + [make_trip("02-02 10:00", None)]
    )
    checks_df = delivery_quality_gate(
        spark, landing.source, FIRST_QUARTER_CONFIG, {"has_amount": 0.05}
    )
    results = collect_sorted_rows(checks_df, "file_name", "passed")
    assert results == [(JANUARY, True), (FEBRUARY, False), (MARCH, False)]
    with pytest.raises(QualityGateError, match=f"{FEBRUARY} has_amount: 1 of 19 rows"):
        enforce_quality_gate(checks_df)


def test_detects_drift_when_amounts_change_to_cents(spark, landing):
    landing.add(
        JANUARY, [make_trip("01-02 10:00", amount) for amount in (8.0, 12.0, 30.0)]
    )
    landing.add(
        FEBRUARY, [make_trip("02-02 10:00", amount) for amount in (800.0, 1200.0)]
    )
    drift_by_measure = dict(
        collect_sorted_rows(
            monthly_value_drift(spark, landing.source), "measure", "shifted_share"
        )
    )
    assert drift_by_measure.pop("total_amount") == 1
    assert set(drift_by_measure.values()) == {0}


def test_detects_drift_between_large_amounts(spark, landing):
    landing.add(JANUARY, [make_trip("01-02 10:00", 200.0)])
    landing.add(FEBRUARY, [make_trip("02-02 10:00", 20_000.0)])
    drift_by_measure = dict(
        collect_sorted_rows(
            monthly_value_drift(spark, landing.source), "measure", "shifted_share"
        )
    )
    assert drift_by_measure["total_amount"] == 1


def test_detects_timestamp_rounding_per_dispatch_base(spark, landing):
    pickups = {" k1": "10:15", "K1 ": "10:30", "K2": "10:05", "K3": "10:05:07"}
    landing.add(
        FHV,
        [
            make_trip(f"05-02 {time}", dispatching_base_num=base)
            for base, time in pickups.items()
        ],
    )
    rounding_intervals = collect_sorted_rows(
        for_hire_base_quality(spark, landing.source), "base_code", "clock_step_minutes"
    )
    assert rounding_intervals == [("K1", 15), ("K2", 5), ("K3", None)]
