"""Tests for table maintenance: restarts, incremental loads, backfills, reissues and quarantine."""

import os

import pytest

from tests.compare import collect_sorted_rows
from tests.deliveries import (
    APRIL,
    FEBRUARY,
    GREEN,
    GREEN_APRIL,
    JANUARY,
    MARCH,
    MAY,
    YELLOW_REISSUE,
    make_trip,
)
from tripmart.audits.reconciliation import layer_reconciliation
from tripmart.config import RunConfig
from tripmart.plans import incremental, reissue, stored
from tripmart.plans.marts import OCCUPANCY, REVENUE
from tripmart.plans.quarantine import (
    quarantine_replay,
    rejected_trips_quarantine,
)
from tripmart.plans.stored import GOLD_TABLE, SILVER_TABLE
from tripmart.plans.sync import landing_folder_sync
from tripmart.sources import workspace

REVENUE_COLUMNS = ("pickup_month", "avg_total_amount", "total_trips")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, new_session, monkeypatch):
    """Return a session with broadcast joins enabled or disabled, to cover both join strategies."""
    if request.param == "shuffled":
        monkeypatch.setattr(workspace, "BROADCAST_ROW_LIMIT", -1)
        new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def read_store_tables(spark, location):
    """Return the sorted rows of Silver, Gold and both marts, read directly from Parquet."""
    tables = (SILVER_TABLE, GOLD_TABLE, REVENUE, OCCUPANCY)
    dfs = (spark.read.parquet(f"{location}/{table}") for table in tables)
    return [collect_sorted_rows(df.drop("new_trips", "measure_total")) for df in dfs]


def test_incremental_merge_skips_late_duplicates(either_join, landing, location):
    duplicate_trip = make_trip("01-31 23:00", None, vendorid=None)
    landing.add(JANUARY, [duplicate_trip, make_trip("01-02 10:00")])
    landing.add(FEBRUARY, [duplicate_trip, make_trip("01-31 23:00")])
    merge_log = incremental.silver_incremental_merge(
        either_join, landing.source, location=location
    )
    assert collect_sorted_rows(
        merge_log, "already_stored", "inserted_rows", "silver_rows"
    ) == [(0, 2, 2), (1, 1, 3)]


@pytest.fixture
def reissued(landing):
    """Return a source with a reissued March file.

    The reissue drops a February trip and a trip that is also in the April file, and corrects one
    amount. It also adds a duplicate of a January trip, which only changes which source files
    contain that month's trips.
    """
    also_in_april = make_trip("03-31 23:00", 4.0)
    unchanged_trip = make_trip("03-02 10:00", 5.0, vendorid=None)
    landing.add(JANUARY, [make_trip("01-02 10:00", 1.0)])
    landing.add(
        MARCH,
        [
            make_trip("02-27 10:00", 2.0),
            make_trip("03-05 10:00", 3.0),
            also_in_april,
            unchanged_trip,
        ],
    )
    landing.add(APRIL, [also_in_april])
    landing.add(
        YELLOW_REISSUE,
        [
            make_trip("03-05 10:00", 6.0),
            unchanged_trip,
            unchanged_trip,
            make_trip("01-02 10:00", 1.0),
        ],
    )
    return landing.source


def test_maintenance_jobs_on_same_store_match_full_rebuild(
    spark, landing, reissued, location
):
    stored.resumable_run(spark, reissued, location=location)
    landing.add(MAY, [make_trip("05-02 10:00", 7.0), make_trip("03-05 10:00", 3.0)])
    incremental.silver_incremental_merge(spark, reissued, location=location)
    landing.add(GREEN_APRIL, [make_trip("05-01 00:10", 8.0, passenger_count=3)])
    incremental.skipped_file_backfill(spark, reissued, location=location)
    assert reissue.reissued_file_merge(spark, reissued, location=location).count() == 2
    restatement = reissue.reissued_file_restatement(spark, reissued, location=location)
    assert restatement.filter("restated").isEmpty()
    assert (
        incremental.silver_incremental_merge(spark, reissued, location=location).count()
        == 2
    )
    sync_flags = collect_sorted_rows(
        layer_reconciliation(spark, reissued, location=location), "in_step"
    )
    assert set(sync_flags) == {(True,)}

    landing.withdraw(MARCH)
    landing.path(YELLOW_REISSUE).rename(landing.path(MARCH))
    landing.path(GREEN_APRIL).rename(landing.path(GREEN))
    stored.resumable_run(spark, reissued, location=f"{location}-fresh")
    assert read_store_tables(spark, location) == read_store_tables(
        spark, f"{location}-fresh"
    )


def test_rerun_with_shorter_period_removes_stale_rows(spark, landing, location):
    landing.add(JANUARY, [make_trip("01-02 10:00", 1.0), make_trip("02-01 00:05", 2.0)])
    for config in (RunConfig(), RunConfig(last_month=1, passenger_month=1)):
        stored.layers_partitioned_write(spark, landing.source, config, location)
    for table in (SILVER_TABLE, GOLD_TABLE):
        assert collect_sorted_rows(
            spark.read.parquet(f"{location}/{table}"), "total_amount"
        ) == [(1.0,)]


def test_quarantine_replay_initializes_empty_store_with_configured_year(spark, landing):
    landing.add("green_tripdata_2024_01", [make_trip("2024-02-01 00:05")], like=GREEN)
    config = RunConfig(2024, last_month=2, passenger_month=1)
    counts = quarantine_replay(spark, landing.source, config)
    assert collect_sorted_rows(counts) == [("green", "invalid_month", 1, 0)]


def test_reconciliation_reports_missing_tables(spark, landing, location):
    landing.add(MAY, [make_trip("05-01 10:00")])
    incremental.monthly_revenue_upsert(spark, landing.source, location=location)
    mismatches = layer_reconciliation(spark, landing.source, location=location).filter(
        "NOT in_step"
    )
    assert collect_sorted_rows(mismatches) == [
        (table, "absent", 1, 0, False) for table in (GOLD_TABLE, OCCUPANCY)
    ]
