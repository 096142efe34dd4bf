"""Tests for streaming jobs across micro-batches, restarts and failures."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.deliveries import (
    APRIL,
    FEBRUARY,
    FHV,
    FHVHV,
    GREEN,
    JANUARY,
    MAY,
    at,
    make_trip,
)
from tripmart.config import RunConfig
from tripmart.errors import DamagedFileError, StoreConflictError
from tripmart.plans.incremental import silver_incremental_merge
from tripmart.plans.stored import SILVER_TABLE, layers_partitioned_write
from tripmart.sources.filesystem import Folder
from tripmart.streaming import live_layers, live_marts, sql
from tripmart.streaming.arrivals import Pacing


@pytest.fixture
def run(spark, landing, location):
    return lambda job: job(spark, landing.source, location=location)


@pytest.mark.parametrize(
    ("job", "restated"),
    [
        (live_layers.stream_silver_trips, sql.STREAM_SILVER_TRIPS_SQL),
        (live_layers.stream_quality_audit, sql.STREAM_QUALITY_AUDIT_SQL),
        (live_layers.stream_refund_matching, sql.STREAM_REFUND_MATCHING_SQL),
        (live_marts.stream_hourly_passengers, sql.STREAM_HOURLY_PASSENGERS_SQL),
        (live_marts.stream_zone_demand, sql.STREAM_ZONE_DEMAND_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_are_independent_of_batch_size(spark, odd_source, job, restated):
    assert_matches_sql(job(spark, odd_source, pacing=Pacing(1)), restated, odd_source)


def test_bronze_handles_schema_evolution(landing, run):
    landing.add(JANUARY, [make_trip("01-02 10:00", passenger_count=1.5)] * 2)
    run(live_layers.stream_bronze_landing)
    landing.add(FEBRUARY, [make_trip(None, airport_fee=1.25)])
    file_stats = run(live_layers.stream_bronze_landing).drop(
        "first_pickup", "last_pickup"
    )
    assert collect_sorted_rows(file_stats) == [
        (JANUARY, 2, 3.0, 0),
        (FEBRUARY, 1, 1.0, 1),
    ]


def test_bronze_widens_types_across_part_files(landing, run):
    # payment_type is a bigint in the February schema and an int in the April schema.
    landing.add(FEBRUARY, [make_trip("02-02 10:00", payment_type=1)], like=APRIL)
    run(live_layers.stream_bronze_landing)
    landing.add(FEBRUARY, [make_trip("02-03 10:00", payment_type=2**40)])
    landing.add(FEBRUARY, [make_trip("02-04 10:00", payment_type=2)], like=APRIL)
    assert collect_sorted_rows(run(live_layers.stream_bronze_landing), "row_count") == [
        (3,)
    ]


def test_incompatible_types_fail_only_streams_that_read_the_column(landing, run):
    for pickup in ("02-02 10:00", "02-03 10:00"):
        landing.add(FEBRUARY, [make_trip(pickup, ratecodeid=1)])
    part_path = landing.path(FEBRUARY) / "part-1.parquet"
    arrow_table = pq.read_table(part_path).drop_columns("ratecodeid")
    pq.write_table(arrow_table.append_column("ratecodeid", pa.array([1.5])), part_path)
    assert run(live_layers.stream_silver_trips).count() == 2
    with pytest.raises(DamagedFileError, match="ratecodeid"):
        run(live_layers.stream_bronze_landing)


def test_silver_deduplicates_after_restart_and_far_future_event(landing, run):
    early_trip = make_trip("01-02 10:00", 1.0, vendorid=None)
    landing.add(
        MAY, [early_trip, make_trip("05-31 10:00", 2.0), make_trip("2071-01-01 00:00")]
    )
    run(live_layers.stream_silver_trips)
    landing.add(JANUARY, [early_trip, make_trip("01-01 10:00", 3.0)])
    landing.add(FHV, [early_trip])
    trips = collect_sorted_rows(
        run(live_layers.stream_silver_trips), "taxi_type", "total_amount"
    )
    assert trips == [("fhv", None), ("yellow", 1.0), ("yellow", 2.0), ("yellow", 3.0)]
    assert run(live_layers.stream_silver_trips).count() == 4


def test_audit_counts_reconcile_after_each_update(landing, run):
    landing.add(
        GREEN, [make_trip("05-02 10:00"), make_trip(None), make_trip("06-02 10:00")]
    )
    assert ("green", 3, 1, 0, 1, 0, 0, 1) in collect_sorted_rows(
        run(live_layers.stream_quality_audit)
    )
    landing.add(
        GREEN, [make_trip("05-02 10:00"), make_trip(None), make_trip("05-03 10:00")]
    )
    audit_rows = collect_sorted_rows(run(live_layers.stream_quality_audit))
    assert ("green", 6, 2, 0, 1, 0, 1, 2) in audit_rows
    assert ("yellow", 0, 0, 0, 0, 0, 0, 0) in audit_rows


def test_refund_matches_late_charge_across_restarts(landing, run):
    charge, refund, partial_refund = (
        make_trip("01-02 10:00", amount, vendorid=None) for amount in (9.0, -9.0, -5.0)
    )
    landing.add(FEBRUARY, [refund, partial_refund])
    assert run(live_layers.stream_refund_matching).isEmpty()
    for _ in range(2):
        landing.add(JANUARY, [charge])
        assert collect_sorted_rows(
            run(live_layers.stream_refund_matching), "total_amount"
        ) == [(9.0,)]


def test_zone_demand_rewrites_only_affected_day_partitions(landing, run):
    landing.add(FHVHV, [make_trip("05-01 10:00"), make_trip("05-02 10:00")])
    files_before = set(run(live_marts.stream_zone_demand).inputFiles())
    landing.add(FHVHV, [make_trip("05-02 10:05")])
    files_after = set(run(live_marts.stream_zone_demand).inputFiles())
    assert len(files_after) == 2
    assert [Path(path).parent.name for path in files_before & files_after] == [
        "window_day=2023-05-01"
    ]


def test_late_trips_update_earlier_windows(landing, run):
    landing.add(FHVHV, [make_trip("05-01 00:10", minutes=10), make_trip("03-12 02:30")])
    run(live_marts.stream_zone_demand)
    landing.add(
        FHVHV,
        [make_trip("04-30 23:40", minutes=20), make_trip("05-01 00:10", minutes=10)],
    )
    windows = run(live_marts.stream_zone_demand)
    assert collect_sorted_rows(
        windows, "window_start", "total_trips", "avg_minutes"
    ) == [
        (at("03-12 02:00"), 1, 10.0),
        (at("03-12 02:30"), 1, 10.0),
        (at("04-30 23:00"), 1, 20.0),
        (at("04-30 23:30"), 2, 15.0),
        (at("05-01 00:00"), 1, 10.0),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_when_failing_before_or_after_commit(
    landing, run, monkeypatch, committed
):
    original_create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        if committed:
            original_create_text(folder, name, text)
        raise OSError("staged failure")

    landing.add(JANUARY, [make_trip("01-02 10:00", 10.0)])
    run(live_marts.stream_monthly_revenue)
    landing.add(
        JANUARY, [make_trip("01-02 10:00", 10.0), make_trip("01-03 10:00", 10.15)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", failing_create_text)
        run(live_marts.stream_monthly_revenue)
    assert collect_sorted_rows(run(live_marts.stream_monthly_revenue)) == [
        (1, 10.08, 2)
    ]


@pytest.mark.parametrize(
    ("stream", "table", "amounts"),
    [
        (live_layers.stream_silver_trips, SILVER_TABLE, [1, 2, 3]),
        (live_layers.stream_bronze_landing, "bronze_yellow", [1, 1, 1, 2, 3]),
    ],
    ids=["silver", "bronze"],
)
def test_running_stream_ingests_new_part_files_and_months(
    new_session, landing, location, stream, table, amounts
):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 180
        while not Path(location, "_progress", table, "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    duplicate_trip = make_trip("01-02 10:00", 1.0)
    landing.add(JANUARY, [duplicate_trip])
    stream_kwargs = {"location": location, "pacing": Pacing(interval="1 second")}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream, new_session, landing.source, **stream_kwargs)
        try:
            wait_for_batch(0)
            landing.add(JANUARY, [duplicate_trip, make_trip("01-03 10:00", 2.0)])
            wait_for_batch(1)
            # The February schema has a different passenger_count type and an extra column.
            landing.add(FEBRUARY, [duplicate_trip, make_trip("02-03 10:00", 3.0)])
            wait_for_batch(2)
        finally:
            for query in new_session.streams.active:
                query.stop()
    future.result()
    stored_df = new_session.read.parquet(f"{location}/{table}")
    assert [
        amount for (amount,) in collect_sorted_rows(stored_df, "total_amount")
    ] == amounts


def test_stream_persists_state_and_preserves_session_conf(
    spark, landing, location, run
):
    landing.add(JANUARY, [make_trip("01-02 10:00")])
    original_conf = spark.conf.getAll
    run(live_layers.stream_silver_trips)
    assert list(Path(location).glob("_progress/*/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_resuming_with_different_period_raises_conflict(spark, landing, location, run):
    landing.add(JANUARY, [make_trip("01-02 10:00")])
    run(live_marts.stream_hourly_passengers)
    april_config = RunConfig(passenger_month=4)
    with pytest.raises(StoreConflictError):
        live_marts.stream_hourly_passengers(
            spark, landing.source, april_config, location
        )


def test_store_copied_without_checkpoint_raises_conflict(spark, landing, location, run):
    landing.add(JANUARY, [make_trip("01-02 10:00")])
    run(live_layers.stream_bronze_landing)
    copy_path = shutil.copytree(
        location, f"{location}-copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(StoreConflictError, match="progress"):
        live_layers.stream_bronze_landing(spark, landing.source, location=copy_path)


def test_stream_tolerates_empty_directory_but_fails_on_corrupt_file(landing, run):
    landing.add(JANUARY, [make_trip("01-02 10:00")])
    landing.path(FEBRUARY).mkdir()
    assert run(live_layers.stream_bronze_landing).count() == 1
    # Simulate a corrupt file by writing plain text with a .parquet extension.
    (landing.path(FEBRUARY) / "part-0.parquet").write_text("This is not Parquet.")
    with pytest.raises(DamagedFileError, match=FEBRUARY):
        run(live_layers.stream_bronze_landing)


def test_streaming_and_batch_jobs_cannot_share_a_table(landing, run):
    landing.add(JANUARY, [make_trip("01-02 10:00")])
    run(live_layers.stream_silver_trips)
    with pytest.raises(StoreConflictError):
        run(silver_incremental_merge)
    run(layers_partitioned_write)
    with pytest.raises(StoreConflictError):
        run(live_layers.stream_silver_trips)
