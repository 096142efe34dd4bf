"""Tests for reading source files, unioning them into Bronze and conforming their schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.deliveries import (
    APRIL,
    FEBRUARY,
    FHV,
    GREEN,
    GREEN_APRIL,
    JANUARY,
    MARCH,
    at,
    sample_data_dir,
    make_trip,
)
from tripmart.audits.schemas import describe_layouts
from tripmart.columns import PICKUP
from tripmart.errors import DamagedFileError, NoReadableFileError, UnknownLayoutError
from tripmart.plans.bronze import bronze_ingest, bronze_yellow_trips, publish_bronze
from tripmart.plans.marts import monthly_revenue
from tripmart.plans.silver import delivery_report, silver_trips
from tripmart.sources.layouts import conform, detect_layout
from tripmart.sources.spines import create_local_table
from tripmart.sources.stacking import union_by_name

# Synthetic error page that simulates a failed download saved as a Parquet file.
INVALID_PARQUET_CONTENT = "<html>Access denied</html>"


def test_reports_corrupt_files_and_cleans_readable_files(new_session, landing, caplog):
    landing.add(JANUARY, [make_trip("01-05 10:00")] * 2)
    landing.add(FEBRUARY, [make_trip("02-05 10:00")])
    (landing.path(FEBRUARY) / "part-9.parquet").write_text(INVALID_PARQUET_CONTENT)
    landing.path(APRIL).write_text(INVALID_PARQUET_CONTENT)
    landing.add(GREEN, [])

    report_df = delivery_report(new_session, landing.source)

    report_by_file = {row[0]: row[2:] for row in collect_sorted_rows(report_df)}
    assert report_by_file[JANUARY] == ("loaded", 2, 1)
    assert report_by_file[FEBRUARY] == report_by_file[APRIL] == ("unreadable", None, 1)
    assert report_by_file[MARCH] == ("missing", None, 1)
    assert report_by_file[GREEN] == ("loaded", 0, 0)
    assert report_by_file[FHV] == ("missing", None, None)
    assert f"{APRIL} is unreadable: CANNOT_READ_FILE_FOOTER" in caplog.text
    assert f"{MARCH} is missing" in caplog.text


@pytest.fixture
def intact():
    return (sample_data_dir("sf0.001") / f"{FEBRUARY}.parquet").read_bytes()


# The corruption is synthetic. A Parquet file ends with its footer followed by eight bytes.
@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(lambda data: data[: len(data) // 2], id="cut short"),
        pytest.param(
            lambda data: b"PAR1" + b"\xff" * (len(data) - 12) + data[-8:], id="garbled"
        ),
        pytest.param(
            lambda data: data[:-8] + b"\xff\xff\xff\x7fPAR1", id="wrong footer length"
        ),
    ],
)
def test_corrupt_footer_marks_file_unreadable(spark, landing, intact, damage):
    landing.add(JANUARY, [make_trip("01-05 10:00")])
    landing.path(FEBRUARY).write_bytes(damage(intact))
    january, february, *_ = publish_bronze(spark, landing.source)
    assert (january.status, february.status) == ("loaded", "unreadable")


def test_corrupt_data_with_valid_footer_fails_job(spark, landing, intact):
    landing.path(FEBRUARY).write_bytes(b"PAR1" + b"\xff" * 500 + intact[504:])
    with pytest.raises(DamagedFileError, match=FEBRUARY):
        silver_trips(spark, landing.source)


def test_part_files_with_mixed_types_load_into_mart(spark, landing):
    for amount, schema_template in enumerate(
        [FEBRUARY, JANUARY, FEBRUARY, JANUARY], start=1
    ):
        landing.add(
            FEBRUARY,
            [make_trip("02-05 10:00", amount, passenger_count=1.5)],
            like=schema_template,
        )
    assert collect_sorted_rows(monthly_revenue(spark, landing.source)) == [(2, 2.5, 4)]
    passenger_counts = collect_sorted_rows(
        bronze_yellow_trips(spark, landing.source), "passenger_count"
    )
    assert passenger_counts == [(1.0,), (1.0,), (1.5,), (1.5,)]


def test_ingest_fails_without_readable_files(spark, landing):
    landing.path(JANUARY).write_bytes(b"")
    with pytest.raises(NoReadableFileError, match=f"{JANUARY} is unreadable"):
        publish_bronze(spark, landing.source)


def test_unselected_files_are_never_opened(spark, landing):
    landing.add(JANUARY, [make_trip("01-05 10:00")])
    landing.path(GREEN_APRIL).write_text(INVALID_PARQUET_CONTENT)
    statuses = dict(
        collect_sorted_rows(bronze_ingest(spark, landing.source), "file_name", "status")
    )
    assert statuses[GREEN_APRIL] == "not_selected"


def test_accepts_hyphenated_year_month_in_file_name(spark, landing):
    landing.add("yellow_tripdata_2023-01", [make_trip("01-05 10:00")], like=JANUARY)
    assert bronze_yellow_trips(spark, landing.source).count() == 1


def test_drops_stale_view_for_fleet_without_files(new_session, odd_source, landing):
    publish_bronze(new_session, odd_source)
    landing.add(JANUARY, [make_trip("01-05 10:00")])
    assert collect_sorted_rows(
        silver_trips(new_session, landing.source), "taxi_type"
    ) == [("yellow",)]
    assert not new_session.catalog.tableExists("vw_bronze_green_trips")


def test_union_by_name_ignores_column_case_and_order_and_widens_types(spark):
    first_df = create_local_table(
        spark, [(1, 2, "x", 7)], "Fee int, riders bigint, code string, `a.b` int"
    )
    second_df = create_local_table(
        spark, [(5, 1.5, 2**40)], "code int, riders double, fee bigint"
    )
    union_df = union_by_name([first_df, second_df])
    assert union_df.dtypes == [
        ("fee", "bigint"),
        ("riders", "double"),
        ("code", "string"),
        ("a.b", "int"),
    ]
    assert collect_sorted_rows(union_df) == [(1, 2.0, "x", 7), (2**40, 1.5, "5", None)]


def test_handles_layout_and_timestamp_type_changes_between_files(spark, landing):
    landing.add(JANUARY, [make_trip("01-05 10:00")])
    landing.add(FEBRUARY, [make_trip("02-05 10:00")], like=GREEN)
    timestamps = {
        "PICKUP_DATETIME": at("03-12 02:30"),
        "dropOff_datetime": at("03-12 02:40"),
    }
    utc_columns = {
        name: pa.array([ts], pa.timestamp("us", "UTC"))
        for name, ts in timestamps.items()
    }
    pq.write_table(pa.table(utc_columns), landing.path(MARCH))
    assert collect_sorted_rows(
        silver_trips(spark, landing.source), PICKUP, "vendorid"
    ) == [
        (at("01-05 10:00"), 1),
        (at("02-05 10:00"), 1),
        (at("03-12 02:30"), None),
    ]


@pytest.mark.parametrize(
    ("columns", "layout"),
    [
        (["pickup_datetime", "LPEP_Pickup_Datetime"], "lpep"),
        (["lpep_pickup_datetime", "tpep_pickup_datetime"], "tpep"),
        (["pickup_datetime"], "unprefixed"),
        (["start_time", "dropoff_datetime"], None),
    ],
)
def test_detects_layout_from_pickup_column(columns, layout):
    assert detect_layout(columns) == layout


def test_missing_dropoff_column_raises_with_source_name(spark):
    with pytest.raises(UnknownLayoutError, match="'limo'.*dropoff_datetime"):
        conform(create_local_table(spark, [], "pickup_datetime timestamp_ntz"), "limo")


def test_describe_layouts_handles_unknown_schemas(spark):
    rows = [(at("05-01 10:00"), at("05-01 10:10"), vendor) for vendor in (1, 2**40)]
    schema = (
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, VendorID bigint"
    )
    known_df = create_local_table(spark, rows, schema)
    sources = {"known": known_df, "strange": known_df.drop("pickup_datetime")}
    assert collect_sorted_rows(describe_layouts(sources)) == [
        ("known", "unprefixed", 2, 2, 1),
        ("strange", "unknown", None, None, None),
    ]
