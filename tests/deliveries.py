"""Small landing zone datasets for tests. All trips and data quality issues are synthetic."""

import math
import os
import random
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.config import STANDARD, MonthlyFile

JANUARY, FEBRUARY, MARCH, APRIL, MAY, GREEN, FHV, FHVHV = (
    f.name for f in STANDARD.selected_files
)
GREEN_APRIL = "green_tripdata_2023_04"
YELLOW_REISSUE = "yellow_reissue_2023_03"
YELLOW_TEXT_EXPORT = "yellow_text_export"
ZONES = "taxi_zones"
TRIP_FILES = (
    JANUARY,
    FEBRUARY,
    MARCH,
    YELLOW_REISSUE,
    APRIL,
    MAY,
    GREEN_APRIL,
    GREEN,
    FHV,
    FHVHV,
)

Row = dict[str, object]


def sample_data_dir(scale: str) -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@cache
def file_schema(name: str) -> pa.Schema:
    return pq.read_schema(
        sample_data_dir("sf0.001") / f"{name}.parquet"
    ).remove_metadata()


def at(time: str) -> datetime:
    """Parse a timestamp such as "05-02 06:00", defaulting to 2023 if the year is omitted."""
    return datetime.fromisoformat(time if time[4] == "-" else f"2023-{time}")


def make_trip(
    pickup: str | None,
    amount: float | None = 10.0,
    minutes: float | None = 10,
    **others: object,
) -> Row:
    start = pickup and at(pickup)
    end = (
        None if start is None or minutes is None else start + timedelta(minutes=minutes)
    )
    defaults = {
        "vendorid": 1,
        "passenger_count": 1,
        "pulocationid": 1,
        "dolocationid": 2,
    }
    return {
        "pickup": start,
        "dropoff": end,
        "total_amount": amount,
        **defaults,
        **others,
    }


class LandingZone:
    """A landing directory that stores each source file as a directory of Parquet part files."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(exist_ok=True)
        self.folder = folder
        self.source = str(folder)

    def path(self, name: str) -> Path:
        return self.folder / f"{name}.parquet"

    def add(self, name: str, rows: Sequence[Row], like: str | None = None) -> None:
        """Append a part file using the schema of the sample file `like` (default: `name`)."""
        schema = file_schema(like or name)
        columns = [[_get_field_value(row, field) for row in rows] for field in schema]
        self.path(name).mkdir(exist_ok=True)
        part = f"part-{len(list(self.path(name).iterdir()))}.parquet"
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(pa.table(columns, schema=schema), self.path(name) / f"_{part}")
        (self.path(name) / f"_{part}").rename(self.path(name) / part)

    def withdraw(self, name: str) -> None:
        """Remove a file from the dataset by renaming it so that no job reads it."""
        self.path(name).rename(self.folder / f"_withdrawn-{uuid.uuid4().hex}")

    def replace(self, name: str, rows: Sequence[Row]) -> None:
        self.withdraw(name)
        self.add(name, rows)


def _get_field_value(row: Row, field: pa.Field) -> object:
    time_key = next(
        (k for k in ("pickup", "dropoff") if field.name.endswith(f"{k}_datetime")), None
    )
    value = row.get(time_key or field.name)
    if isinstance(value, float) and pa.types.is_integer(field.type):
        return int(value) if math.isfinite(value) else None
    return value


def write_empty_dataset(output_dir: Path) -> str:
    landing = LandingZone(output_dir)
    for name in (*TRIP_FILES, YELLOW_TEXT_EXPORT, ZONES):
        landing.add(name, [])
    return landing.source


def write_schema_variant(output_dir: Path, source_dir: str) -> str:
    """Copy a dataset with other file names, column casing and types to simulate schema drift."""
    for name in (*TRIP_FILES, YELLOW_TEXT_EXPORT, ZONES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name not in TRIP_FILES:
            pq.write_table(table, output_dir / f"{name}.parquet")
            continue
        file = MonthlyFile.named(name)
        change_case = str.title if file.month % 2 else str.upper
        columns = {
            change_case(column): _cast_to_variant_type(column, table[column])
            for column in table.column_names
        }
        pq.write_table(
            pa.table(columns), output_dir / file.spellings[-1], row_group_size=100
        )
    return str(output_dir)


def _cast_to_variant_type(
    name: str, values: pa.ChunkedArray
) -> pa.Array | pa.ChunkedArray:
    if values.null_count == len(values):
        return pa.nulls(len(values))
    if pa.types.is_timestamp(values.type):
        return values.cast(pa.timestamp("us", "UTC"))
    return values.cast(pa.float64()) if name.endswith("locationid") else values


_NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_CHARGES = [
    0.0,
    0.0,
    0.5,
    1.0,
    2.5,
    0.1,
    0.2,
    1.005,
    -0.005,
    2.675,
    *_NULL_OR_NON_FINITE,
]
_EDGE_CASE_VALUES = {
    "vendorid": [1, 1, 2, 2, 2, None, 3_000_000_000, -(2**31)],
    "passenger_count": [
        1,
        1,
        1,
        1.9,
        2,
        2,
        3,
        6,
        200,
        0.9,
        0,
        -0.5,
        -1,
        3e9,
        *_NULL_OR_NON_FINITE,
    ],
    "total_amount": [10.0, 10.15, 10.15, 12.3, 14.7, 20.0, 31.4] * 3
    + [
        0.0,
        -0.0,
        -10.0,
        0.001,
        10.005,
        0.1 + 0.2,
        950.0,
        123_456.78,
        *_NULL_OR_NON_FINITE,
    ],
    "trip_distance": [
        0.4,
        1.0,
        1.01,
        2.0,
        2.5,
        7.3,
        100.0,
        100.01,
        0.0,
        -1.0,
        *_NULL_OR_NON_FINITE,
    ],
    "pulocationid": [1, 1, 1, 2, 3, 4, 5, 999, -1, 2**40, None],
    "dolocationid": [1, 2, 2, 3, 4, 5, 6, 999, None],
    "payment_type": [1, 1, 2, 3, 4, 0, 77, None],
    "store_and_fwd_flag": ["N", "N", "Y", "n", " ", "", None],
    "dispatching_base_num": ["K1", "k1", " K1 ", "K2", "", None],
    "affiliated_base_number": ["K1", "\t", "😀" * 300, None],
    "hvfhs_license_num": ["A", "A", "B", None],
    "base_passenger_fare": [
        8.0,
        8.1,
        12.345,
        20_000.01,
        0.0,
        -3.0,
        *_NULL_OR_NON_FINITE,
    ],
}
_EDGE_CASE_PICKUPS = [
    None,
    "1970-01-01 00:00",
    "2022-03-05 10:00",
    "2022-12-31 23:59:59.999999",
    "2071-05-01 00:00",
    "01-01 00:00",
    "03-12 01:55",
    "03-12 02:30",
    "04-30 23:59:59",
    "05-31 23:59:59.999999",
    "06-01 00:00",
    "11-05 01:30",
]
_EDGE_CASE_MINUTES = [
    5,
    10,
    10,
    15,
    22.5,
    60,
    180,
    180.01,
    1e-7,
    3_000,
    500_000,
    0,
    -5,
    None,
]
_EDGE_CASE_NUMBER_STRINGS = [
    *[
        "1",
        " 2 ",
        "+2",
        "02",
        "1.9",
        "-0.9",
        ".5",
        "5.",
        "1.25e+01",
        "2147483647.9",
        "2147483648",
    ],
    *[
        "",
        "  ",
        None,
        "1e999",
        "NaN",
        "Infinity",
        "$12.50",
        "12,50",
        "1d",
        "0x1",
        "１",
        "1\n",
        ".",
    ],
    "9" * 5000 + "x",
]
_EDGE_CASE_TIMESTAMP_STRINGS = [
    *[
        "2023-05-02",
        "2023-05-02 21:45",
        " 2023-05-02T21:45:08 ",
        "2023-05-02 21:45:08.123456",
    ],
    *[
        "2023-03-12 02:30:00",
        "2022-05-02",
        "2023-06-01",
        "2023-05-02 21:45:08.1234567",
        "",
        None,
    ],
    *[
        "2023-02-30",
        "2023-05-02 24:00",
        "2023-5-2",
        "05/02/2023",
        "2023-05-02 21:45:08Z",
        "now",
    ],
]
_EDGE_CASE_ZONES = [
    {"locationid": 1, "borough": "Norte", "zone_name": "Docks", "service_zone": "Core"},
    {
        "locationid": 2,
        "borough": "São Brás",
        "zone_name": "Docks",
        "service_zone": "Outer",
    },
    {"locationid": 3, "borough": "norte", "zone_name": None, "service_zone": "Airport"},
    {"locationid": 4, "borough": "Unknown", "zone_name": "Outside"},
    {"locationid": 5, "borough": None, "zone_name": "Nowhere"},
]


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write a full dataset sampled from a small pool of edge-case values, so ties are common."""
    landing, rng, previous_rows = LandingZone(output_dir), random.Random(7), []
    for name in TRIP_FILES:
        rows = [_make_edge_case_row(rng, name) for _ in range(260)]
        rows += [_make_refund_row(row) for row in rng.sample(rows + previous_rows, 40)]
        rows += [
            _make_resent_row(row, offset)
            for row in rng.sample(rows, 15)
            for offset in (4, 14, 24.5)
        ]
        rows += rng.sample(rows + previous_rows, 90) + [rows[0]] * 100
        rng.shuffle(rows)
        landing.add(name, rows[::2])
        landing.add(name, rows[1::2])
        previous_rows = rows
    numeric_columns = ("vendorid", "passenger_count", "total_amount")
    choices = dict.fromkeys(numeric_columns, _EDGE_CASE_NUMBER_STRINGS)
    choices |= dict.fromkeys(("pickup", "dropoff"), _EDGE_CASE_TIMESTAMP_STRINGS)
    landing.add(
        YELLOW_TEXT_EXPORT,
        [{k: rng.choice(v) for k, v in choices.items()} for _ in range(300)],
    )
    landing.add(ZONES, _EDGE_CASE_ZONES)
    return landing.source


def write_extreme_value_dataset(output_dir: Path) -> str:
    """Write a full dataset with values at the limits of each column's data type."""
    landing = LandingZone(output_dir)
    rng = random.Random(3)
    extremes = {
        pa.float64(): [1.7e308, -1.7e308, 1e200, 1e30, 1e18, 2e9, 1.0, 1e-20, 5e-324],
        pa.int64(): [2**63 - 1, -(2**63), 2**31 - 1, 1],
    }
    extreme_timestamps = [datetime.min, datetime.max]
    for name in TRIP_FILES:
        fields = [field for field in file_schema(name) if field.type in extremes]
        rows = [
            _make_edge_case_row(rng, name)
            | {f.name: rng.choice(extremes[f.type]) for f in fields}
            for _ in range(150)
        ]
        rows += [_make_resent_row(row, 4) for row in rows[:20]]
        rows += [row | {"dropoff": rng.choice(extreme_timestamps)} for row in rows[:60]]
        rows += [row | {"pickup": rng.choice(extreme_timestamps)} for row in rows[:10]]
        landing.add(name, rows)
    landing.add(GREEN, [make_trip("02-02 09:00", 5e-324)])
    landing.add(
        YELLOW_TEXT_EXPORT,
        [{"vendorid": "1e308", "pickup": "0001-01-01", "dropoff": "9999-12-31"}],
    )
    landing.add(ZONES, _EDGE_CASE_ZONES)
    return landing.source


def _make_edge_case_row(rng: random.Random, name: str) -> Row:
    day = rng.choice([1, 2, 12, 13, 26, 27])
    hour = rng.choice([0, 2, 5, 6, 7, 12, 18, 23])
    in_month_pickup = f"{MonthlyFile.named(name).month:02d}-{day:02d} {hour:02d}:{rng.choice([0, 30]):02d}"
    pickup = rng.choice(_EDGE_CASE_PICKUPS) if rng.random() < 0.2 else in_month_pickup
    row = make_trip(pickup, minutes=rng.choice(_EDGE_CASE_MINUTES))
    if pickup and rng.random() < 0.9:
        wait = timedelta(seconds=rng.choice([-60, 0, 90.5, 400]))
        row["request_datetime"] = row["pickup"] - wait
    float_columns = [
        field.name for field in file_schema(name) if pa.types.is_floating(field.type)
    ]
    choices = dict.fromkeys(float_columns, _EDGE_CASE_CHARGES) | _EDGE_CASE_VALUES
    return row | {column: rng.choice(values) for column, values in choices.items()}


def _make_refund_row(row: Row) -> Row:
    return row | {"total_amount": row["total_amount"] and -row["total_amount"]}


def _make_resent_row(row: Row, offset_seconds: float) -> Row:
    offset = timedelta(seconds=offset_seconds)
    return row | {key: row[key] and row[key] + offset for key in ("pickup", "dropoff")}
