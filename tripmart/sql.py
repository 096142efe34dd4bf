"""Shared fragments of the reference SQL that defines each job's result for the standard run.

Each job package has a `sql` module in DuckDB's dialect, querying views named after the files. The
SQL favors readability over scalability. Jobs never run it; tests use it to verify their output.
"""

from collections.abc import Sequence

YELLOW_FILES = tuple(f"yellow_tripdata_2023_{month:02d}" for month in range(1, 6))
METERED_FILES = (*YELLOW_FILES, "green_tripdata_2023_05")
SELECTED_FILES = (*METERED_FILES, "fhv_tripdata_2023_05", "fhvhv_tripdata_2023_05")
DELIVERED_FILES = (*SELECTED_FILES, "green_tripdata_2023_04")

TRIP_VALUES = "vendorid, pickup, dropoff, passenger_count, total_amount"
TIME_COLUMNS = "pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime"
TRIP_COLUMNS = f"vendorid, {TIME_COLUMNS}, passenger_count, total_amount"
FLEET_ROWS = "(VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) fleets(taxi_type)"
SECONDS = "((epoch_us(dropoff) - epoch_us(pickup)) / 1e6)"
IS_GOLD = "total_amount > 0 AND passenger_count > 0"
DAY_PERIOD = "['Madrugada', 'Manhã', 'Tarde', 'Noite'][pickup_hour // 6 + 1]"
CHARGES = (
    "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge "
    "congestion_surcharge airport_fee ehail_fee"
).split()

_PREFIXES = {"yellow": "tpep_", "green": "lpep_", "fhv": "", "fhvhv": ""}


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def to_decimal(expr: str) -> str:
    """Build SQL that casts a double to decimal via its string form, or null if not finite."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 17))"


def to_double(decimal_expr: str) -> str:
    """Build SQL that casts a decimal to the nearest double."""
    return f"CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE)"


def rounded_mean(expr: str) -> str:
    """Build SQL for the exact mean of positive values, rounded half up to two decimal places."""
    half_cents = f"floor(sum({to_decimal(expr)}) * 200)::HUGEINT"
    return f"(({half_cents} + count({expr})) // (2 * count({expr})) / 100)"


def _build_raw_select(file: str) -> str:
    fleet = file.partition("_")[0]
    return (
        f"SELECT '{file}' AS file_name, '{fleet}' AS taxi_type, {int(file[-2:])} AS file_month, "
        f"{_PREFIXES[fleet]}pickup_datetime AS pickup, "
        f"{_PREFIXES[fleet]}dropoff_datetime AS dropoff, * FROM {file}"
    )


def build_layer_ctes(
    files: Sequence[str], dedup_columns: str = TRIP_VALUES, months: str = "1 AND 5"
) -> str:
    """Build a WITH clause defining the raw, typed, passing, silver and gold CTEs over `files`."""
    return f"""
WITH RECURSIVE raw AS (
    FROM ({" UNION ALL BY NAME ".join(map(_build_raw_select, files))}
    UNION ALL BY NAME
    SELECT NULL::BIGINT AS vendorid, NULL::DOUBLE AS passenger_count,
           NULL::DOUBLE AS total_amount, NULL::DOUBLE AS trip_distance,
           NULL::DOUBLE AS ehail_fee WHERE false)
), typed AS (
    SELECT * REPLACE (
               TRY_CAST(vendorid AS INT) AS vendorid,
               TRY_CAST(trunc(passenger_count) AS INT) AS passenger_count,
               {finite_or_null("total_amount")} AS total_amount,
               {finite_or_null("trip_distance")} AS trip_distance),
           vendorid AS raw_vendorid,
           month(pickup)::INT AS pickup_month,
           hour(pickup)::INT AS pickup_hour,
           CASE WHEN pickup IS NULL THEN 'null_pickup'
                WHEN year(pickup) <> 2023 THEN 'invalid_year'
                WHEN month(pickup) NOT BETWEEN {months} THEN 'invalid_month'
                WHEN dropoff IS NULL OR dropoff <= pickup THEN 'invalid_duration' END AS reason
    FROM raw
), passing AS (
    FROM typed WHERE reason IS NULL
), silver AS (
    SELECT DISTINCT taxi_type, pickup_month, pickup_hour, {dedup_columns} FROM passing
), gold AS (
    SELECT DISTINCT taxi_type, pickup_month, pickup_hour, {dedup_columns} FROM passing WHERE {IS_GOLD}
)"""


def build_mart_values_sql(table: str = "gold", passenger_month: int = 5) -> str:
    """Build a subquery with one row per trip for each mart that includes it."""
    return f"""(
    SELECT 'monthly_revenue' AS mart, pickup_month AS bucket, total_amount AS value, *
    FROM {table} WHERE taxi_type = 'yellow'
    UNION ALL
    SELECT 'hourly_passengers', pickup_hour, passenger_count, *
    FROM {table} WHERE pickup_month = {passenger_month}
)"""


def build_combined_marts_sql(passenger_month: int = 5) -> str:
    return f"""(
    SELECT mart, bucket, {rounded_mean("value")} AS avg_value, count(*) AS total_trips
    FROM {build_mart_values_sql("gold", passenger_month)} GROUP BY mart, bucket
)"""


REVENUE_MART = f"""(
    SELECT pickup_month, {rounded_mean("total_amount")} AS avg_total_amount, count(*) AS total_trips
    FROM gold WHERE taxi_type = 'yellow' GROUP BY pickup_month
)"""

PASSENGER_MART = f"""(
    SELECT pickup_hour, {rounded_mean("passenger_count")} AS avg_passenger_count,
           count(*) AS total_trips
    FROM gold WHERE pickup_month = 5 GROUP BY pickup_hour
)"""

AUDIT = f"""(
    SELECT taxi_type, count(file_name) AS raw_rows,
           count(*) FILTER (reason = 'null_pickup') AS null_pickup,
           count(*) FILTER (reason = 'invalid_year') AS invalid_year,
           count(*) FILTER (reason = 'invalid_month') AS invalid_month,
           count(*) FILTER (reason = 'invalid_duration') AS invalid_duration,
           count(file_name) FILTER (reason IS NULL) - any_value(kept) AS duplicates,
           any_value(kept) AS clean_rows
    FROM (SELECT taxi_type, count(pickup) AS kept
          FROM {FLEET_ROWS} LEFT JOIN silver USING (taxi_type) GROUP BY taxi_type)
    LEFT JOIN typed USING (taxi_type)
    GROUP BY taxi_type
)"""
