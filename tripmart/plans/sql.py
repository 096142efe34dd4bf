"""Equivalent DuckDB SQL queries for the layer, mart and maintenance jobs."""

from collections.abc import Sequence

from tripmart.sql import (
    DAY_PERIOD,
    FLEET_ROWS,
    IS_GOLD,
    METERED_FILES,
    PASSENGER_MART,
    REVENUE_MART,
    SELECTED_FILES,
    TRIP_COLUMNS,
    TRIP_VALUES,
    YELLOW_FILES,
    build_combined_marts_sql,
    build_layer_ctes,
    rounded_mean,
)

_FILE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{file}' AS file_name, lower(column_name) AS name FROM (DESCRIBE {file})"
    for file in SELECTED_FILES
)

BRONZE_INGEST_SQL = f"""{build_layer_ctes(SELECTED_FILES)},
file_columns AS ({_FILE_COLUMNS}),
sizes AS (
    SELECT file_name, (SELECT count(*) FROM raw WHERE raw.file_name = f.file_name) AS row_count,
           count(*)::INT AS column_count,
           (SELECT count(*) FROM raw WHERE starts_with(f.file_name, taxi_type || '_'))
               AS bronze_rows,
           (SELECT count(DISTINCT name)::INT FROM file_columns other
            WHERE other.file_name[:-3] = f.file_name[:-3]) AS bronze_columns
    FROM file_columns f GROUP BY file_name
)
SELECT file_name, taxi_type, file_month,
       CASE WHEN column_count IS NULL THEN 'not_selected' ELSE 'loaded' END AS status,
       row_count, column_count, bronze_rows, bronze_columns
FROM (SELECT *, taxi_type || '_tripdata_2023_0' || file_month AS file_name
      FROM (SELECT taxi_type, unnest([1, 2, 3, 4, 5]) AS file_month FROM {FLEET_ROWS}))
LEFT JOIN sizes USING (file_name)
"""

BRONZE_YELLOW_TRIPS_SQL = " UNION ALL BY NAME ".join(
    f"FROM {file}" for file in YELLOW_FILES
)

SILVER_TRIPS_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT {TRIP_COLUMNS}, taxi_type, pickup_month FROM silver
"""

GOLD_TRIPS_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT {TRIP_COLUMNS}, taxi_type, pickup_month, pickup_hour FROM gold
"""

MONTHLY_REVENUE_SQL = f"{build_layer_ctes(YELLOW_FILES)} FROM {REVENUE_MART}"

HOURLY_PASSENGERS_SQL = f"{build_layer_ctes(SELECTED_FILES)} FROM {PASSENGER_MART}"

RESUMABLE_RUN_SQL = (
    f"{build_layer_ctes(SELECTED_FILES)} FROM {build_combined_marts_sql()}"
)

CONFIGURED_PERIOD_RUN_SQL = f"""
{build_layer_ctes([*YELLOW_FILES[1:4], "green_tripdata_2023_04"], months="2 AND 4")}
FROM {build_combined_marts_sql(passenger_month=4)}
"""

MART_EXPORT_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT mart, (row_number() OVER (PARTITION BY mart ORDER BY bucket))::INT AS row_no,
       bucket, avg_value, total_trips
FROM {build_combined_marts_sql()}
"""

MONTHLY_REVENUE_REPORT_SQL = f"""{build_layer_ctes(YELLOW_FILES)}, mart AS {REVENUE_MART}
SELECT pickup_month, ['Jan', 'Fev', 'Mar', 'Abr', 'Mai'][pickup_month] AS month_label,
       avg_total_amount, printf('$%.2f', avg_total_amount) AS amount_label, total_trips,
       row_number() OVER (ORDER BY avg_total_amount DESC, pickup_month) = 1 AS is_peak,
       max(avg_total_amount) OVER () AS max_avg_amount,
       (SELECT {rounded_mean("avg_total_amount")} FROM mart) AS mean_of_means
FROM mart
"""

HOURLY_PASSENGERS_REPORT_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT pickup_hour, printf('%02dh', pickup_hour) AS hour_label, {DAY_PERIOD} AS day_period,
       avg_passenger_count, printf('%.2f', avg_passenger_count) AS passengers_label, total_trips,
       min(avg_passenger_count) OVER () AS min_avg_passengers
FROM {PASSENGER_MART}
"""

MEDALLION_FULL_RUN_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT 'bronze_' || taxi_type AS table_name, count(file_name) AS row_count,
       count(file_name) AS trips_covered
FROM {FLEET_ROWS} LEFT JOIN raw USING (taxi_type) GROUP BY taxi_type
UNION ALL SELECT 'silver_trips', count(*), count(*) FROM silver
UNION ALL SELECT 'gold_trips', count(*), count(*) FROM gold
UNION ALL SELECT 'monthly_revenue', count(DISTINCT pickup_month), count(*)
          FROM gold WHERE taxi_type = 'yellow'
UNION ALL SELECT 'hourly_passengers', count(DISTINCT pickup_hour), count(*)
          FROM gold WHERE pickup_month = 5
"""

LAYERS_PARTITIONED_WRITE_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT layer, taxi_type, pickup_month, count(*) AS trips, min(pickup) AS first_pickup,
       max(pickup) AS last_pickup, sum(passenger_count)::BIGINT AS passenger_sum,
       fsum(total_amount) AS amount_sum
FROM (SELECT 'silver' AS layer, * FROM silver UNION ALL SELECT 'gold', * FROM gold)
GROUP BY ALL
"""

REJECTED_TRIPS_QUARANTINE_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT file_name, taxi_type, {TRIP_COLUMNS}, coalesce(reason, 'duplicate') AS reject_reason
FROM typed
QUALIFY reason IS NOT NULL
     OR row_number() OVER (PARTITION BY taxi_type, {TRIP_VALUES} ORDER BY file_month) > 1
"""


def _quarantine_counts_sql(months: str) -> str:
    return f"""({build_layer_ctes(SELECTED_FILES, months=months)}
    SELECT taxi_type, reason AS reject_reason, count(*) AS n
    FROM typed WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT taxi_type, 'duplicate', count(*) - count(DISTINCT ({TRIP_VALUES})) AS n
    FROM passing GROUP BY taxi_type HAVING n > 0
)"""


QUARANTINE_REPLAY_SQL = f"""
SELECT taxi_type, reject_reason, coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after
FROM {_quarantine_counts_sql("1 AND 5")} a
FULL JOIN {_quarantine_counts_sql("1 AND 6")} b USING (taxi_type, reject_reason)
"""


def load_log_sql(files: Sequence[str]) -> str:
    """Build the load log query for loading `files`, in order, into an empty store."""
    load_values = ", ".join(
        f"({load_no}, '{file}')" for load_no, file in enumerate(files, start=1)
    )
    return f"""{build_layer_ctes(SELECTED_FILES)},
loads(load_no, file_name) AS (VALUES {load_values}),
arrivals AS (
    SELECT load_no, count(*) AS copies,
           load_no = min(load_no) OVER (PARTITION BY taxi_type, {TRIP_VALUES}) AS is_new
    FROM loads JOIN passing USING (file_name) GROUP BY load_no, taxi_type, {TRIP_VALUES}
)
SELECT load_no, file_name,
       (SELECT count(*) FROM typed WHERE typed.file_name = loads.file_name) AS raw_rows,
       (SELECT count(reason) FROM typed WHERE typed.file_name = loads.file_name) AS rejected_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS file_duplicates,
       count(*) FILTER (NOT is_new) AS already_stored,
       count(*) FILTER (is_new) AS inserted_rows,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY load_no))::BIGINT AS silver_rows
FROM loads LEFT JOIN arrivals USING (load_no)
GROUP BY load_no, file_name
"""


SILVER_INCREMENTAL_MERGE_SQL = load_log_sql(SELECTED_FILES)

MONTHLY_REVENUE_UPSERT_SQL = f"""{build_layer_ctes(YELLOW_FILES)},
trips AS (
    SELECT pickup_month, total_amount, min(file_month) AS first_load
    FROM passing WHERE {IS_GOLD} GROUP BY pickup_month, {TRIP_VALUES}
)
SELECT load_no::INT AS load_no, pickup_month, {rounded_mean("total_amount")} AS avg_total_amount,
       count(*) AS total_trips, count(*) FILTER (first_load = load_no) AS new_trips,
       CASE WHEN min(first_load) = load_no THEN 'insert'
            WHEN max(first_load) = load_no THEN 'update' ELSE 'unchanged' END AS action
FROM (SELECT *, unnest(range(first_load, 6)) AS load_no FROM trips)
GROUP BY load_no, pickup_month
"""

SKIPPED_FILE_BACKFILL_SQL = f"""{build_layer_ctes(["green_tripdata_2023_04", "green_tripdata_2023_05"])}
SELECT pickup_month, count(*) FILTER (in_may_file) AS silver_before, count(*) AS silver_after,
       count(*) FILTER (in_may_file AND {IS_GOLD}) AS gold_before,
       count(*) FILTER ({IS_GOLD}) AS gold_after
FROM (SELECT pickup_month, {TRIP_VALUES}, bool_or(file_month = 5) AS in_may_file
      FROM passing GROUP BY ALL)
GROUP BY pickup_month
"""

_BOTH_VERSIONS_SQL = f"""{build_layer_ctes([*YELLOW_FILES, "yellow_reissue_2023_03"])},
trips AS (
    SELECT pickup_month, {TRIP_VALUES},
           bool_or(file_name <> 'yellow_reissue_2023_03') AS in_old,
           bool_or(file_name <> 'yellow_tripdata_2023_03') AS in_new
    FROM passing GROUP BY ALL
)"""

REISSUED_FILE_MERGE_SQL = f"""{_BOTH_VERSIONS_SQL}
SELECT CASE WHEN in_new THEN 'insert' ELSE 'delete' END AS change_type, {TRIP_COLUMNS}
FROM trips WHERE in_old <> in_new
"""

REISSUED_FILE_RESTATEMENT_SQL = f"""{_BOTH_VERSIONS_SQL}
SELECT pickup_month, count(old_amount) AS old_trips, count(new_amount) AS new_trips,
       {rounded_mean("old_amount")} AS old_avg_amount,
       {rounded_mean("new_amount")} AS new_avg_amount,
       old_trips <> new_trips OR old_avg_amount IS DISTINCT FROM new_avg_amount AS restated
FROM (SELECT pickup_month, CASE WHEN in_old THEN total_amount END AS old_amount,
             CASE WHEN in_new THEN total_amount END AS new_amount
      FROM trips WHERE {IS_GOLD})
GROUP BY pickup_month
"""


def _parse_number_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({column}, ' ') AS DOUBLE)"
    return f"CASE WHEN {column} SIMILAR TO '{pattern}' AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_timestamp_sql(column: str) -> str:
    pattern = (
        " *[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)? *"
    )
    cast_expr = f"TRY_CAST(trim({column}, ' ') AS TIMESTAMP)"
    return f"CASE WHEN {column} SIMILAR TO '{pattern}' AND year({cast_expr}) > 0 THEN {cast_expr} END"


_TEXT_CONVERSIONS = {
    "vendorid": f"TRY_CAST(trunc({_parse_number_sql('vendorid')}) AS INT)",
    "tpep_pickup_datetime": _parse_timestamp_sql("tpep_pickup_datetime"),
    "tpep_dropoff_datetime": _parse_timestamp_sql("tpep_dropoff_datetime"),
    "passenger_count": f"TRY_CAST(trunc({_parse_number_sql('passenger_count')}) AS INT)",
    "total_amount": _parse_number_sql("total_amount"),
}

TEXT_TRIPS_CONFORM_SQL = f"""
SELECT {TRIP_COLUMNS},
       CASE WHEN pickup IS NULL THEN 'null_pickup'
            WHEN year(pickup) <> 2023 THEN 'invalid_year'
            WHEN month(pickup) > 5 THEN 'invalid_month'
            WHEN dropoff IS NULL OR dropoff <= pickup THEN 'invalid_duration' END AS reject_reason
FROM (SELECT {", ".join(_TEXT_CONVERSIONS.values())} FROM yellow_text_export) t({TRIP_VALUES})
"""

TEXT_CAST_FAILURES_SQL = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, count(*) - count(text) AS null_values,
       count(*) FILTER (trim(text, ' ') = '') AS blank_values, count(value) AS converted_values,
       count(*) FILTER (failed) AS failed_values,
       (max(length(text)) FILTER (failed))::INT AS longest_failure
FROM (SELECT {column} AS text, {conversion} AS value,
             value IS NULL AND trim({column}, ' ') <> '' AS failed
      FROM yellow_text_export)""" for column, conversion in _TEXT_CONVERSIONS.items())

MART_PREVIEW_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT mart, row_limit,
       (row_number() OVER (PARTITION BY mart, row_limit ORDER BY bucket))::INT AS row_no,
       bucket, avg_value, total_trips,
       count(*) OVER (PARTITION BY mart, row_limit) > row_limit AS has_more
FROM (SELECT *, unnest([if(mart = 'monthly_revenue', 20, 24), 3]) AS row_limit FROM {build_combined_marts_sql()})
QUALIFY row_no <= row_limit
"""
