"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tripmart.audits.sql import QUALITY_AUDIT_SQL
from tripmart.plans.sql import (
    HOURLY_PASSENGERS_SQL,
    MONTHLY_REVENUE_SQL,
    SILVER_TRIPS_SQL,
)
from tripmart.sql import SECONDS, TRIP_COLUMNS, YELLOW_FILES, build_layer_ctes

# These streams produce the same final results as their batch equivalents.
STREAM_SILVER_TRIPS_SQL = SILVER_TRIPS_SQL
STREAM_QUALITY_AUDIT_SQL = QUALITY_AUDIT_SQL
STREAM_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL
STREAM_HOURLY_PASSENGERS_SQL = HOURLY_PASSENGERS_SQL

STREAM_BRONZE_LANDING_SQL = f"""{build_layer_ctes(YELLOW_FILES)}
SELECT file_name, count(*) AS row_count, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       fsum(passenger_count) FILTER (isfinite(passenger_count)) AS passenger_sum,
       count(airport_fee) AS airport_fee_rows
FROM raw GROUP BY file_name
"""

STREAM_ZONE_DEMAND_SQL = f"""{build_layer_ctes(["fhvhv_tripdata_2023_05"], "pickup, dropoff, pulocationid")}
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trips, avg({SECONDS} / 60) AS avg_minutes
FROM (SELECT *,
             time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(unnest([0, 30])) AS window_start
      FROM silver WHERE pulocationid IS NOT NULL)
GROUP BY pulocationid, window_start
"""

STREAM_REFUND_MATCHING_SQL = f"""{build_layer_ctes(YELLOW_FILES)}
SELECT {TRIP_COLUMNS} FROM silver WHERE total_amount > 0
INTERSECT
SELECT vendorid, pickup, dropoff, passenger_count, -total_amount FROM silver
"""
