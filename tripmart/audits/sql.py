"""DuckDB reference queries that reproduce the audit results."""

from tripmart.sql import (
    AUDIT,
    CHARGES,
    DELIVERED_FILES,
    FLEET_ROWS,
    IS_GOLD,
    METERED_FILES,
    SECONDS,
    SELECTED_FILES,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    TRIP_VALUES,
    YELLOW_FILES,
    to_decimal,
    to_double,
    build_layer_ctes,
    build_mart_values_sql,
    rounded_mean,
)

QUALITY_AUDIT_SQL = f"{build_layer_ctes(SELECTED_FILES)} FROM {AUDIT}"

AUDIT_LOG_LINES_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT upper(taxi_type) AS fleet_label, unnest([1, 2, 3, 4, 5, 6, 7]) AS line_no,
       unnest(['raw_rows', 'null_pickup', 'invalid_year', 'invalid_month', 'invalid_duration',
               'duplicates', 'clean_rows']) AS metric,
       format('{{:,}}', unnest([raw_rows, null_pickup, invalid_year, invalid_month,
                                invalid_duration, duplicates, clean_rows])) AS count_label
FROM {AUDIT}
"""

STAGE_COUNTS_SQL = f"""{build_layer_ctes(SELECTED_FILES)},
funnels AS (
    SELECT taxi_type,
           [count(file_name), count(pickup), count(*) FILTER (year(pickup) = 2023),
            count(*) FILTER (year(pickup) = 2023 AND month(pickup) <= 5),
            count(pickup) FILTER (reason IS NULL),
            (SELECT count(*) FROM silver WHERE silver.taxi_type = fleets.taxi_type)] AS counts
    FROM {FLEET_ROWS} LEFT JOIN typed USING (taxi_type) GROUP BY fleets.taxi_type
)
SELECT taxi_type, unnest([0, 1, 2, 3, 4, 5]) AS stage_no,
       unnest(['raw', 'pickup_present', 'valid_year', 'valid_month', 'positive_duration',
               'deduplicated']) AS stage,
       unnest(counts) AS rows_left, unnest(counts) / nullif(counts[1], 0) AS share_of_raw
FROM funnels
"""

RULE_OVERLAP_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT taxi_type, pickup IS NULL AS fails_pickup,
       (year(pickup) = 2023) IS NOT TRUE AS fails_year,
       (month(pickup) <= 5) IS NOT TRUE AS fails_month,
       (dropoff > pickup) IS NOT TRUE AS fails_duration,
       (total_amount > 0) IS NOT TRUE AS fails_amount,
       (passenger_count > 0) IS NOT TRUE AS fails_passengers, count(*) AS row_count
FROM typed GROUP BY ALL
"""

GOLD_EXCLUSION_AUDIT_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT taxi_type, count(pickup) AS silver_rows,
       count(pickup) - count(total_amount) AS null_amount,
       count(*) FILTER (total_amount < 0) AS negative_amount,
       count(*) FILTER (total_amount = 0) AS zero_amount,
       count(*) FILTER (total_amount > 0 AND passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (total_amount > 0 AND passenger_count <= 0) AS no_passengers,
       count(*) FILTER ({IS_GOLD}) AS gold_rows,
       coalesce(fsum(total_amount) FILTER (total_amount > 0 AND coalesce(passenger_count, 0) <= 0),
                0) AS excluded_revenue
FROM {FLEET_ROWS} LEFT JOIN silver USING (taxi_type) GROUP BY taxi_type
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH own AS (
    SELECT table_name AS file_name, split_part(table_name, '_', 1) AS taxi_type,
           lower(column_name) AS column_name, ordinal_position::INT AS column_no,
           list_position(['INTEGER', 'BIGINT', 'DOUBLE', 'TIMESTAMP', 'VARCHAR'], data_type)
               AS width
    FROM information_schema.columns WHERE table_name IN {DELIVERED_FILES}
)
SELECT file_name, taxi_type, column_name, column_no,
       ['int', 'bigint', 'double', 'timestamp_ntz', 'string'][width] AS file_type,
       ['int', 'bigint', 'double', 'timestamp_ntz', 'string'][widest] AS bronze_type,
       CASE WHEN width IS NULL THEN 'absent' WHEN width < widest THEN 'widened' ELSE 'none' END
           AS drift
FROM (SELECT DISTINCT file_name, taxi_type FROM own)
JOIN (SELECT taxi_type, column_name, max(width) AS widest FROM own GROUP BY ALL) USING (taxi_type)
LEFT JOIN own USING (file_name, taxi_type, column_name)
"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{file}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {file})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))"""
    for file in SELECTED_FILES
)

COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT table_name AS file_name, column_name, data_type, text, is_row,
           CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN text::DOUBLE END AS number,
           CASE WHEN data_type = 'TIMESTAMP' THEN text::TIMESTAMP END AS moment,
           coalesce(isfinite(number), trim(text, ' ') <> '') AS usable
    FROM information_schema.columns
    LEFT JOIN (SELECT *, true AS is_row FROM ({_UNPIVOTED_VALUES})) USING (table_name, column_name)
    WHERE table_name IN {SELECTED_FILES}
)
SELECT file_name, column_name, count(is_row) AS row_count,
       count(is_row) - count(text) AS null_count, count(*) FILTER (NOT usable) AS unusable_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END) FILTER (usable)
           AS distinct_count,
       min(number) FILTER (usable) AS min_number, max(number) FILTER (usable) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time,
       (max(length(text)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM cells GROUP BY file_name, column_name
"""

DUPLICATE_GROUPS_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT taxi_type, {TRIP_COLUMNS}, count(*) AS copies, count(DISTINCT file_name)::INT AS file_count,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM passing GROUP BY ALL HAVING count(*) > 1
"""

FULL_ROW_DEDUP_AUDIT_SQL = f"""{build_layer_ctes(SELECTED_FILES)},
records AS (
    SELECT DISTINCT * EXCLUDE (file_name, file_month) FROM raw
    WHERE year(pickup) = 2023 AND month(pickup) <= 5 AND dropoff > pickup
),
counts AS (
    SELECT taxi_type,
           (SELECT count(*) FROM passing t WHERE t.taxi_type = fleets.taxi_type) AS passing_rows,
           (SELECT count(*) FROM records t WHERE t.taxi_type = fleets.taxi_type)
               AS distinct_records,
           (SELECT count(*) FROM silver t WHERE t.taxi_type = fleets.taxi_type) AS silver_rows
    FROM {FLEET_ROWS}
)
SELECT *, passing_rows - distinct_records AS exact_repeats,
       distinct_records - silver_rows AS merged_records
FROM counts
"""

_RESEND_KEY = "taxi_type, vendorid, pulocationid, dolocationid, total_amount"

RESENT_TRIP_CLUSTERS_SQL = f"""{build_layer_ctes(METERED_FILES)},
records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup, dropoff) AS id
    FROM (SELECT DISTINCT taxi_type, raw_vendorid AS vendorid, pulocationid, dolocationid,
                 total_amount, pickup, dropoff
          FROM passing
          WHERE total_amount > 0 AND raw_vendorid IS NOT NULL
            AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL)
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM records a JOIN records b USING ({_RESEND_KEY})
    WHERE a.id <> b.id AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 10000000
      AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 10000000
),
reached(id, other) AS (
    FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT {_RESEND_KEY}, {TIME_COLUMNS}, cluster_size, kept_pickup, kept_dropoff
FROM records
JOIN (SELECT id, count(*) AS cluster_size, min(other) AS kept FROM reached GROUP BY id) USING (id)
JOIN (SELECT id AS kept, pickup AS kept_pickup, dropoff AS kept_dropoff FROM records) USING (kept)
"""

LATE_ROWS_BY_FILE_SQL = f"""{build_layer_ctes(DELIVERED_FILES)}
SELECT *, row_count / sum(row_count) OVER (PARTITION BY file_name) AS file_share
FROM (SELECT file_name,
             date_diff('month', pickup, make_date(2023, file_month, 1))::INT AS months_late,
             count(*) AS row_count, count(*) - count(reason) AS passing_rows
      FROM typed WHERE pickup IS NOT NULL GROUP BY ALL)
"""

VENDOR_FEED_GAPS_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
FROM (SELECT taxi_type, vendorid,
             lag(pickup) OVER (PARTITION BY taxi_type, vendorid ORDER BY pickup) AS gap_start,
             pickup AS gap_end
      FROM silver WHERE vendorid IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 60 MINUTE
"""

_ROUNDED_CHARGES = " + ".join(
    f"coalesce(round({to_decimal(charge)}, 2), 0)" for charge in CHARGES
)

FARE_RECONCILIATION_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT file_name, vendorid, {TIME_COLUMNS}, total_amount, {to_double("charges")} AS charges_sum,
       {to_double("total - charges")} AS difference
FROM (SELECT *, round({to_decimal("total_amount")}, 2) AS total, {_ROUNDED_CHARGES} AS charges
      FROM raw)
WHERE total <> charges
"""

AMOUNT_OUTLIERS_SQL = f"""{build_layer_ctes(METERED_FILES)},
quartiles AS (
    SELECT taxi_type, pickup_month, list({to_decimal("total_amount")} ORDER BY total_amount) AS sorted,
           sorted[(count(*) + 3) // 4] AS q1, sorted[(3 * count(*) + 3) // 4] AS q3
    FROM gold GROUP BY taxi_type, pickup_month
)
SELECT taxi_type, pickup_month, {TRIP_COLUMNS}, {to_double("fence")} AS upper_fence
FROM gold
JOIN (SELECT taxi_type, pickup_month, q3 + 3 * (q3 - q1) AS fence FROM quartiles)
    USING (taxi_type, pickup_month)
WHERE {to_decimal("total_amount")} > fence
"""

DELIVERY_QUALITY_GATE_SQL = f"""{build_layer_ctes(SELECTED_FILES)},
verdicts AS (
    SELECT file_name, taxi_type IS NOT NULL AS is_row,
           unnest(['has_pickup', 'in_file_month', 'has_duration', 'has_amount', 'has_passengers'])
               AS check_name,
           unnest([0.01, 0.05, 0.05, 0.05, 0.10])::DOUBLE AS max_share,
           unnest([pickup IS NOT NULL, year(pickup) = 2023 AND pickup_month = file_month,
                   dropoff > pickup, total_amount > 0, passenger_count > 0]) AS holds
    FROM (SELECT unnest({list(SELECTED_FILES)}) AS file_name) LEFT JOIN typed USING (file_name)
)
SELECT file_name, check_name, count(*) FILTER (is_row) AS row_count,
       row_count - count(*) FILTER (holds) AS failing_rows,
       failing_rows / nullif(row_count, 0) AS failing_share, max_share,
       (failing_share <= max_share) IS TRUE AS passed
FROM verdicts
WHERE file_name IN {METERED_FILES} OR check_name NOT IN ('has_amount', 'has_passengers')
GROUP BY file_name, check_name, max_share
"""

# Expected result for a store that is in sync. Out-of-sync stores are covered by separate tests.
LAYER_RECONCILIATION_SQL = f"""{build_layer_ctes(DELIVERED_FILES)}
SELECT table_name, table_slice, count(*) AS expected_rows, count(*) AS stored_rows, true AS in_step
FROM (SELECT 'silver_trips', taxi_type || '/' || pickup_month FROM silver
      UNION ALL SELECT 'gold_trips', taxi_type || '/' || pickup_month FROM gold
      UNION ALL SELECT DISTINCT 'monthly_revenue', pickup_month::VARCHAR FROM gold
                WHERE taxi_type = 'yellow'
      UNION ALL SELECT DISTINCT 'hourly_passengers', pickup_hour::VARCHAR FROM gold
                WHERE pickup_month = 5) slices(table_name, table_slice)
GROUP BY table_name, table_slice
"""

MONTHLY_VALUE_DRIFT_SQL = f"""{build_layer_ctes(YELLOW_FILES, f"{TRIP_VALUES}, trip_distance")},
cells AS (
    SELECT pickup_month,
           unnest(['total_amount', 'passenger_count', 'trip_distance', 'trip_minutes']) AS measure,
           unnest([total_amount / 5, passenger_count, trip_distance / 0.5, {SECONDS} / 120]) AS x,
           unnest([40, 9, 60, 60]) AS linear_bins
    FROM silver
),
bins AS (
    SELECT *, trips / sum(trips) OVER (PARTITION BY measure, pickup_month) AS share
    FROM (SELECT measure, pickup_month, count(*) AS trips,
                 CASE WHEN x IS NULL THEN -2 WHEN x < 0 THEN -1 WHEN x < linear_bins THEN floor(x)
                      ELSE linear_bins + floor(2 * log2(x / linear_bins) + 1e-9) END AS bin
          FROM cells GROUP BY ALL)
)
SELECT b.measure, b.pickup_month, sum(b.trips)::BIGINT AS total_trips,
       1 - sum(least(b.share, coalesce(a.share, 0))) AS shifted_share
FROM bins b
LEFT JOIN bins a ON a.measure = b.measure AND a.bin = b.bin AND a.pickup_month = b.pickup_month - 1
WHERE b.pickup_month - 1 IN (SELECT pickup_month FROM silver)
GROUP BY ALL
"""

ZONE_LOOKUP_COVERAGE_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT taxi_type, trip_end, count(*) AS passing_rows, count(*) - count(zone_id) AS null_zone_rows,
       count(zone_id) - count(locationid) AS unlisted_rows,
       count(locationid) - count(nullif(borough, 'Unknown')) AS placeholder_rows,
       count(nullif(borough, 'Unknown')) AS placed_rows,
       count(DISTINCT zone_id) - count(DISTINCT locationid) AS unlisted_zones
FROM (SELECT taxi_type, unnest(['pickup', 'dropoff']) AS trip_end,
             unnest([pulocationid, dolocationid]) AS zone_id FROM passing)
LEFT JOIN taxi_zones ON locationid = zone_id
GROUP BY taxi_type, trip_end
"""

FOR_HIRE_BASE_QUALITY_SQL = f"""{build_layer_ctes(["fhv_tripdata_2023_05"])}
SELECT base_code, count(*) AS raw_rows, count(micros) AS passing_rows,
       count(micros) FILTER (pulocationid IS NULL) AS rows_without_zone,
       CASE WHEN passing_rows = 0 THEN NULL
            WHEN 10 * count(*) FILTER (micros % 900000000 = 0) >= 9 * passing_rows THEN 15
            WHEN 10 * count(*) FILTER (micros % 300000000 = 0) >= 9 * passing_rows THEN 5
            WHEN 10 * count(*) FILTER (micros % 60000000 = 0) >= 9 * passing_rows THEN 1
       END AS clock_step_minutes
FROM (SELECT nullif(upper(trim(dispatching_base_num, ' ')), '') AS base_code, pulocationid,
             CASE WHEN reason IS NULL THEN epoch_us(pickup) END AS micros FROM typed)
GROUP BY base_code
"""

MART_LINEAGE_SQL = f"""{build_layer_ctes(METERED_FILES, f"{TRIP_VALUES}, file_name")},
held AS (SELECT * EXCLUDE (file_name), list(file_name) AS files FROM gold GROUP BY ALL),
trips AS (FROM {build_mart_values_sql("held")})
SELECT mart, bucket, file_name,
       count(*) FILTER (list_contains(files, file_name)) AS held_trips,
       count(*) FILTER (files = [file_name]) AS sole_trips, count(*) AS total_trips,
       {rounded_mean("value")} AS avg_value,
       {rounded_mean("if(files = [file_name], NULL, value)")} AS avg_without_file
FROM (SELECT DISTINCT mart, bucket, unnest(files) AS file_name FROM trips)
JOIN trips USING (mart, bucket)
GROUP BY mart, bucket, file_name
"""
