"""DuckDB SQL equivalents of the analyses."""

from tripmart.sql import (
    CHARGES,
    DAY_PERIOD,
    IS_GOLD,
    METERED_FILES,
    PASSENGER_MART,
    REVENUE_MART,
    SECONDS,
    SELECTED_FILES,
    TRIP_VALUES,
    YELLOW_FILES,
    build_combined_marts_sql,
    to_decimal,
    to_double,
    finite_or_null,
    build_layer_ctes,
    build_mart_values_sql,
)

_DECIMAL_AMOUNT = to_decimal("total_amount")
_LAYERS_WITH_DISTANCE = build_layer_ctes(YELLOW_FILES, f"{TRIP_VALUES}, trip_distance")
_PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
_PERIOD_BOUNDS = "TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01'"

MONTH_OVER_MONTH_SQL = f"""{build_layer_ctes(YELLOW_FILES)}
SELECT pickup_month, avg_total_amount, previous_month,
       round(avg_total_amount - previous, 2) AS amount_change,
       100 * amount_change / nullif(previous, 0) AS change_pct,
       ['down', 'flat', 'up'][sign(amount_change)::INT + 2] AS direction
FROM (SELECT *, lag(pickup_month) OVER months AS previous_month,
             lag(avg_total_amount) OVER months AS previous
      FROM {REVENUE_MART} WINDOW months AS (ORDER BY pickup_month))
"""

MART_SPREAD_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT mart, count(bucket)::INT AS buckets, min(avg_value) AS min_avg, max(avg_value) AS max_avg,
       100 * (max_avg - min_avg) / nullif(min_avg, 0) AS spread_pct
FROM (VALUES ('monthly_revenue'), ('hourly_passengers')) marts(mart)
LEFT JOIN {build_combined_marts_sql()} USING (mart)
GROUP BY mart
"""

PEAK_AND_TROUGH_HOURS_SQL = f"""{build_layer_ctes(METERED_FILES)}, mart AS {PASSENGER_MART}
SELECT 'peak' AS extreme, * FROM mart
WHERE avg_passenger_count = (SELECT max(avg_passenger_count) FROM mart)
UNION ALL
SELECT 'trough', * FROM mart WHERE avg_passenger_count = (SELECT min(avg_passenger_count) FROM mart)
"""

MART_CONFIDENCE_INTERVALS_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT mart, bucket, count(*) AS total_trips, avg(value) AS avg_value,
       stddev_samp(value) AS std_dev,
       avg_value - 1.96 * std_dev / sqrt(total_trips) AS ci_low,
       avg_value + 1.96 * std_dev / sqrt(total_trips) AS ci_high
FROM {build_mart_values_sql()} GROUP BY mart, bucket
"""

METRIC_FILTER_SENSITIVITY_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT mart, bucket, count(*) AS own_trips, avg(value) AS own_avg,
       count(*) FILTER ({IS_GOLD}) AS gold_trips, avg(value) FILTER ({IS_GOLD}) AS gold_avg
FROM {build_mart_values_sql("silver")} WHERE value > 0 GROUP BY mart, bucket
"""

MONTHLY_DISTANCE_SQL = f"""{_LAYERS_WITH_DISTANCE}
SELECT pickup_month, count(*) AS total_trips, count(*) FILTER (measured) AS measured_trips,
       avg(trip_distance) FILTER (measured) AS avg_distance,
       avg(total_amount) FILTER (measured) AS avg_total_amount,
       avg_total_amount / avg_distance AS amount_per_mile
FROM (SELECT *, {_PLAUSIBLE_DISTANCE} AS measured FROM gold) GROUP BY pickup_month
"""

REVENUE_CHANGE_DECOMPOSITION_SQL = f"""{_LAYERS_WITH_DISTANCE},
trips AS (SELECT *, ceil(trip_distance) AS band FROM gold WHERE {_PLAUSIBLE_DISTANCE}),
months AS (
    SELECT pickup_month, lag(pickup_month) OVER (ORDER BY pickup_month) AS previous_month,
           avg(total_amount) - lag(avg(total_amount)) OVER (ORDER BY pickup_month) AS amount_change
    FROM trips GROUP BY pickup_month
),
bands AS (
    SELECT pickup_month AS in_month, band, avg(total_amount) AS mean,
           count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share
    FROM trips GROUP BY pickup_month, band
)
SELECT pickup_month, previous_month, amount_change,
       sum((coalesce(b.share, 0) - coalesce(a.share, 0)) * coalesce(a.mean, b.mean)) AS mix_effect,
       coalesce(sum(b.share * (b.mean - a.mean)), 0) AS price_effect
FROM (SELECT *, unnest(range(1, 101)) AS miles FROM months WHERE previous_month IS NOT NULL)
LEFT JOIN bands a ON a.in_month = previous_month AND a.band = miles
LEFT JOIN bands b ON b.in_month = pickup_month AND b.band = miles
GROUP BY ALL
"""

NET_MONTHLY_REVENUE_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT taxi_type, pickup_month, count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS refunds,
       count(*) FILTER (total_amount < 0 AND is_matched) AS matched_refunds,
       {to_double(f"coalesce(sum({_DECIMAL_AMOUNT}) FILTER (total_amount > 0), 0)")} AS gross_revenue,
       {to_double(f"sum({_DECIMAL_AMOUNT})")} AS net_revenue,
       avg(total_amount) FILTER (total_amount > 0 AND NOT is_matched) AS avg_unrefunded_amount
FROM (SELECT a.*, b.pickup IS NOT NULL AS is_matched
      FROM silver a LEFT JOIN silver b
        ON a.taxi_type = b.taxi_type AND a.pickup = b.pickup AND a.dropoff = b.dropoff
       AND a.vendorid IS NOT DISTINCT FROM b.vendorid AND a.total_amount = -b.total_amount
       AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count)
WHERE total_amount <> 0 GROUP BY taxi_type, pickup_month
"""

DAILY_REVENUE_TREND_SQL = f"""{build_layer_ctes(YELLOW_FILES)}
SELECT *, avg(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS revenue_7d_avg,
       sum(revenue) OVER (PARTITION BY month(pickup_date) ORDER BY pickup_date)
           AS month_to_date_revenue
FROM (SELECT midnight::DATE AS pickup_date, count(pickup) AS total_trips,
             coalesce(fsum(total_amount), 0) AS revenue, avg(total_amount) AS avg_total_amount
      FROM range({_PERIOD_BOUNDS}, INTERVAL 1 DAY) calendar(midnight)
      LEFT JOIN gold ON pickup::DATE = midnight::DATE GROUP BY midnight)
"""

HOURLY_REVENUE_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT *, total_trips / sum(total_trips) OVER () AS trip_share,
       revenue / sum(revenue) OVER () AS revenue_share
FROM (SELECT pickup_hour, count(*) AS total_trips, avg(passenger_count) AS avg_passenger_count,
             avg(total_amount) AS avg_total_amount, fsum(total_amount) AS revenue,
             revenue / sum(passenger_count) AS amount_per_passenger
      FROM gold WHERE pickup_month = 5 GROUP BY pickup_hour)
"""

_RIDE_APP_TOTAL = to_decimal("base_passenger_fare") + "".join(
    f" + coalesce({to_decimal(charge)}, 0)"
    for charge in "tolls bcf sales_tax congestion_surcharge airport_fee tips".split()
)

FLEET_HOURLY_AMOUNT_SQL = f"""{build_layer_ctes([*METERED_FILES, "fhvhv_tripdata_2023_05"])}
SELECT taxi_type, pickup_hour, count(*) AS total_trips, fsum(amount) AS revenue,
       avg(amount) AS avg_total_amount
FROM (SELECT DISTINCT taxi_type, pickup_hour, vendorid, pickup, dropoff, passenger_count,
             if(taxi_type = 'fhvhv', {to_double(_RIDE_APP_TOTAL)}, total_amount) AS amount
      FROM passing WHERE pickup_month = 5)
WHERE amount > 0 GROUP BY ALL
"""

TRIP_CUBE_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT coalesce(fleet, 'all') AS taxi_type, coalesce(in_month, -1) AS pickup_month,
       coalesce(in_hour, -1) AS pickup_hour, count(*) AS total_trips,
       sum(passenger_count)::BIGINT AS passengers, fsum(total_amount) AS revenue,
       avg(passenger_count) AS avg_passenger_count, avg(total_amount) AS avg_total_amount
FROM gold trips(fleet, in_month, in_hour)
GROUP BY CUBE (fleet, in_month, in_hour) HAVING count(*) > 0
"""

DAY_PERIOD_SUMMARY_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT {DAY_PERIOD} AS day_period, count(*) AS total_trips,
       avg(passenger_count) AS avg_passenger_count, avg(total_amount) AS avg_total_amount,
       first(pickup_hour ORDER BY hour_trips DESC, pickup_hour) AS busiest_hour
FROM (SELECT *, count(*) OVER (PARTITION BY pickup_hour) AS hour_trips
      FROM gold WHERE pickup_month = 5)
GROUP BY day_period
"""

PARTY_SIZE_BY_HOUR_SQL = f"""{build_layer_ctes(METERED_FILES)}
SELECT *, total_trips / sum(total_trips) OVER h AS hour_share,
       sum(total_trips) OVER (h ORDER BY passenger_count) / sum(total_trips) OVER h
           AS cumulative_share,
       row_number() OVER (h ORDER BY total_trips DESC, passenger_count) = 1 AS is_most_common
FROM (SELECT pickup_hour, passenger_count, count(*) AS total_trips
      FROM gold WHERE pickup_month = 5 GROUP BY ALL)
WINDOW h AS (PARTITION BY pickup_hour)
"""

FLEET_HOURLY_DEMAND_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT pickup_hour::INT AS pickup_hour, count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (taxi_type = 'green') AS green_trips,
       count(*) FILTER (taxi_type = 'fhv') AS fhv_trips,
       count(*) FILTER (taxi_type = 'fhvhv') AS fhvhv_trips, count(pickup) AS total_trips,
       count(*) FILTER ({IS_GOLD}) AS gold_trips,
       gold_trips / nullif(total_trips, 0) AS gold_coverage
FROM range(24) clock(pickup_hour)
LEFT JOIN (FROM silver WHERE pickup_month = 5) USING (pickup_hour)
GROUP BY pickup_hour
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""{build_layer_ctes(YELLOW_FILES)}
SELECT isodow(start)::INT AS pickup_weekday, hour(start)::INT AS pickup_hour,
       sum(trips)::BIGINT AS total_trips, avg(trips) AS avg_trips, min(trips) AS min_trips,
       max(trips) AS max_trips, sum(passengers) / nullif(sum(trips), 0) AS avg_passenger_count
FROM (SELECT start, count(pickup) AS trips, sum(passenger_count) AS passengers
      FROM range({_PERIOD_BOUNDS}, INTERVAL 1 HOUR) clock(start)
      LEFT JOIN gold ON date_trunc('hour', pickup) = start GROUP BY start)
GROUP BY ALL
"""

TRIP_DURATION_PERCENTILES_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT taxi_type, pickup_hour, n AS total_trips, sorted[(50 * n + 99) // 100] AS p50_seconds,
       sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds,
       sorted[n] AS max_seconds
FROM (SELECT taxi_type, pickup_hour, count(*) AS n, list_sort(list({SECONDS})) AS sorted
      FROM silver GROUP BY ALL)
"""

PEAK_CONCURRENT_TRIPS_SQL = f"""{build_layer_ctes(SELECTED_FILES)},
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY moment) AS under_way
    FROM (SELECT taxi_type, pickup AS moment, 1 AS step FROM silver
          UNION ALL SELECT taxi_type, dropoff, -1 FROM silver)
)
SELECT taxi_type, moment::DATE AS pickup_date, count(*) AS total_trips,
       max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels WHERE step = 1 GROUP BY ALL
"""

TOP_ZONES_BY_MONTH_SQL = f"""{build_layer_ctes(METERED_FILES, f"{TRIP_VALUES}, pulocationid")}
SELECT taxi_type, pickup_month,
       (row_number() OVER (m ORDER BY revenue DESC, pulocationid))::INT AS zone_rank,
       pulocationid, borough, zone_name, total_trips, revenue,
       revenue / sum(revenue) OVER m AS revenue_share
FROM (SELECT taxi_type, pickup_month, pulocationid, count(*) AS total_trips,
             {to_double(f"sum({_DECIMAL_AMOUNT})")} AS revenue
      FROM gold WHERE pulocationid IS NOT NULL GROUP BY ALL)
LEFT JOIN taxi_zones ON locationid = pulocationid
WINDOW m AS (PARTITION BY taxi_type, pickup_month)
QUALIFY zone_rank <= 10
"""

BOROUGH_FLOWS_SQL = f"""{build_layer_ctes(SELECTED_FILES, f"{TRIP_VALUES}, pulocationid, dolocationid")}
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY taxi_type, pickup_borough)
              AS origin_share
FROM (SELECT taxi_type, coalesce(a.borough, 'Unknown') AS pickup_borough,
             coalesce(b.borough, 'Unknown') AS dropoff_borough, count(*) AS total_trips,
             avg({SECONDS} / 60) AS avg_minutes
      FROM silver
      LEFT JOIN taxi_zones a ON a.locationid = pulocationid
      LEFT JOIN taxi_zones b ON b.locationid = dolocationid
      WHERE pickup_month = 5 GROUP BY ALL)
"""

APPROX_FREQUENT_ROUTES_SQL = f"""{build_layer_ctes(SELECTED_FILES)}
SELECT pulocationid, dolocationid, count(*) AS rows_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM passing WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY rows_estimate * 500 >= total_rows
"""

_FINITE_CHARGES = ", ".join(
    f"{finite_or_null(charge)} AS {charge}" for charge in CHARGES
)
_MAX_CHARGES = ", ".join(f"max({charge}) AS {charge}" for charge in CHARGES)
_CHARGES_OR_ZERO = [f"coalesce({charge}, 0)" for charge in CHARGES]

REVENUE_COMPONENTS_SQL = f"""{build_layer_ctes(YELLOW_FILES, f"{TRIP_VALUES}, {_FINITE_CHARGES}")}
SELECT *, avg_amount - lag(avg_amount) OVER (PARTITION BY component ORDER BY pickup_month)
              AS amount_change
FROM (SELECT pickup_month, component, avg(amount) AS avg_amount,
             sum(amount) / sum(total_amount) AS amount_share
      FROM (SELECT pickup_month, total_amount, unnest({[*CHARGES, "unexplained"]}) AS component,
                   unnest([{", ".join(_CHARGES_OR_ZERO)},
                           total_amount - {" - ".join(_CHARGES_OR_ZERO)}]) AS amount
            FROM (SELECT pickup_month, {TRIP_VALUES}, {_MAX_CHARGES} FROM gold GROUP BY ALL))
      GROUP BY ALL)
"""

_PAYMENT_COLUMNS = f"{TRIP_VALUES}, TRY_CAST(payment_type AS INT) AS code, {finite_or_null('tip_amount')} AS tip"

TIPS_BY_PAYMENT_METHOD_SQL = f"""{build_layer_ctes(YELLOW_FILES, _PAYMENT_COLUMNS)}
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY pickup_month) AS trip_share
FROM (SELECT pickup_month,
             CASE code WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
                       WHEN 4 THEN 'dispute' ELSE 'unknown' END AS payment_method,
             count(*) AS total_trips, count(*) FILTER (tip > 0) AS tipped_trips,
             avg(coalesce(tip, 0)) AS avg_tip_amount, avg(total_amount) AS avg_total_amount,
             avg(total_amount - coalesce(tip, 0)) AS avg_untipped_amount
      FROM gold GROUP BY ALL)
"""

_RIDE_COLUMNS = "hvfhs_license_num AS firm, request_datetime, pickup, dropoff"

RIDE_APP_WAIT_TIMES_SQL = f"""{build_layer_ctes(["fhvhv_tripdata_2023_05"], _RIDE_COLUMNS)}
SELECT hvfhs_license_num, pickup_hour, n AS total_trips,
       sorted[(50 * n + 99) // 100] AS p50_wait_seconds,
       sorted[(90 * n + 99) // 100] AS p90_wait_seconds
FROM (SELECT coalesce(firm, 'unknown') AS hvfhs_license_num, pickup_hour, count(*) AS n,
             list_sort(list((epoch_us(pickup) - epoch_us(request_datetime)) / 1e6)) AS sorted
      FROM silver WHERE request_datetime <= pickup GROUP BY ALL)
"""

_APP_CHARGES = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")
_APP_EXTRAS = " + ".join(
    f"coalesce({to_decimal(charge)}, 0)" for charge in _APP_CHARGES
)

MATCHED_RIDE_PRICES_SQL = f"""{build_layer_ctes([*YELLOW_FILES, "fhvhv_tripdata_2023_05"])},
served AS (SELECT locationid FROM taxi_zones WHERE service_zone IS NOT NULL),
rides AS (
    SELECT DISTINCT taxi_type, pickup_hour, pickup, dropoff, pulocationid, dolocationid,
           if(taxi_type = 'yellow',
              {to_decimal("total_amount")} - coalesce({to_decimal("tip_amount")}, 0),
              {to_decimal("base_passenger_fare")} + {_APP_EXTRAS}) AS price
    FROM passing
    WHERE pickup_month = 5 AND pulocationid IN (FROM served) AND dolocationid IN (FROM served)
      AND if(taxi_type = 'yellow', total_amount, base_passenger_fare) > 0 AND price > 0
),
pairs AS (
    SELECT cab.pickup_hour, cab.price AS cab_price,
           first(app.price ORDER BY abs(epoch_us(app.pickup) - epoch_us(cab.pickup)),
                                    app.pickup, app.price) AS app_price
    FROM (FROM rides WHERE taxi_type = 'yellow') cab
    LEFT JOIN (FROM rides WHERE taxi_type = 'fhvhv') app
      ON app.pulocationid = cab.pulocationid AND app.dolocationid = cab.dolocationid
     AND app.pickup BETWEEN cab.pickup - INTERVAL 60 MINUTE AND cab.pickup + INTERVAL 60 MINUTE
    GROUP BY cab.pickup_hour, cab.pickup, cab.dropoff, cab.pulocationid, cab.dolocationid, cab.price
)
SELECT pickup_hour, count(*) AS cab_rides, count(app_price) AS matched_rides,
       count(*) FILTER (cab_price < app_price) AS cab_cheaper,
       avg({to_double("cab_price")}) FILTER (app_price IS NOT NULL) AS avg_cab_price,
       avg({to_double("app_price")}) AS avg_app_price
FROM pairs GROUP BY pickup_hour
"""
