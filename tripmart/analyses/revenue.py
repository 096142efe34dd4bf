"""Drivers of the monthly mean amount: distance, prices, refunds, outliers, daily and hourly trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DATE,
    DISTANCE,
    FLEET,
    HOUR,
    DISTANCE_SCHEMA,
    MONTH,
    PASSENGERS,
    PICKUP,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import METERED_FLEETS, RIDE_APP_FLEET, STANDARD, RunConfig
from tripmart.functions import money
from tripmart.operators.cleaning import deduplicate, group_trips
from tripmart.operators.clipping import clip_outliers
from tripmart.operators.filters import filter_without_pushdown
from tripmart.operators.rules import has_plausible_distance
from tripmart.plans.marts import whole_mart_window
from tripmart.plans.trips import filter_by_month, read_gold, read_valid_rows, with_hour
from tripmart.sources.spines import build_date_spine, fill_spine

# A ride-app trip's total amount is the base fare plus these extra charges.
RIDE_APP_FARE = "base_passenger_fare"
RIDE_APP_EXTRAS = (
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)


def monthly_distance(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute monthly mean distance and mean amount over trips with a plausible distance."""
    trips = read_gold(
        spark, source, config.for_revenue(), TRIP_SCHEMA | DISTANCE_SCHEMA
    )
    is_plausible = has_plausible_distance()
    miles = F.when(is_plausible, F.col(DISTANCE))
    amount = F.when(is_plausible, F.col(AMOUNT))
    return trips.groupBy(MONTH).agg(
        F.count("*").alias(TOTAL_TRIPS),
        F.count(miles).alias("measured_trips"),
        F.avg(miles).alias("avg_distance"),
        F.avg(amount).alias("avg_total_amount"),
        (F.sum(amount) / F.sum(miles)).alias("amount_per_mile"),
    )


def revenue_change_decomposition(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Decompose the monthly change in mean amount into a distance mix effect and a price effect.

    Trips are grouped into one-mile bands. The mix effect weights each band's change in share by
    its previous mean amount; the price effect weights its change in mean by its current share.
    """
    trips = read_gold(
        spark, source, config.for_revenue(), TRIP_SCHEMA | DISTANCE_SCHEMA
    )
    band_stats = (
        trips.filter(has_plausible_distance())
        .groupBy(MONTH, F.ceil(DISTANCE).alias("band"))
        .agg(
            F.struct(F.count("*").alias("trips"), F.avg(AMOUNT).alias("mean")).alias(
                "figures"
            )
        )
    )
    # The distance filter bounds collect_list to at most 100 bands per month.
    monthly_stats = band_stats.groupBy(MONTH).agg(
        F.struct(
            MONTH,
            F.sum("figures.trips").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("band", "figures"))).alias(
                "bands"
            ),
        ).alias("now")
    )
    month_pairs = monthly_stats.withColumn(
        "before", F.lag("now").over(whole_mart_window().orderBy(MONTH))
    )
    all_bands = F.explode(
        F.array_union(F.map_keys("now.bands"), F.map_keys("before.bands"))
    )

    def band_share(month_col: str) -> Column:
        return (
            F.zeroifnull(F.col(month_col).bands[F.col("band")].trips)
            / F.col(month_col).trips
        )

    def band_mean(month_col: str, fallback_col: str) -> Column:
        return F.coalesce(
            *(F.col(c).bands[F.col("band")]["mean"] for c in (month_col, fallback_col))
        )

    mix_effect = F.sum(
        (band_share("now") - band_share("before")) * band_mean("before", "now")
    )
    price_effect = F.sum(
        band_share("now") * (band_mean("now", "before") - band_mean("before", "now"))
    )
    return (
        month_pairs.withColumn("band", all_bands)
        .groupBy(MONTH, F.col("before")[MONTH].alias("previous_month"))
        .agg(
            (mix_effect + price_effect).alias("amount_change"),
            mix_effect.alias("mix_effect"),
            price_effect.alias("price_effect"),
        )
    )


def net_monthly_revenue(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Match refunds to their charges and compute gross and net revenue per fleet and month.

    A full refund differs from its charge only in sign, so grouping by the absolute amount
    deduplicates rows and matches refunds in a single shuffle.
    """
    amount = F.col(AMOUNT)
    is_charged = F.col("charged")
    is_refunded = F.col("refunded")
    nonzero_rows = read_valid_rows(spark, source, config.for_metered()).filter(
        amount != 0
    )
    unsigned_rows = nonzero_rows.withColumns(
        {"is_charge": amount > 0, AMOUNT: F.abs(amount)}
    )
    trips = group_trips(unsigned_rows, [FLEET, MONTH, *TRIP_SCHEMA]).agg(
        F.bool_or("is_charge").alias("charged"),
        F.bool_or(~F.col("is_charge")).alias("refunded"),
    )
    balance = F.when(~is_refunded, amount).when(~is_charged, -amount)
    trip_balances = trips.withColumns(
        {"charge": F.when(is_charged, amount), "balance": balance}
    )
    return trip_balances.groupBy(FLEET, MONTH).agg(
        F.count_if(is_charged).alias("charges"),
        F.count_if(is_refunded).alias("refunds"),
        F.count_if(is_charged & is_refunded).alias("matched_refunds"),
        F.zeroifnull(money.exact_sum("charge")).alias("gross_revenue"),
        F.zeroifnull(money.exact_sum("balance")).alias("net_revenue"),
        F.avg(F.when(~is_refunded, amount)).alias("avg_unrefunded_amount"),
    )


def clipped_monthly_revenue(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute the monthly mean amount with outliers removed by three-sigma clipping."""
    clipped_stats = clip_outliers(
        read_gold(spark, source, config.for_revenue()), MONTH, AMOUNT
    )
    return clipped_stats.select(
        MONTH,
        F.col("total").alias(TOTAL_TRIPS),
        F.col("kept").alias("kept_trips"),
        F.col("mean").alias("clipped_mean"),
        F.col("std_dev").alias("clipped_std_dev"),
        F.col("passes").alias("rounds"),
    )


def daily_revenue_trend(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute revenue for every day of the period, with a 7-day moving average and month-to-date total."""
    trips = read_gold(spark, source, config.for_revenue())
    daily_totals = trips.groupBy(F.col(PICKUP).cast("date").alias(DATE)).agg(
        F.count("*").alias(TOTAL_TRIPS), money.exact_sum(AMOUNT).alias("revenue")
    )
    # Both windows are cheap because the input has only one row per day.
    trailing_7d_window = Window.orderBy(DATE).rowsBetween(-6, 0)
    month_to_date_window = Window.partitionBy(F.month(DATE)).orderBy(DATE)
    return fill_spine(
        build_date_spine(spark, config.start, config.end), daily_totals
    ).withColumns(
        {
            "avg_total_amount": F.try_divide("revenue", TOTAL_TRIPS),
            "revenue_7d_avg": F.avg("revenue").over(trailing_7d_window),
            "month_to_date_revenue": F.sum("revenue").over(month_to_date_window),
        }
    )


def hourly_revenue(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute revenue metrics by hour for the passenger month.

    The trip and revenue shares show whether higher amounts per trip offset low off-peak volume.
    """
    trips = filter_by_month(
        read_gold(spark, source, config.for_metered()), config.passenger_month
    )
    trip_count = F.count("*")
    passenger_count = F.sum(PASSENGERS)
    revenue = money.exact_sum(AMOUNT)
    hourly_stats = trips.groupBy(HOUR).agg(
        trip_count.alias(TOTAL_TRIPS),
        (passenger_count / trip_count).alias("avg_passenger_count"),
        (revenue / trip_count).alias("avg_total_amount"),
        revenue.alias("revenue"),
        (revenue / passenger_count).alias("amount_per_passenger"),
    )
    return hourly_stats.withColumns(
        {
            "trip_share": F.col(TOTAL_TRIPS)
            / F.sum(TOTAL_TRIPS).over(whole_mart_window()),
            "revenue_share": F.col("revenue")
            / F.sum("revenue").over(whole_mart_window()),
        }
    )


def fleet_hourly_amount(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Aggregate the passenger month's paid trips by fleet and hour.

    Ride apps report no total amount, so it is derived from the base fare and extra charges.
    Ride-app trips with a null fare are excluded; null extras count as zero.
    """
    schema = TRIP_SCHEMA | dict.fromkeys([RIDE_APP_FARE, *RIDE_APP_EXTRAS], "double")
    valid_rows = read_valid_rows(
        spark, source, config.for_fleets([*METERED_FLEETS, RIDE_APP_FLEET]), schema
    )
    ride_app_total = money.row_sum(
        [RIDE_APP_FARE, *(f"coalesce({c}, 0)" for c in RIDE_APP_EXTRAS)]
    )
    amount = F.when(F.col(FLEET) == RIDE_APP_FLEET, ride_app_total).otherwise(
        F.col(AMOUNT)
    )
    rows_with_amount = filter_by_month(valid_rows, config.passenger_month).withColumn(
        AMOUNT, amount
    )
    paid_rows = filter_without_pushdown(
        rows_with_amount.select(FLEET, *TRIP_SCHEMA), AMOUNT, F.col(AMOUNT) > 0
    )
    trips = with_hour(deduplicate(paid_rows))
    revenue = money.exact_sum(AMOUNT)
    return trips.groupBy(FLEET, HOUR).agg(
        F.count("*").alias(TOTAL_TRIPS),
        revenue.alias("revenue"),
        (revenue / F.count("*")).alias("avg_total_amount"),
    )
