"""Trip demand by time, fleet and party size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DATE,
    FLEET,
    HOUR,
    MONTH,
    PASSENGERS,
    PICKUP,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import clock, labels, money
from tripmart.operators.rules import GOLD_RULES, passes
from tripmart.plans.trips import filter_by_month, read_gold, read_silver, with_hour
from tripmart.sources.spines import build_date_hour_spine, fill_spine, build_hour_spine
from tripmart.sources.views import mart_view, publish


def _aggregate_by_keys(gold: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate counts and sums by `keys`, to be rolled up into trip-weighted means."""
    return gold.groupBy(*keys).agg(
        F.count("*").alias(TOTAL_TRIPS),
        F.sum(PASSENGERS).alias("passengers"),
        money.partial_sum(AMOUNT).alias("amounts"),
    )


def trip_cube(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish a cube of passenger and revenue metrics by fleet, month and hour.

    Subtotals are labeled "all" or -1. Trips are pre-aggregated at the finest grain so that the
    cube does not expand every trip into eight grouping sets.
    """
    keys = (FLEET, MONTH, HOUR)
    base_totals = _aggregate_by_keys(
        read_gold(spark, source, config.for_metered()), *keys
    )
    trip_count = F.sum(TOTAL_TRIPS)
    passenger_count = F.sum("passengers")
    revenue = money.merge_partial_sums("amounts")
    cube = base_totals.cube(*keys).agg(
        trip_count.alias(TOTAL_TRIPS),
        passenger_count.alias("passengers"),
        revenue.alias("revenue"),
        (passenger_count / trip_count).alias("avg_passenger_count"),
        (revenue / trip_count).alias("avg_total_amount"),
    )
    return publish(
        cube.fillna({FLEET: "all", MONTH: -1, HOUR: -1}), mart_view("trip_cube")
    )


def day_period_summary(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Summarise the passenger month by the four periods of the day, with their busiest hours."""
    gold = filter_by_month(
        read_gold(spark, source, config.for_metered()), config.passenger_month
    )
    by_period = _aggregate_by_keys(gold, HOUR).groupBy(
        labels.day_period(F.col(HOUR)).alias("day_period")
    )
    trip_count = F.sum(TOTAL_TRIPS)
    return by_period.agg(
        trip_count.alias(TOTAL_TRIPS),
        (F.sum("passengers") / trip_count).alias("avg_passenger_count"),
        (money.merge_partial_sums("amounts") / trip_count).alias("avg_total_amount"),
        F.min_by(HOUR, F.struct(-F.col(TOTAL_TRIPS), HOUR)).alias("busiest_hour"),
    )


def party_size_by_hour(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Return the distribution of party sizes by hour for the passenger month."""
    gold = filter_by_month(
        read_gold(spark, source, config.for_metered()), config.passenger_month
    )
    size_counts = gold.groupBy(HOUR, PASSENGERS).agg(F.count("*").alias(TOTAL_TRIPS))
    hour_window = Window.partitionBy(HOUR)
    hourly_trip_count = F.sum(TOTAL_TRIPS).over(hour_window)
    return size_counts.withColumns(
        {
            "hour_share": F.col(TOTAL_TRIPS) / hourly_trip_count,
            "cumulative_share": F.sum(TOTAL_TRIPS).over(hour_window.orderBy(PASSENGERS))
            / hourly_trip_count,
            "is_most_common": F.row_number().over(
                hour_window.orderBy(F.desc(TOTAL_TRIPS), PASSENGERS)
            )
            == 1,
        }
    )


def fleet_hourly_demand(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Pivot the passenger month's hourly trip counts by fleet, with the share passing Gold rules."""
    silver = with_hour(
        filter_by_month(read_silver(spark, source, config), config.passenger_month)
    )
    hourly_counts = silver.groupBy(HOUR).agg(
        *(
            F.count_if(F.col(FLEET) == fleet).alias(f"{fleet}_trips")
            for fleet in config.fleets
        ),
        F.count("*").alias(TOTAL_TRIPS),
        F.count_if(passes(GOLD_RULES)).alias("gold_trips"),
    )
    coverage = F.try_divide("gold_trips", TOTAL_TRIPS)
    return fill_spine(build_hour_spine(spark), hourly_counts).withColumn(
        "gold_coverage", coverage
    )


def weekday_hour_profile(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Aggregate the revenue fleet's demand by weekday and hour, zero-filling hours without trips."""
    gold = read_gold(spark, source, config.for_revenue())
    hourly_counts = gold.groupBy(F.col(PICKUP).cast("date").alias(DATE), HOUR).agg(
        F.count("*").alias("trips"), F.sum(PASSENGERS).alias("passengers")
    )
    filled_counts = fill_spine(
        build_date_hour_spine(spark, config.start, config.end), hourly_counts
    )
    return filled_counts.groupBy(
        clock.iso_weekday(DATE).alias("pickup_weekday"), HOUR
    ).agg(
        F.sum("trips").alias(TOTAL_TRIPS),
        F.avg("trips").alias("avg_trips"),
        F.min("trips").alias("min_trips"),
        F.max("trips").alias("max_trips"),
        F.try_divide(F.sum("passengers"), F.sum("trips")).alias("avg_passenger_count"),
    )
