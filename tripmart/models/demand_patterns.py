"""Demand models: a one-week hourly forecast and zone clustering by daily demand profile."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    DATE,
    HOUR,
    PICKUP_ZONE_SCHEMA,
    PICKUP,
    PICKUP_ZONE,
    TIME_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.operators.kmeans import CENTRE_DISTANCE, CLUSTER, refine_clusters
from tripmart.plans.trips import read_silver, with_hour
from tripmart.sources.spines import build_date_hour_spine, fill_spine
from tripmart.sources.workspace import materialize

FORECAST_DAYS = 7
ZONE_CLUSTERS = 4
# Lookback window before the forecast start, used to estimate the current demand level.
_LEVEL_WINDOW_DAYS = 21


def hourly_demand_forecast(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Forecast the revenue fleet's hourly pickups for the last week from the preceding weeks.

    The forecast is the seasonal mean for the weekday and hour, scaled by the median ratio of recent
    daily totals to their weekday means. Using the median makes it robust to outages and holidays.
    """
    trips = with_hour(read_silver(spark, source, config.for_revenue()))
    trip_counts = trips.groupBy(F.col(PICKUP).cast("date").alias(DATE), HOUR).agg(
        F.count("*").alias("actual_trips")
    )
    # From here on there is one row per hour of the period.
    hourly_counts = fill_spine(
        build_date_hour_spine(spark, config.start, config.end), trip_counts
    )
    forecast_start = F.lit((config.end - timedelta(FORECAST_DAYS)).isoformat()).cast(
        "date"
    )
    days_before = F.date_diff(forecast_start, DATE)
    past_trips = F.when(days_before > 0, F.col("actual_trips"))
    seasonal_mean = F.zeroifnull(
        F.avg(past_trips).over(Window.partitionBy(F.weekday(DATE), HOUR))
    )
    day_window = Window.partitionBy(DATE)
    day_level = F.try_divide(
        F.sum(past_trips).over(day_window), F.sum("usual").over(day_window)
    )
    recent_level = F.when(days_before <= _LEVEL_WINDOW_DAYS, F.col("day_level"))
    level = F.coalesce(F.median(recent_level).over(Window.partitionBy()), F.lit(1.0))
    return (
        hourly_counts.withColumn("usual", seasonal_mean)
        .withColumn("day_level", day_level)
        .withColumn("forecast_trips", F.col("usual") * level)
        .filter(days_before <= 0)
        .select(
            F.timestamp_add("HOUR", HOUR, F.col(DATE).cast("timestamp_ntz")).alias(
                "hour_start"
            ),
            "actual_trips",
            "forecast_trips",
        )
    )


def zone_demand_clusters(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Cluster pickup zones by daily demand profile, independent of trip volume.

    A zone's profile is its share of trips in each of the 24 hours. K-means is initialised by
    assigning each zone to the quarter of the day that contains its peak hour.
    """
    trips = read_silver(spark, source, config, TIME_SCHEMA | PICKUP_ZONE_SCHEMA).dropna(
        subset=[PICKUP_ZONE]
    )
    hourly_counts = (
        with_hour(trips).groupBy(PICKUP_ZONE, HOUR).agg(F.count("*").alias("trips"))
    )
    # collect_list holds at most 24 entries per zone.
    zones = hourly_counts.groupBy(PICKUP_ZONE).agg(
        F.sum("trips").alias(TOTAL_TRIPS),
        F.min_by(HOUR, F.struct(-F.col("trips"), HOUR)).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct(HOUR, "trips"))).alias("by_hour"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.col("by_hour")[hour]) / F.col(TOTAL_TRIPS),
    )
    initial_cluster = F.floor(F.col("peak_hour") * ZONE_CLUSTERS / 24).cast("int")
    profiles = zones.withColumns({"profile": profile, CLUSTER: initial_cluster}).drop(
        "by_hour"
    )
    clustered = refine_clusters(
        materialize(profiles, "zone-profiles"), "profile", ZONE_CLUSTERS
    )
    return clustered.select(
        PICKUP_ZONE, TOTAL_TRIPS, "peak_hour", CLUSTER, CENTRE_DISTANCE
    )
