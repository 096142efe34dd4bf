"""Trip durations, wait times and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    DATE,
    DROPOFF,
    FLEET,
    HOUR,
    PICKUP,
    TIME_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import RIDE_APP_FLEET, STANDARD, RunConfig
from tripmart.functions import clock
from tripmart.operators.quantiles import GROUP_SIZE, exact_percentiles
from tripmart.plans.trips import read_silver, with_hour

LICENSE_NUM = "hvfhs_license_num"
REQUEST_TIME = "request_datetime"
_WAIT_PERCENTILES = {"p50_wait_seconds": 50, "p90_wait_seconds": 90}
_DURATION_PERCENTILES = {
    "p50_seconds": 50,
    "p90_seconds": 90,
    "p99_seconds": 99,
    "max_seconds": 100,
}
# Must divide a day evenly so that no bucket spans midnight.
_SWEEP_BUCKET_MICROS = 10 * clock.MINUTE


def trip_duration_percentiles(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute exact duration percentiles per fleet and hour, to expose the long tail in Silver."""
    trips = with_hour(read_silver(spark, source, config))
    percentiles = exact_percentiles(
        trips, [FLEET, HOUR], clock.trip_seconds(), _DURATION_PERCENTILES
    )
    return percentiles.withColumnRenamed(GROUP_SIZE, TOTAL_TRIPS)


def ride_app_wait_times(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute exact percentiles of request-to-pickup wait time per ride-app company and hour.

    Trips whose request time is null or later than the pickup are excluded.
    """
    schema = {LICENSE_NUM: "string", REQUEST_TIME: "timestamp_ntz", **TIME_SCHEMA}
    trips = with_hour(
        read_silver(spark, source, config.for_fleets([RIDE_APP_FLEET]), schema)
    )
    valid_trips = trips.filter(F.col(REQUEST_TIME) <= F.col(PICKUP)).fillna(
        "unknown", [LICENSE_NUM]
    )
    wait_seconds = clock.micros_between(REQUEST_TIME, PICKUP) / clock.SECOND
    percentiles = exact_percentiles(
        valid_trips, [LICENSE_NUM, HOUR], wait_seconds, _WAIT_PERCENTILES
    )
    return percentiles.withColumnRenamed(GROUP_SIZE, TOTAL_TRIPS)


def peak_concurrent_trips(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute peak concurrent trips per fleet and day, a lower bound on the vehicles needed.

    Concurrency is a running sum of pickups minus dropoffs (a sweep line). The sum is computed in
    parallel within short time buckets, then over one row per bucket, so no single task processes
    all the events of a fleet or day.
    """
    events = F.array(
        F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("step")),
    )
    event_time = F.col("moment")
    deltas = (
        read_silver(spark, source, config)
        .select(FLEET, F.inline(events))
        .filter(event_time < clock.midnight(config.end))
        .groupBy(event_time, FLEET)
        .agg(
            F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias(TOTAL_TRIPS)
        )
        .withColumn(
            "slot", clock.time_bucket("moment", config.start, _SWEEP_BUCKET_MICROS)
        )
    )
    running_sum = F.sum("net").over(
        Window.partitionBy("slot", FLEET).orderBy(event_time)
    )
    # The minimum of (-running_sum, event_time) is the peak, with ties broken by earliest time.
    peak_candidate = F.when(
        F.col(TOTAL_TRIPS) > 0, F.struct((-running_sum).alias("depth"), event_time)
    )
    bucket_stats = (
        deltas.withColumn("peak", peak_candidate)
        .groupBy("slot", FLEET)
        .agg(
            F.sum("net").alias("net"),
            F.sum(TOTAL_TRIPS).alias(TOTAL_TRIPS),
            F.min("peak").alias("peak"),
        )
    )
    active_at_bucket_start = F.sum("net").over(
        Window.partitionBy(FLEET).orderBy("slot")
    ) - F.col("net")
    negated_peak = F.col("peak.depth") - active_at_bucket_start
    bucket_peaks = bucket_stats.select(
        FLEET, TOTAL_TRIPS, negated_peak.alias("depth"), "peak.moment"
    )
    daily_peak = F.min(F.struct("depth", "moment"))
    return (
        bucket_peaks.filter(F.col(TOTAL_TRIPS) > 0)
        .groupBy(FLEET, event_time.cast("date").alias(DATE))
        .agg(
            F.sum(TOTAL_TRIPS).alias(TOTAL_TRIPS),
            (-daily_peak["depth"]).alias("peak_trips"),
            daily_peak["moment"].alias("peak_at"),
        )
    )
