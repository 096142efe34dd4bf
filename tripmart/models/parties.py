"""Party size models: group ride prediction and passenger count imputation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    FLEET,
    HOUR,
    MONTH,
    PICKUP_ZONE_SCHEMA,
    PASSENGERS,
    PICKUP_ZONE,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
    VENDOR,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.scales import clamp
from tripmart.models.features import WEEKEND, with_time_of_week
from tripmart.operators.cleaning import group_trips
from tripmart.operators.effects import Factor, fit_effects
from tripmart.plans.trips import filter_by_month, read_gold, read_valid_rows
from tripmart.sources.workspace import materialize

_TIME_AND_ZONE_FACTORS = (
    Factor((HOUR,), 2),
    Factor((WEEKEND, HOUR), 50),
    Factor((PICKUP_ZONE,), 100),
)
_VENDOR_FACTOR = Factor((VENDOR,), 100)


def group_ride_model(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Predict the probability that each trip in the last month has two or more passengers.

    The model is trained on earlier months using pickup hour, weekend flag, pickup zone and vendor.
    """
    gold = read_gold(
        spark, source, config.for_revenue(), TRIP_SCHEMA | PICKUP_ZONE_SCHEMA
    )
    trips = with_time_of_week(gold).withColumn("is_group", F.col(PASSENGERS) >= 2)
    training_trips = trips.filter(F.col(MONTH) < config.last_month)
    model = fit_effects(
        training_trips,
        F.col("is_group").cast("int"),
        (*_TIME_AND_ZONE_FACTORS, _VENDOR_FACTOR),
    )
    return model.predict(filter_by_month(trips, config.last_month), "share").select(
        *TRIP_SCHEMA,
        PICKUP_ZONE,
        "is_group",
        clamp(F.col("share"), 0, 1).alias("group_probability")
    )


def all_fleet_passenger_estimate(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Estimate the mean passenger count by hour for all Silver trips in the passenger month.

    Positive passenger counts are used as reported. The rest, including all for-hire trips, are
    imputed by hour, weekend flag and pickup zone from the counts reported over the whole period.
    This assumes that party sizes are similar across fleets for a given time and zone.
    """
    valid_rows = read_valid_rows(
        spark, source, config, TRIP_SCHEMA | PICKUP_ZONE_SCHEMA
    )
    silver = group_trips(valid_rows, [FLEET, MONTH, *TRIP_SCHEMA]).agg(
        F.min(PICKUP_ZONE).alias(PICKUP_ZONE)
    )
    party_size = F.when(F.col(PASSENGERS) > 0, F.col(PASSENGERS))
    grouped = with_time_of_week(silver).groupBy(MONTH, WEEKEND, HOUR, PICKUP_ZONE)
    group_stats = materialize(
        grouped.agg(
            F.count(party_size).alias("counted"),
            F.count_if(party_size.isNull()).alias("uncounted"),
            F.sum(party_size).alias("passengers"),
            F.avg(party_size).alias("usual_party"),
        ),
        "party-cells",
    )
    reported_trips = F.col("counted")
    imputed_trips = F.col("uncounted")
    model = fit_effects(
        group_stats.filter(reported_trips > 0),
        F.col("usual_party"),
        _TIME_AND_ZONE_FACTORS,
        reported_trips,
    )

    reported_passengers = F.zeroifnull(F.sum("passengers"))
    imputed_passengers = F.sum(imputed_trips * clamp(F.col("party"), 1, math.inf))
    total_trips = F.sum(reported_trips + imputed_trips)
    by_hour = model.predict(
        filter_by_month(group_stats, config.passenger_month), "party"
    ).groupBy(HOUR)
    return by_hour.agg(
        total_trips.alias(TOTAL_TRIPS),
        F.sum(reported_trips).alias("counted_trips"),
        F.sum(imputed_trips).alias("estimated_trips"),
        F.try_divide(reported_passengers, F.sum(reported_trips)).alias(
            "avg_counted_passengers"
        ),
        F.try_divide(imputed_passengers, F.sum(imputed_trips)).alias(
            "avg_estimated_passengers"
        ),
        ((reported_passengers + imputed_passengers) / total_trips).alias(
            "avg_passenger_count"
        ),
    )
