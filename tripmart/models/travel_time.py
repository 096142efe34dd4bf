"""Predict trip duration from route features available at pickup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    DISTANCE,
    DROPOFF_ZONE,
    HOUR,
    DISTANCE_SCHEMA,
    MONTH,
    PICKUP_ZONE,
    ROUTE_SCHEMA,
    TIME_SCHEMA,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.clock import trip_minutes
from tripmart.functions.scales import clamp, log_bucket
from tripmart.models.features import WEEKEND, with_time_of_week
from tripmart.operators.effects import Factor, fit_effects
from tripmart.operators.rules import MAX_PLAUSIBLE_MINUTES, is_plausible_ride
from tripmart.plans.trips import filter_by_month, read_silver

_MIN_DURATION_MINUTES = 1 / 60
_PACE_FACTORS = (
    Factor(("distance_band",), 1),
    Factor((WEEKEND, HOUR), 5),
    Factor((PICKUP_ZONE,), 20),
    Factor((DROPOFF_ZONE,), 20),
)


def trip_duration_model(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Train on earlier months and predict trip durations for the last month.

    The target is log(minutes per mile), so distance, traffic and zone effects are multiplicative
    and predictions are typical durations that are not inflated by the long tail.
    """
    schema = TIME_SCHEMA | ROUTE_SCHEMA | DISTANCE_SCHEMA
    plausible_trips = read_silver(spark, source, config.for_revenue(), schema).filter(
        is_plausible_ride()
    )
    trips = with_time_of_week(plausible_trips).withColumns(
        {
            "actual_minutes": trip_minutes(),
            "distance_band": log_bucket(F.col(DISTANCE), 4),
        }
    )
    log_pace = F.log("actual_minutes") - F.log(DISTANCE)
    model = fit_effects(
        trips.filter(F.col(MONTH) < config.last_month), log_pace, _PACE_FACTORS
    )
    predicted_minutes = F.exp(F.col("log_pace") + F.log(DISTANCE))
    return model.predict(filter_by_month(trips, config.last_month), "log_pace").select(
        *schema,
        "actual_minutes",
        clamp(predicted_minutes, _MIN_DURATION_MINUTES, MAX_PLAUSIBLE_MINUTES).alias(
            "predicted_minutes"
        ),
    )
