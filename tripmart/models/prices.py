"""Estimate monthly fare rates by linear regression on the amounts paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DISTANCE,
    DISTANCE_SCHEMA,
    MONTH,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.clock import trip_minutes
from tripmart.operators.rules import is_plausible_ride
from tripmart.plans.trips import read_gold

# Relative tolerance below which a variance is treated as rounding error.
_EPSILON = 1e-13


def monthly_price_regression(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Fit amount = base + per_mile * miles + per_minute * minutes to each month's trips.

    Least squares is solved in closed form from the covariances, so one aggregation fits all months.
    Months with collinear miles and minutes have no unique solution and get null estimates.
    """
    trips = read_gold(
        spark, source, config.for_revenue(), TRIP_SCHEMA | DISTANCE_SCHEMA
    )
    plausible_trips = trips.filter(is_plausible_ride()).select(
        MONTH,
        F.col(DISTANCE).alias("d"),
        trip_minutes().alias("t"),
        F.col(AMOUNT).alias("a"),
    )
    covariance_pairs = ("dd", "tt", "aa", "dt", "da", "ta")
    moments = plausible_trips.groupBy(MONTH).agg(
        F.count("*").alias(TOTAL_TRIPS),
        ((F.min("d") < F.max("d")) & (F.min("t") < F.max("t"))).alias("varies"),
        *(F.avg(name).alias(f"mean_{name}") for name in "dta"),
        *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    var_d, var_t, var_a, cov_dt, cov_da, cov_ta = map(F.col, covariance_pairs)
    is_full_rank = F.col("varies") & (
        var_d * var_t - cov_dt * cov_dt > _EPSILON * var_d * var_t
    )
    determinant = F.when(is_full_rank, var_d * var_t - cov_dt * cov_dt)
    per_mile = (cov_da * var_t - cov_ta * cov_dt) / determinant
    per_minute = (cov_ta * var_d - cov_da * cov_dt) / determinant
    intercept = (
        F.col("mean_a") - per_mile * F.col("mean_d") - per_minute * F.col("mean_t")
    )
    residual_var = var_a - per_mile * cov_da - per_minute * cov_ta
    return moments.select(
        MONTH,
        TOTAL_TRIPS,
        intercept.alias("base_amount"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(residual_var < _EPSILON * var_a, 0.0)
        .otherwise(F.sqrt(residual_var))
        .alias("rmse"),
    )
