"""Approximate metrics from sketches and samples, which reduce or avoid trip-level shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DATE,
    FLEET,
    MONTH,
    PICKUP,
    ROUTE_SCHEMA,
    TIME_SCHEMA,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.hashing import is_sampled, row_hash
from tripmart.plans.trips import read_gold, read_valid_rows

AMOUNT_PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2**15 registers give a standard error below 0.6%, in 16 KB per sketch.
_SKETCH_BITS = 15


def approx_amount_quantiles(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Estimate the quartiles and tail percentiles of the total amount per fleet and month."""
    fractions = [percent / 100 for percent in AMOUNT_PERCENTILES]
    by_fleet_month = read_gold(spark, source, config.for_metered()).groupBy(
        FLEET, MONTH
    )
    monthly_stats = by_fleet_month.agg(
        F.count("*").alias(TOTAL_TRIPS),
        F.percentile_approx(AMOUNT, fractions, _QUANTILE_ACCURACY).alias("amounts"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(AMOUNT_PERCENTILES)), "amounts"))
    quantile_rows = monthly_stats.select(
        FLEET, MONTH, TOTAL_TRIPS, quantiles.alias("pct", "amount")
    )
    return quantile_rows.select(FLEET, MONTH, "pct", TOTAL_TRIPS, "amount")


def approx_distinct_trips(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Estimate each fleet's daily, monthly and overall distinct trips without building Silver.

    Only one HyperLogLog sketch per fleet and day is shuffled. Monthly and overall estimates are
    unions of the daily sketches.
    """
    valid_rows = read_valid_rows(spark, source, config)
    daily_sketches = valid_rows.groupBy(
        F.col(PICKUP).cast("date").alias(DATE), FLEET
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(row_hash(TRIP_SCHEMA), _SKETCH_BITS).alias("sketch"),
    )
    date_str = F.col(DATE).cast("string")
    time_spans = F.explode(
        F.array(date_str, F.substring_index(date_str, "-", 2), F.lit("all"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn("time_span", time_spans)
        .groupBy(FLEET, "time_span")
        .agg(
            F.sum("rows").alias("passing_rows"),
            F.greatest(F.lit(1), F.least(estimate, F.sum("rows"))).alias(
                "distinct_estimate"
            ),
        )
    )


def approx_frequent_routes(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    least_share: float = 0.002,
) -> DataFrame:
    """Find the routes that account for at least `least_share` of valid rows with non-null zones.

    Route cardinality is low relative to the trip count, so exact counting shuffles less data than
    a sketch would. The reported estimates are therefore exact.
    """
    valid_rows = read_valid_rows(
        spark, source, config, TIME_SCHEMA | ROUTE_SCHEMA
    ).dropna(subset=list(ROUTE_SCHEMA))
    route_counts = valid_rows.groupBy(*ROUTE_SCHEMA).agg(
        F.count("*").alias("rows_estimate")
    )
    counts_with_total = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("rows_estimate")).scalar()
    )
    return counts_with_total.filter(
        F.col("rows_estimate") / F.col("total_rows") >= least_share
    )


def sampled_monthly_revenue(
    spark: SparkSession, source: str, config: RunConfig = STANDARD, chance: float = 0.1
) -> DataFrame:
    """Estimate the revenue mart from a deterministic sample, with `chance` as the sample fraction.

    Sampling is based on a hash of the trip's values, so duplicates are kept or dropped together
    and Spark can apply the filter before the shuffle.
    """
    sample = read_gold(spark, source, config.for_revenue()).filter(
        is_sampled(TRIP_SCHEMA, chance)
    )
    return sample.groupBy(MONTH).agg(
        F.count("*").alias("sample_trips"), F.avg(AMOUNT).alias("avg_estimate")
    )
