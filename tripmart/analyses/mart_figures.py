"""Statistics for the two marts: trends, extremes, confidence intervals and filter sensitivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import HOUR, MONTH, TOTAL_TRIPS
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import money
from tripmart.operators.rules import GOLD_RULES, passes
from tripmart.plans.marts import (
    both_marts,
    compute_mart_means,
    explode_by_mart,
    passenger_mart,
    revenue_mart,
    whole_mart_window,
)
from tripmart.plans.trips import read_gold, read_silver, with_hour
from tripmart.sources.spines import create_local_table

Z_95 = 1.96


def month_over_month(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute the monthly change in the revenue mart's rounded mean, skipping months without trips."""
    mart = revenue_mart(config)
    month_window = whole_mart_window().orderBy(MONTH)
    mean = F.col(mart.mean)
    previous_mean = F.col("previous_mean")
    change = F.col("amount_change")
    direction = (
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
    )
    return (
        mart.with_mean(mart.totals(read_gold(spark, source, config.for_revenue())))
        .select(
            MONTH,
            mean,
            F.lag(MONTH).over(month_window).alias("previous_month"),
            F.lag(mean).over(month_window).alias("previous_mean"),
        )
        .withColumn(
            "amount_change", money.row_sum([mart.mean, "-previous_mean"], places=2)
        )
        .withColumns(
            {
                "change_pct": F.try_divide(100 * change, previous_mean),
                "direction": direction,
            }
        )
        .drop("previous_mean")
    )


def mart_spread(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute the range of each mart's means as a percentage of its lowest mean."""
    means = compute_mart_means(read_gold(spark, source, config.for_metered()), config)
    mart_stats = means.groupBy("mart").agg(
        F.count("*").cast("int").alias("buckets"),
        F.min("avg_value").alias("min_avg"),
        F.max("avg_value").alias("max_avg"),
    )
    mart_names = create_local_table(
        spark, [(mart.name,) for mart in both_marts(config)], "mart string"
    )
    spread = money.row_sum(["max_avg", "-min_avg"], places=2)
    # Safe to broadcast: at most one row per mart.
    return (
        mart_names.join(F.broadcast(mart_stats), "mart", "left")
        .fillna(0, ["buckets"])
        .withColumn("spread_pct", F.try_divide(100 * spread, "min_avg"))
    )


def peak_and_trough_hours(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Find the hours with the highest and lowest mean passenger count, including ties."""
    mart = passenger_mart(config)
    hourly_stats = mart.with_mean(
        mart.totals(read_gold(spark, source, config.for_metered()))
    )
    mean = F.col(mart.mean)
    extreme_labels = F.array(
        F.when(mean == F.max(mean).over(whole_mart_window()), "peak"),
        F.when(mean == F.min(mean).over(whole_mart_window()), "trough"),
    )
    return hourly_stats.withColumn("extremes", extreme_labels).select(
        F.explode(F.array_compact("extremes")).alias("extreme"), HOUR, mean, TOTAL_TRIPS
    )


def mart_confidence_intervals(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute a 95% confidence interval for each mean in both marts (null for single-trip buckets)."""
    mart_values = explode_by_mart(
        read_gold(spark, source, config.for_metered()), config
    )
    trip_count = F.count("*")
    mean = F.avg("value")
    std_dev = F.stddev_samp("value")
    margin = Z_95 * std_dev / F.sqrt(trip_count)
    return mart_values.groupBy("mart", "bucket").agg(
        trip_count.alias(TOTAL_TRIPS),
        mean.alias("avg_value"),
        std_dev.alias("std_dev"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def metric_filter_sensitivity(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compare each mart under the full Gold rules with a version filtered only on its own metric."""
    silver = with_hour(read_silver(spark, source, config.for_metered()))
    mart_values = explode_by_mart(silver, config).filter(F.col("value") > 0)
    gold_value = F.when(passes(GOLD_RULES), F.col("value"))
    return mart_values.groupBy("mart", "bucket").agg(
        F.count("*").alias("own_trips"),
        F.avg("value").alias("own_avg"),
        F.count(gold_value).alias("gold_trips"),
        F.avg(gold_value).alias("gold_avg"),
    )
