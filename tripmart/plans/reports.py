"""Reports: marts enriched with the labels and summary statistics used in charts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import HOUR, MONTH, TOTAL_TRIPS
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import labels, money
from tripmart.plans.marts import (
    OCCUPANCY,
    REVENUE,
    hourly_passengers,
    monthly_revenue,
    publish_computed_marts,
    whole_mart_window,
)
from tripmart.plans.trips import read_gold
from tripmart.sources.stacking import union
from tripmart.sources.views import (
    mart_view,
    get_preview_view_name,
    publish,
    read_view,
    report_view,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = {REVENUE: 20, OCCUPANCY: 24}


def label_revenue(mart: DataFrame) -> DataFrame:
    """Add labels, the peak month (the earliest on a tie) and the unweighted mean of the means."""
    mean = F.col("avg_total_amount")
    window = whole_mart_window()
    return mart.select(
        MONTH,
        labels.month_label(F.col(MONTH)).alias("month_label"),
        mean,
        labels.amount_label(mean).alias("amount_label"),
        TOTAL_TRIPS,
        (F.row_number().over(window.orderBy(mean.desc(), MONTH)) == 1).alias("is_peak"),
        F.max(mean).over(window).alias("max_avg_amount"),
        money.exact_mean("avg_total_amount", "OVER ()").alias("mean_of_means"),
    ).orderBy(MONTH)


def label_passengers(mart: DataFrame) -> DataFrame:
    """Add labels, the period of the day and the lowest hourly mean."""
    mean = F.col("avg_passenger_count")
    return mart.select(
        HOUR,
        labels.hour_label(F.col(HOUR)).alias("hour_label"),
        labels.day_period(F.col(HOUR)).alias("day_period"),
        mean,
        labels.mean_label(mean).alias("passengers_label"),
        TOTAL_TRIPS,
        F.min(mean).over(whole_mart_window()).alias("min_avg_passengers"),
    ).orderBy(HOUR)


def publish_report(spark: SparkSession, mart: str) -> DataFrame:
    """Build and publish the report for the published mart named `mart`."""
    add_labels = {REVENUE: label_revenue, OCCUPANCY: label_passengers}[mart]
    return publish(add_labels(read_view(spark, mart_view(mart))), report_view(mart))


def log_report(mart: str, report_df: DataFrame) -> None:
    """Log a report. It is safe to collect, with only one row per month or hour."""
    if log.isEnabledFor(logging.INFO):
        log.info("Report of %s:\n%s", mart, report_df.toPandas().to_string(index=False))


def preview_mart(spark: SparkSession, mart: str, limit: int | None = None) -> DataFrame:
    """Return a published mart's first rows by bucket, with row numbers and a `has_more` flag."""
    df = read_view(spark, mart_view(mart))
    limit = PREVIEW_ROWS[mart] if limit is None else limit
    numbered_df = df.select(
        F.row_number().over(whole_mart_window().orderBy(df.columns[0])).alias("row_no"),
        "*",
        (F.count("*").over(whole_mart_window()) > limit).alias("has_more"),
    )
    return numbered_df.where(F.col("row_no") <= limit).orderBy("row_no")


def mart_preview(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    preview_rows: int = 3,
) -> DataFrame:
    """Publish both marts and preview each at its default row limit and at `preview_rows`."""
    marts = publish_computed_marts(
        read_gold(spark, source, config.for_metered()), config
    )
    return union(
        preview_mart(spark, mart.name, limit)
        .withColumnsRenamed({mart.bucket: "bucket", mart.mean: "avg_value"})
        .select(F.lit(mart.name).alias("mart"), F.lit(limit).alias("row_limit"), "*")
        for mart in marts
        for limit in dict.fromkeys((PREVIEW_ROWS[mart.name], preview_rows))
    )


def monthly_revenue_report(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    preview_rows: int = PREVIEW_ROWS[REVENUE],
) -> DataFrame:
    """Return the revenue chart data: labelled means, the peak month and the mean of the means.

    The mart's first `preview_rows` rows are published as `vw_preview_monthly_revenue`.
    """
    monthly_revenue(spark, source, config)
    publish(preview_mart(spark, REVENUE, preview_rows), get_preview_view_name(REVENUE))
    return publish_report(spark, REVENUE)


def hourly_passengers_report(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    preview_rows: int = PREVIEW_ROWS[OCCUPANCY],
) -> DataFrame:
    """Return the passenger chart data: labelled hourly means with their period of the day.

    The mart's first `preview_rows` rows are published as `vw_preview_hourly_passengers`.
    """
    hourly_passengers(spark, source, config)
    publish(
        preview_mart(spark, OCCUPANCY, preview_rows), get_preview_view_name(OCCUPANCY)
    )
    return publish_report(spark, OCCUPANCY)
