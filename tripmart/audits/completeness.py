"""Completeness checks for late-arriving rows and gaps in vendor feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    FILE_MONTH,
    FILE_NAME,
    FLEET,
    PICKUP,
    TIME_SCHEMA,
    TRIP_SCHEMA,
    VENDOR,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import clock
from tripmart.operators.rules import passes, silver_rules
from tripmart.plans.trips import read_valid_rows, read_rows_by_file
from tripmart.sources.files import list_existing_files


def late_rows_by_file(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Count each delivered file's rows by months late, to help decide when to close a period.

    Includes unselected files and excludes rows with a null pickup time.
    """
    files = list_existing_files(spark, source, config.candidate_files)
    rows = read_rows_by_file(spark, source, files, TIME_SCHEMA).filter(
        F.col(PICKUP).isNotNull()
    )
    months_late = (
        (config.year - F.year(PICKUP)) * 12 + F.col(FILE_MONTH) - F.month(PICKUP)
    )
    counts = rows.groupBy(FILE_NAME, months_late.alias("months_late")).agg(
        F.count("*").alias("row_count"),
        F.count_if(passes(silver_rules(config))).alias("passing_rows"),
    )
    file_row_count = F.sum("row_count").over(Window.partitionBy(FILE_NAME))
    return counts.withColumn("file_share", F.col("row_count") / file_row_count)


def vendor_feed_gaps(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    silent_minutes: int = 60,
) -> DataFrame:
    """Find gaps longer than `silent_minutes` between a meter vendor's consecutive pickups.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    pickup are needed. A vendor's window partition then has at most one row per bucket, regardless
    of trip volume.
    """
    threshold_micros = silent_minutes * clock.MINUTE
    rows = read_valid_rows(
        spark,
        source,
        config.for_metered(),
        {VENDOR: TRIP_SCHEMA[VENDOR], **TIME_SCHEMA},
    )
    buckets = (
        rows.filter(F.col(VENDOR).isNotNull())
        .groupBy(
            FLEET,
            VENDOR,
            clock.time_bucket(PICKUP, config.start, threshold_micros).alias("slot"),
        )
        .agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"))
    )
    previous_pickup = F.lag("last").over(
        Window.partitionBy(FLEET, VENDOR).orderBy("slot")
    )
    gaps = buckets.select(
        FLEET,
        VENDOR,
        previous_pickup.alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    gap_micros = clock.micros_between("gap_start", "gap_end")
    return gaps.filter(gap_micros > threshold_micros).withColumn(
        "gap_minutes", gap_micros / clock.MINUTE
    )
