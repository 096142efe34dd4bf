"""File-level lineage for the mart metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_MONTH, FILE_NAME, FLEET, HOLDING_FILES, TOTAL_TRIPS
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import money
from tripmart.plans.marts import explode_by_mart
from tripmart.plans.trips import (
    file_bit,
    clean_trips_with_lineage,
    read_rows_by_file,
    to_gold,
)


def mart_lineage(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Trace each metric in both marts to its source files and recompute it without each file.

    `sole_trips` counts the trips found only in that file, which are the ones lost if it is removed.
    """
    files = config.for_metered().selected_files
    gold = to_gold(
        clean_trips_with_lineage(read_rows_by_file(spark, source, files), config)
    )
    # Pre-aggregate to one row per bucket and set of source files.
    subtotals = explode_by_mart(gold, config).groupBy(
        "mart", "bucket", FLEET, HOLDING_FILES
    )
    subtotals = subtotals.agg(
        F.count("*").alias("trips"), money.partial_sum("value").alias("total")
    )

    file_structs = F.array(
        *(F.struct(*map(F.lit, (f.name, f.fleet, f.month))) for f in files)
    )
    same_fleet = F.col(FLEET) == F.col("file_fleet")
    file_mask = F.col(HOLDING_FILES)
    trip_count = F.col("trips")
    is_in_file = same_fleet & (file_mask.bitwiseAND(file_bit()) != 0)
    is_only_in_file = same_fleet & (file_mask == file_bit())
    file_metrics = (
        subtotals.select(
            "*", F.inline(file_structs).alias(FILE_NAME, "file_fleet", FILE_MONTH)
        )
        .withColumn("other_total", F.when(~is_only_in_file, F.col("total")))
        .groupBy("mart", "bucket", FILE_NAME)
        .agg(
            F.sum(F.when(is_in_file, trip_count).otherwise(0)).alias("held_trips"),
            F.sum(F.when(is_only_in_file, trip_count).otherwise(0)).alias("sole_trips"),
            F.sum(trip_count).alias(TOTAL_TRIPS),
            money.merge("total").alias("whole"),
            money.merge("other_total").alias("rest"),
        )
    )
    means = {
        "avg_value": money.mean_from_partial_sum("whole", TOTAL_TRIPS),
        "avg_without_file": money.mean_from_partial_sum(
            "rest", f"{TOTAL_TRIPS} - sole_trips"
        ),
    }
    return (
        file_metrics.filter("held_trips > 0").withColumns(means).drop("whole", "rest")
    )
