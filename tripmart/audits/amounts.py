"""Data quality checks on the amounts that feed the revenue mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    FILE_NAME,
    FLEET,
    METERED_CHARGES,
    MONTH,
    TIME_SCHEMA,
    TRIP_SCHEMA,
    VENDOR,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import money
from tripmart.operators.cleaning import deduplicate
from tripmart.operators.filters import filter_without_pushdown
from tripmart.operators.quantiles import exact_percentiles
from tripmart.plans.trips import read_valid_rows, read_rows_by_file, to_gold

IQR_MULTIPLIER = 3


def fare_reconciliation(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Return the raw metered rows whose charges, each rounded to cents, do not sum to the total.

    Missing, null and non-finite charges are treated as zero. No shuffle is required.
    """
    schema = {VENDOR: "bigint", **TIME_SCHEMA, AMOUNT: "double", **METERED_CHARGES}
    rows = read_rows_by_file(spark, source, config.for_metered().selected_files, schema)
    charges = [f"coalesce({charge}, 0)" for charge in METERED_CHARGES]
    difference = money.row_sum(
        [AMOUNT, *(f"-{charge}" for charge in charges)], places=2
    )
    with_difference = rows.withColumn("difference", difference)
    mismatched = filter_without_pushdown(
        with_difference, "difference", F.col("difference") != 0
    )
    charges_sum = money.row_sum(charges, places=2).alias("charges_sum")
    return mismatched.select(
        FILE_NAME, VENDOR, *TIME_SCHEMA, AMOUNT, charges_sum, "difference"
    )


def amount_outliers(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Return the Gold trips whose amount exceeds the upper Tukey fence, Q3 + 3 * IQR.

    Quartiles are exact and computed per fleet and month. The fence filter runs before the second
    deduplication, so only the outliers are shuffled again.
    """
    rows = to_gold(read_valid_rows(spark, source, config.for_metered())).select(
        FLEET, MONTH, *TRIP_SCHEMA
    )
    group_keys = [FLEET, MONTH]
    quartiles = exact_percentiles(
        deduplicate(rows), group_keys, F.col(AMOUNT), {"q1": 25, "q3": 75}
    )
    # Sum as decimals so that an amount exactly equal to the fence is not flagged as an outlier.
    upper_fence = money.row_sum(["q3", *["q3", "-q1"] * IQR_MULTIPLIER])
    # Small enough to broadcast: one row per fleet and month.
    fences = F.broadcast(
        quartiles.select(*group_keys, upper_fence.alias("upper_fence"))
    )
    return deduplicate(
        rows.join(fences, group_keys).filter(F.col(AMOUNT) > F.col("upper_fence"))
    )
