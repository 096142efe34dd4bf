"""Month-over-month distribution drift checks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DISTANCE,
    DISTANCE_SCHEMA,
    MONTH,
    PASSENGERS,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.clock import trip_minutes
from tripmart.plans.trips import read_silver

# Per measure: the linear bin width and the threshold where log-scale bins start (two per doubling).
_BINS = {
    AMOUNT: (5, 200),
    PASSENGERS: (1, 9),
    DISTANCE: (0.5, 30),
    "trip_minutes": (2, 120),
}


def _bin_index(value: Column, width: float, log_threshold: float) -> Column:
    # The epsilon stops floating-point error from putting an exact doubling in the bin below.
    log_bin = log_threshold / width + 2 * F.log2(value / log_threshold) + 1e-9
    return F.floor(
        F.when(value < 0, -1)
        .when(value < log_threshold, value / width)
        .otherwise(log_bin)
    )


def monthly_value_drift(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Measure the revenue fleet's monthly drift in amount, passenger count, distance and duration.

    `shifted_share` is the total variation distance: the share of Silver trips that would have to
    change bins to match the previous month's distribution. It reveals problems that violate no
    rule, such as a unit change or a column becoming null. Nulls and negative values each get a
    separate bin.
    """
    trips = read_silver(
        spark, source, config.for_revenue(), TRIP_SCHEMA | DISTANCE_SCHEMA
    )
    bins = [
        _bin_index(F.col(measure), *bin_spec) for measure, bin_spec in _BINS.items()
    ]
    measure_bins = F.explode(
        F.map_from_arrays(F.lit(list(_BINS)), F.array(bins))
    ).alias("measure", "bin")
    counts = (
        trips.withColumn("trip_minutes", trip_minutes())
        .select(MONTH, measure_bins)
        .groupBy("measure", MONTH, "bin")
        .agg(F.count("*").alias(TOTAL_TRIPS))
    )
    # The window partitions below are small: at most about 2,100 bins per measure and month.
    share = F.col(TOTAL_TRIPS) / F.sum(TOTAL_TRIPS).over(
        Window.partitionBy("measure", MONTH)
    )
    previous_month_window = Window.orderBy(MONTH).rangeBetween(-1, -1)
    with_previous = counts.withColumn("share", share).withColumns(
        {
            "previous_month": F.max(MONTH).over(
                previous_month_window.partitionBy("measure")
            ),
            "previous_share": F.max("share").over(
                previous_month_window.partitionBy("measure", "bin")
            ),
        }
    )
    share_increase = F.greatest(
        F.col("share") - F.zeroifnull("previous_share"), F.lit(0)
    )
    return (
        with_previous.filter(F.col("previous_month").isNotNull())
        .groupBy("measure", MONTH)
        .agg(
            F.sum(TOTAL_TRIPS).alias(TOTAL_TRIPS),
            F.sum(share_increase).alias("shifted_share"),
        )
    )
