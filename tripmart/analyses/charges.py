"""Revenue breakdowns by charge (fares, tips and surcharges) and by payment method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import AMOUNT, METERED_CHARGES, MONTH, TRIP_SCHEMA, TOTAL_TRIPS
from tripmart.config import STANDARD, RunConfig
from tripmart.operators.cleaning import group_trips
from tripmart.plans.trips import read_gold, read_valid_rows, to_gold

PAYMENT_TYPE = "payment_type"
TIP_AMOUNT = "tip_amount"
# Labels for the payment codes, starting at 1. Null and unrecognized codes map to "unknown".
PAYMENT_METHODS = ("card", "cash", "no_charge", "dispute")


def revenue_components(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Break down each month's mean amount by charge, with each charge's share and monthly change.

    Uses the same trips as the revenue mart. Deduplication takes the maximum of each charge, and
    null charges count as zero. The residual is reported as "unexplained", so a month's components
    sum to the mart's unrounded mean.
    """
    gold_rows = to_gold(
        read_valid_rows(
            spark, source, config.for_revenue(), TRIP_SCHEMA | METERED_CHARGES
        )
    )
    max_charges = (F.max(charge).alias(charge) for charge in METERED_CHARGES)
    trips = group_trips(gold_rows, [*TRIP_SCHEMA, MONTH]).agg(*max_charges)
    avg_charges = [F.avg(F.zeroifnull(charge)) for charge in METERED_CHARGES]
    component_map = F.map_from_arrays(
        F.lit([*METERED_CHARGES, "unexplained"]),
        F.array(*avg_charges, F.avg(AMOUNT) - sum(avg_charges)),
    )
    monthly_stats = trips.groupBy(MONTH).agg(
        F.avg(AMOUNT).alias("whole"), component_map.alias("components")
    )
    components = monthly_stats.select(
        MONTH, "whole", F.explode("components").alias("component", "avg_amount")
    )
    avg_amount = F.col("avg_amount")
    previous_avg = F.lag(avg_amount).over(
        Window.partitionBy("component").orderBy(MONTH)
    )
    return components.withColumns(
        {
            "amount_share": avg_amount / F.col("whole"),
            "amount_change": avg_amount - previous_avg,
        }
    ).drop("whole")


def tips_by_payment_method(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Aggregate the revenue fleet's amounts and tips by month and payment method.

    Meters record only tips paid by card, so a shift from cash to card raises the mean amount
    without any rider paying more. Payment type and tip are added to the Gold deduplication key.
    """
    schema = TRIP_SCHEMA | {PAYMENT_TYPE: "int", TIP_AMOUNT: "double"}
    payment_code = F.col(PAYMENT_TYPE)
    tip = F.zeroifnull(TIP_AMOUNT)
    payment_method = F.when(
        payment_code.between(1, len(PAYMENT_METHODS)),
        F.get(F.lit(list(PAYMENT_METHODS)), payment_code - 1),
    ).otherwise("unknown")
    trips = read_gold(spark, source, config.for_revenue(), schema)
    payment_stats = trips.groupBy(MONTH, payment_method.alias("payment_method")).agg(
        F.count("*").alias(TOTAL_TRIPS),
        F.count_if(tip > 0).alias("tipped_trips"),
        F.avg(tip).alias("avg_tip_amount"),
        F.avg(AMOUNT).alias("avg_total_amount"),
        F.avg(F.col(AMOUNT) - tip).alias("avg_untipped_amount"),
    )
    monthly_trip_count = F.sum(TOTAL_TRIPS).over(Window.partitionBy(MONTH))
    return payment_stats.withColumn(
        "trip_share", F.col(TOTAL_TRIPS) / monthly_trip_count
    )
