"""Audits of the rows dropped between the raw files and Gold."""

from itertools import accumulate
from operator import sub

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import AMOUNT, FLEET, REJECT_REASON
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import money
from tripmart.operators import cleaning
from tripmart.operators.rules import (
    GOLD_RULES,
    fails_rule,
    first_failed_rule,
    silver_rules,
)
from tripmart.plans.trips import read_rows, read_silver
from tripmart.sources.spines import fill_spine, build_fleet_spine

# Maps each cleaning stage after "raw" to the audit column that counts the rows it drops.
_STAGE_REJECT_REASONS = {
    "pickup_present": "null_pickup",
    "valid_year": "invalid_year",
    "valid_month": "invalid_month",
    "positive_duration": "invalid_duration",
    "deduplicated": "duplicates",
}
# Maps each flag column of the overlap table to the rule it tests.
_FLAG_RULES = {
    "fails_pickup": "null_pickup",
    "fails_year": "invalid_year",
    "fails_month": "invalid_month",
    "fails_duration": "invalid_duration",
    "fails_amount": "zero_amount",
    "fails_passengers": "no_passengers",
}


def quality_audit(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Count each fleet's raw rows by outcome: first failed rule, duplicate or retained."""
    rules = silver_rules(config)
    counts = cleaning.count_trips_and_rejects(
        read_rows(spark, source, config.selected_files), rules
    )
    return cleaning.audit(counts, rules, config.fleets)


def audit_log_lines(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Format the quality audit as ordered lines for the run log."""
    lines = cleaning.format_audit_lines(quality_audit(spark, source, config))
    return lines.orderBy("fleet_label", "line_no")


def stage_counts(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Return a per-fleet funnel of the row counts remaining after each cleaning stage."""
    remaining_counts = accumulate(
        map(F.col, ["raw_rows", *_STAGE_REJECT_REASONS.values()]), sub
    )
    stages = F.map_from_arrays(
        F.lit(["raw", *_STAGE_REJECT_REASONS]), F.array(*remaining_counts)
    )
    funnel = quality_audit(spark, source, config).select(
        FLEET, "raw_rows", F.posexplode(stages).alias("stage_no", "stage", "rows_left")
    )
    return funnel.withColumn(
        "share_of_raw", F.try_divide("rows_left", "raw_rows")
    ).drop("raw_rows")


def rule_overlap(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Count raw rows by combination of failed rules, rather than by first failure only."""
    rules = {**silver_rules(config), **GOLD_RULES}
    flags = [fails_rule(rules[rule]).alias(flag) for flag, rule in _FLAG_RULES.items()]
    rows = read_rows(spark, source, config.selected_files)
    return rows.groupBy(FLEET, *flags).agg(F.count("*").alias("row_count"))


def gold_exclusion_audit(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Summarize the Silver trips and paid revenue excluded from Gold, per fleet."""
    reason = F.col(REJECT_REASON)
    amount = F.col(AMOUNT)
    trips = (
        read_silver(spark, source, config)
        .withColumn(REJECT_REASON, first_failed_rule(GOLD_RULES))
        .withColumn(
            "paid_but_excluded", F.when(reason.isNotNull() & (amount > 0), amount)
        )
    )
    counts = trips.groupBy(FLEET).agg(
        F.count("*").alias("silver_rows"),
        *(F.count_if(reason == rule).alias(rule) for rule in GOLD_RULES),
        F.count_if(reason.isNull()).alias("gold_rows"),
        money.exact_sum("paid_but_excluded").alias("excluded_revenue"),
    )
    return fill_spine(build_fleet_spine(spark, config.fleets), counts)
