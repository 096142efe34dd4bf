"""Audits of zone lookup coverage and of data quality per dispatching base."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    DROPOFF_ZONE,
    FLEET,
    PICKUP_ZONE_SCHEMA,
    PICKUP,
    PICKUP_ZONE,
    ROUTE_SCHEMA,
    TIME_SCHEMA,
)
from tripmart.config import FOR_HIRE_FLEET, STANDARD, RunConfig
from tripmart.functions import clock
from tripmart.operators.rules import passes, silver_rules
from tripmart.plans.trips import read_valid_rows, read_rows
from tripmart.sources.zones import UNKNOWN_BOROUGH, ZONE_ID, read_zones

DISPATCHING_BASE = "dispatching_base_num"
# Intervals, in minutes, that bases are known to round timestamps to, coarsest first.
TIME_ROUNDING_STEPS = (15, 5, 1)
_ROUNDED_THRESHOLD_PERCENT = 90


def zone_lookup_coverage(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Count valid rows by zone lookup outcome, per fleet and trip end (pickup or dropoff).

    Rows are aggregated per zone before joining the lookup to avoid skew from high-volume zones.
    """
    zone_by_trip_end = F.create_map(
        F.lit("pickup"), PICKUP_ZONE, F.lit("dropoff"), DROPOFF_ZONE
    )
    zone_counts = (
        read_valid_rows(spark, source, config, TIME_SCHEMA | ROUTE_SCHEMA)
        .select(FLEET, F.explode(zone_by_trip_end).alias("trip_end", "zone"))
        .groupBy(FLEET, "trip_end", "zone")
        .agg(F.count("*").alias("rows"))
    )
    outcome = (
        F.when(F.isnull("zone"), "null_zone_rows")
        .when(F.isnull(ZONE_ID), "unlisted_rows")
        .when(F.col("borough") != UNKNOWN_BOROUGH, "placed_rows")
        .otherwise("placeholder_rows")
    )
    outcomes = ("null_zone_rows", "unlisted_rows", "placeholder_rows", "placed_rows")
    joined = zone_counts.join(
        read_zones(spark, source), F.col("zone") == F.col(ZONE_ID), "left"
    )
    return joined.groupBy(FLEET, "trip_end").agg(
        F.sum("rows").alias("passing_rows"),
        *(
            F.sum(F.when(outcome == o, F.col("rows")).otherwise(0)).alias(o)
            for o in outcomes
        ),
        F.count_if(outcome == "unlisted_rows").alias("unlisted_zones"),
    )


def for_hire_base_quality(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Report raw and valid row counts, missing zones and timestamp rounding per for-hire base.

    Silver deduplicates for-hire trips on timestamps alone, so rounding causes distinct trips to be
    merged. `clock_step_minutes` is the coarsest interval that at least 90% of a base's valid pickups
    align to, or null if there is none. Base codes are trimmed and uppercased before grouping.
    """
    files = config.for_fleets([FOR_HIRE_FLEET]).selected_files
    rows = read_rows(
        spark,
        source,
        files,
        {DISPATCHING_BASE: "string", **TIME_SCHEMA, **PICKUP_ZONE_SCHEMA},
    )
    is_valid = passes(silver_rules(config))
    valid_count = F.count_if(is_valid)
    offset_micros = clock.micros_since(config.start, PICKUP)
    step_candidates = []
    for minutes in TIME_ROUNDING_STEPS:
        aligned_count = F.count_if(
            is_valid & (offset_micros % (minutes * clock.MINUTE) == 0)
        )
        meets_threshold = (aligned_count > 0) & (
            aligned_count * 100 >= valid_count * _ROUNDED_THRESHOLD_PERCENT
        )
        step_candidates.append(F.when(meets_threshold, minutes))
    base_code = F.nullif(F.upper(F.trim(DISPATCHING_BASE)), F.lit(""))
    return rows.groupBy(base_code.alias("base_code")).agg(
        F.count("*").alias("raw_rows"),
        valid_count.alias("passing_rows"),
        F.count_if(is_valid & F.isnull(PICKUP_ZONE)).alias("rows_without_zone"),
        F.coalesce(*step_candidates).alias("clock_step_minutes"),
    )
