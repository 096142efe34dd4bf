"""Data quality gate that a delivery must pass before downstream tables are built."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_MONTH, FILE_NAME, PICKUP
from tripmart.config import METERED_FLEETS, STANDARD, RunConfig
from tripmart.errors import QualityGateError
from tripmart.operators.rules import GOLD_RULES, Rules, fails_rule, silver_rules
from tripmart.plans.trips import read_rows_by_file
from tripmart.sources.spines import create_local_table

# Maximum fraction of a file's rows that may fail each check.
MAX_FAILURE_RATES = {
    "has_pickup": 0.01,
    "in_file_month": 0.05,
    "has_duration": 0.05,
    "has_amount": 0.05,
    "has_passengers": 0.10,
}
_METERED_CHECKS = ("has_amount", "has_passengers")


def _build_check_conditions(config: RunConfig) -> Rules:
    rules = silver_rules(config)
    return {
        "has_pickup": rules["null_pickup"],
        "in_file_month": f"{rules['invalid_year']} AND month({PICKUP}) = {FILE_MONTH}",
        "has_duration": rules["invalid_duration"],
        "has_amount": GOLD_RULES["zero_amount"],
        "has_passengers": GOLD_RULES["no_passengers"],
    }


def delivery_quality_gate(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    limits: Mapping[str, float] = MAX_FAILURE_RATES,
) -> DataFrame:
    """Compare each selected file's failure rate with the threshold for each check.

    Cleaning drops any number of invalid rows, so a corrupt file would otherwise look like a
    low-volume month. Missing, unreadable or empty files fail every check. Trip rows are not
    shuffled.
    """
    conditions = _build_check_conditions(config)
    failure_counts = F.map_from_arrays(
        F.lit(list(limits)),
        F.array([F.count_if(fails_rule(conditions[check])) for check in limits]),
    )
    rows = read_rows_by_file(spark, source, config.selected_files)
    file_stats = rows.groupBy(FILE_NAME).agg(
        F.count("*").alias("row_count"), failure_counts.alias("failing")
    )
    checks = create_local_table(
        spark,
        [
            (file.name, check, limit)
            for file in config.selected_files
            for check, limit in limits.items()
            if file.fleet in METERED_FLEETS or check not in _METERED_CHECKS
        ],
        f"{FILE_NAME} string, check_name string, max_share double",
    )
    failing_rows = F.col("failing")[F.col("check_name")]
    failure_rate = failing_rows / F.col("row_count")
    # Small enough to broadcast: one row per file.
    return checks.join(F.broadcast(file_stats), FILE_NAME, "left").select(
        FILE_NAME,
        "check_name",
        F.zeroifnull("row_count").alias("row_count"),
        F.zeroifnull(failing_rows).alias("failing_rows"),
        failure_rate.alias("failing_share"),
        "max_share",
        F.coalesce(failure_rate <= F.col("max_share"), F.lit(False)).alias("passed"),
    )


def enforce_quality_gate(check_results: DataFrame) -> None:
    """Raise `QualityGateError` if any check in a `delivery_quality_gate` result failed."""
    failures = [
        f"{check[FILE_NAME]} {check.check_name}: {check.failing_rows} of {check.row_count} rows"
        for check in sorted(check_results.filter("NOT passed").collect())
    ]
    if failures:
        raise QualityGateError(
            "the delivery fails its quality gate. " + "; ".join(failures)
        )
