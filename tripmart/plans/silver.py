"""Silver layer: one typed, cleaned and deduplicated table for all fleets, plus a cleaning audit."""

import logging
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_NAME, FLEET, MONTH
from tripmart.config import STANDARD, RunConfig
from tripmart.operators import cleaning
from tripmart.operators.rules import silver_rules
from tripmart.plans.bronze import (
    build_file_status,
    publish_bronze,
    read_published_bronze,
)
from tripmart.plans.trips import to_gold, with_month
from tripmart.sources.files import naming_damaged_files
from tripmart.sources.layouts import conform
from tripmart.sources.stacking import union
from tripmart.sources.views import (
    AUDIT_VIEW,
    GOLD_VIEW,
    SILVER_VIEW,
    all_or_nothing,
    bronze_view,
    is_published,
    publish,
)
from tripmart.sources.workspace import materialize

log = logging.getLogger(__name__)


def conform_fleets(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    return union(conform(df, fleet) for fleet, df in bronze_tables.items())


def to_silver(bronze_tables: Mapping[str, DataFrame], config: RunConfig) -> DataFrame:
    return with_month(
        cleaning.clean(conform_fleets(bronze_tables), silver_rules(config))
    )


def publish_lazy_silver(spark: SparkSession, config: RunConfig = STANDARD) -> DataFrame:
    """Publish Silver as a lazy view over Bronze, which is cheapest for a single consumer."""
    spark.catalog.dropTempView(AUDIT_VIEW)
    return _replace_silver(to_silver(read_published_bronze(spark, config), config))


def publish_silver(
    spark: SparkSession, config: RunConfig = STANDARD
) -> tuple[DataFrame, DataFrame]:
    """Clean the published Bronze tables, then publish and return Silver and its audit.

    Raw rows are scanned and shuffled once. Silver is materialized, partitioned by fleet and month.
    Audit metrics are observed during that write, so no intermediate data is persisted. The previous
    Silver is released, which invalidates DataFrames derived from it. The audit is also logged.
    """
    bronze_tables = read_published_bronze(spark, config)
    rules = silver_rules(config)
    observation = Observation()
    counted_df = cleaning.count_trips_and_rejects(conform_fleets(bronze_tables), rules)
    counted_df = cleaning.observe_audit(counted_df, observation, rules, bronze_tables)
    with naming_damaged_files():
        materialized_df = materialize(
            with_month(cleaning.select_clean_trips(counted_df)),
            "silver",
            (FLEET, MONTH),
        )
    silver_df = _replace_silver(materialized_df, owned=True)
    audit_df = publish(
        cleaning.build_audit_table(spark, observation, rules, bronze_tables), AUDIT_VIEW
    )
    log_audit(audit_df)
    return silver_df, audit_df


def publishing_layers(
    spark: SparkSession, config: RunConfig, extra_views: Iterable[str] = ()
) -> AbstractContextManager[None]:
    """Return a context manager that rolls back to the previous layer views on failure."""
    views = [
        *map(bronze_view, config.fleets),
        SILVER_VIEW,
        AUDIT_VIEW,
        GOLD_VIEW,
        *extra_views,
    ]
    return all_or_nothing(spark, views)


def _replace_silver(silver_df: DataFrame, owned: bool = False) -> DataFrame:
    """Replace the Silver view and refresh any Gold view so it does not read the released Silver."""
    published_df = publish(silver_df, SILVER_VIEW, owned)
    if is_published(silver_df.sparkSession, GOLD_VIEW):
        publish(to_gold(published_df), GOLD_VIEW)
    return published_df


def log_audit(audit_df: DataFrame) -> None:
    """Log the seven audit metrics for each fleet."""
    if log.isEnabledFor(logging.INFO):
        for row in sorted(cleaning.format_audit_lines(audit_df).collect()):
            log.info("%-6s %-16s %15s", row.fleet_label, row.metric, row.count_label)


def silver_trips(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish Bronze, then Silver and its audit, and return the Silver trips."""
    with publishing_layers(spark, config):
        publish_bronze(spark, source, config)
        silver_df, _ = publish_silver(spark, config)
    return silver_df


def delivery_report(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Ingest and clean the readable source files, and report the load status of each file.

    `fleet_silver_rows` is null for a fleet with no loaded files, and 0 for an empty fleet.
    """
    status_df = build_file_status(spark, publish_bronze(spark, source, config))
    _, audit_df = publish_silver(spark, config)
    # The audit has one row per fleet, so it is safe to broadcast.
    return status_df.join(F.broadcast(audit_df), FLEET, "left").select(
        FILE_NAME,
        FLEET,
        "status",
        "row_count",
        F.col("clean_rows").alias("fleet_silver_rows"),
    )
