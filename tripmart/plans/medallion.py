"""Run the full pipeline in one session: Bronze, Silver, Gold, both marts and both reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import TOTAL_TRIPS
from tripmart.config import STANDARD, RunConfig
from tripmart.plans.bronze import publish_bronze, read_published_bronze
from tripmart.plans.gold import publish_gold
from tripmart.plans.marts import Mart, both_marts, publish_computed_marts, union_marts
from tripmart.plans.reports import log_report, publish_report
from tripmart.plans.silver import publish_silver, publishing_layers
from tripmart.sources.files import FileLoadResult
from tripmart.sources.spines import fill_spine, create_local_table
from tripmart.sources.stacking import union
from tripmart.sources.views import mart_view, report_view

FEBRUARY_TO_APRIL = RunConfig(first_month=2, last_month=4, passenger_month=4)


@dataclass(frozen=True)
class MedallionRun:
    """The file load results and published tables of a pipeline run."""

    deliveries: list[FileLoadResult]
    bronze: dict[str, DataFrame]
    silver: DataFrame
    audit: DataFrame
    gold: DataFrame
    marts: dict[Mart, DataFrame]
    reports: dict[str, DataFrame]

    def inventory(self) -> DataFrame:
        """Return the row count and the number of trips covered for each layer and mart."""
        layers = {f"bronze_{fleet}": df for fleet, df in self.bronze.items()}
        layers |= {"silver_trips": self.silver, "gold_trips": self.gold}
        tables = {
            name: df.select(F.lit(1).alias(TOTAL_TRIPS)) for name, df in layers.items()
        }
        tables |= {mart.name: df for mart, df in self.marts.items()}
        union_df = union(
            df.select(F.lit(name).alias("table_name"), TOTAL_TRIPS)
            for name, df in tables.items()
        )
        counts_df = union_df.groupBy("table_name").agg(
            F.count("*").alias("row_count"), F.sum(TOTAL_TRIPS).alias("trips_covered")
        )
        spine_df = create_local_table(
            union_df.sparkSession, [(name,) for name in tables], "table_name string"
        )
        return fill_spine(spine_df, counts_df)


def run_medallion(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> MedallionRun:
    """Build and publish each layer from its upstream layer, replacing any previous run's output.

    Skipped files are logged and the run continues with the available fleets. Trips are cleaned
    once for the audit, both marts and both reports. The audit and reports are also logged. Each
    run persists one Silver table and releases the previous one. A failed run publishes nothing.
    """
    views = [
        view(mart.name)
        for mart in both_marts(config)
        for view in (mart_view, report_view)
    ]
    with publishing_layers(spark, config, views):
        load_results = publish_bronze(spark, source, config)
        silver_df, audit_df = publish_silver(spark, config)
        gold_df = publish_gold(spark)
        marts = publish_computed_marts(gold_df, config)
        reports = {mart.name: publish_report(spark, mart.name) for mart in marts}
    for name, report_df in reports.items():
        log_report(name, report_df)
    bronze_dfs = read_published_bronze(spark, config)
    return MedallionRun(
        load_results, bronze_dfs, silver_df, audit_df, gold_df, marts, reports
    )


def medallion_full_run(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Run the full pipeline and return row and trip counts for the published layers and marts."""
    return run_medallion(spark, source, config).inventory()


def configured_period_run(
    spark: SparkSession, source: str, config: RunConfig = FEBRUARY_TO_APRIL
) -> DataFrame:
    """Run the full pipeline for a custom reporting period and return both marts."""
    return union_marts(run_medallion(spark, source, config).marts)
