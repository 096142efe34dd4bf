"""The two marts: mean amount per month for one fleet, and mean passengers per hour in one month."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.columns import AMOUNT, FLEET, HOUR, MONTH, PASSENGERS, TOTAL_TRIPS
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import money
from tripmart.plans.trips import read_gold
from tripmart.sources.spines import collect_to_local_table, create_local_table
from tripmart.sources.stacking import union
from tripmart.sources.views import mart_view, publish

REVENUE = "monthly_revenue"
OCCUPANCY = "hourly_passengers"
TOTAL = "measure_total"


@dataclass(frozen=True)
class Mart:
    """A mart definition: rounded mean of `measure` and trip count per `bucket` for a Gold slice."""

    name: str
    bucket: str
    measure: str
    slice_column: str
    slice_value: str | int

    @property
    def mean(self) -> str:
        return f"avg_{self.measure}"

    def covers(self) -> Column:
        return F.col(self.slice_column) == self.slice_value

    def totals(self, gold_df: DataFrame) -> DataFrame:
        """Compute exact sums and counts per bucket, which can be updated incrementally."""
        grouped = gold_df.filter(self.covers()).groupBy(self.bucket)
        return grouped.agg(
            money.partial_sum(self.measure).alias(TOTAL),
            F.count("*").alias(TOTAL_TRIPS),
        )

    def with_mean(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            self.mean, money.mean_from_partial_sum(TOTAL, TOTAL_TRIPS)
        )

    def figures(self, df: DataFrame) -> DataFrame:
        """Select the mart's three output columns, ordered by bucket."""
        return df.select(self.bucket, self.mean, TOTAL_TRIPS).orderBy(self.bucket)

    def build(self, gold_df: DataFrame) -> DataFrame:
        return self.figures(self.with_mean(self.totals(gold_df)))

    def publish(self, gold_df: DataFrame) -> DataFrame:
        return publish(self.build(gold_df), mart_view(self.name))


def revenue_mart(config: RunConfig = STANDARD) -> Mart:
    return Mart(REVENUE, MONTH, AMOUNT, FLEET, config.revenue_fleet)


def passenger_mart(config: RunConfig = STANDARD) -> Mart:
    return Mart(OCCUPANCY, HOUR, PASSENGERS, MONTH, config.passenger_month)


def both_marts(config: RunConfig = STANDARD) -> tuple[Mart, Mart]:
    return revenue_mart(config), passenger_mart(config)


def whole_mart_window() -> WindowSpec:
    """Return an unpartitioned window, which is safe as a mart has at most 12 months or 24 hours."""
    return Window.partitionBy()


def union_marts(mart_dfs: dict[Mart, DataFrame]) -> DataFrame:
    """Union computed marts into one table with columns mart, bucket, avg_value and total_trips."""
    return union(
        df.select(
            F.lit(mart.name).alias("mart"),
            F.col(mart.bucket).alias("bucket"),
            F.col(mart.mean).alias("avg_value"),
            TOTAL_TRIPS,
        )
        for mart, df in mart_dfs.items()
    )


def publish_computed_marts(
    gold_df: DataFrame, config: RunConfig
) -> dict[Mart, DataFrame]:
    """Eagerly compute and publish both marts from Gold, so that readers do not rescan the trips."""
    mart_dfs = {
        mart: collect_to_local_table(mart.with_mean(mart.totals(gold_df)))
        for mart in both_marts(config)
    }
    return {
        mart: publish(mart.figures(df), mart_view(mart.name))
        for mart, df in mart_dfs.items()
    }


def explode_by_mart(trips_df: DataFrame, config: RunConfig) -> DataFrame:
    """Explode each trip into one row per matching mart, adding `mart`, `bucket` and `value`.

    This lets one aggregation compute both marts in a single pass over the trips.
    """
    entries = [
        F.when(
            mart.covers(),
            F.struct(
                F.lit(mart.name).alias("mart"),
                F.col(mart.bucket).alias("bucket"),
                F.col(mart.measure).cast("double").alias("value"),
            ),
        )
        for mart in both_marts(config)
    ]
    return trips_df.select("*", F.inline(F.array(entries))).filter(
        F.col("mart").isNotNull()
    )


def compute_mart_means(gold_df: DataFrame, config: RunConfig) -> DataFrame:
    """Compute both marts in a single pass, with the same columns as `union_marts`."""
    grouped = explode_by_mart(gold_df, config).groupBy("mart", "bucket")
    return grouped.agg(
        money.exact_mean("value").alias("avg_value"), F.count("*").alias(TOTAL_TRIPS)
    )


def export_marts(
    gold_df: DataFrame, config: RunConfig = STANDARD
) -> dict[str, pa.Table]:
    """Return each mart as an Arrow table ordered by bucket. Collects at most 12 + 24 rows."""
    arrow_table = compute_mart_means(gold_df, config).toArrow().sort_by("bucket")
    return {
        mart.name: arrow_table.filter(pc.field("mart") == mart.name)
        .drop_columns("mart")
        .rename_columns([mart.bucket, mart.mean, TOTAL_TRIPS])
        for mart in both_marts(config)
    }


def monthly_revenue(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish and return the revenue fleet's mean amount paid per trip in each month."""
    return revenue_mart(config).publish(read_gold(spark, source, config.for_revenue()))


def hourly_passengers(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish and return the mean passengers per trip by hour for `config.passenger_month`."""
    return passenger_mart(config).publish(read_gold(spark, source, config))


def mart_export(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Export both marts and return their rows, numbered in export order."""
    exported = export_marts(read_gold(spark, source, config.for_metered()), config)
    rows = [
        (name, row_no, *row.values())
        for name, table in exported.items()
        for row_no, row in enumerate(table.to_pylist(), start=1)
    ]
    ddl = f"mart string, row_no int, bucket int, avg_value double, {TOTAL_TRIPS} bigint"
    return create_local_table(spark, rows, ddl)
