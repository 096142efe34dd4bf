"""Small spine and metadata tables, used to include keys that have no trips in a result."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.columns import DATE, FLEET, HOUR


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from `rows`, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_table(df: DataFrame) -> DataFrame:
    """Collect `df` into a local relation. Its size must be bounded by the calendar or fleets."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def build_fleet_spine(spark: SparkSession, fleets: Iterable[str]) -> DataFrame:
    return create_local_table(spark, [(fleet,) for fleet in fleets], f"{FLEET} string")


def build_hour_spine(spark: SparkSession) -> DataFrame:
    return spark.range(0, 24, 1, 1).select(F.col("id").cast("int").alias(HOUR))


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per date from `start` (inclusive) to `end` (exclusive)."""
    offsets_df = spark.range(0, (end - start).days, 1, 1)
    start_date = F.lit(start.isoformat()).cast("date")
    return offsets_df.select(
        F.date_add(start_date, F.col("id").cast("int")).alias(DATE)
    )


def build_date_hour_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    return build_date_spine(spark, start, end).withColumn(HOUR, hours)


def fill_spine(spine_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join metrics onto a spine and fill nulls with zero.

    `metrics_df` must be aggregated by the spine's keys, so that it is small enough to broadcast.
    """
    return spine_df.join(F.broadcast(metrics_df), spine_df.columns, "left").fillna(0)
