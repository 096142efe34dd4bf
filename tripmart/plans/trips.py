"""Lazy DataFrames for each layer, for jobs that read trips without publishing or persisting them.

Nothing is cached, so predicate pushdown and column pruning apply: a job reads only the columns it
uses, and fleets excluded by its filters are pruned from the plan.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.columns import (
    FILE_MONTH,
    FILE_NAME,
    FLEET,
    HOLDING_FILES,
    HOUR,
    MONTH,
    PICKUP,
    TRIP_SCHEMA,
    Schema,
)
from tripmart.config import MonthlyFile, RunConfig
from tripmart.operators.cleaning import clean, group_trips
from tripmart.operators.rules import GOLD_RULES, passes, silver_rules
from tripmart.sources.files import FileLoadResult, filter_loaded, open_files
from tripmart.sources.layouts import conform, source_fields
from tripmart.sources.stacking import union


def read_rows(
    spark: SparkSession,
    source: str,
    files: Sequence[MonthlyFile],
    schema: Schema = TRIP_SCHEMA,
) -> DataFrame:
    """Read and conform all raw rows. A fleet's files share a scan if the required fields match."""
    scan_paths = defaultdict(list)
    for result in filter_loaded(open_files(spark, source, files)):
        for scan in result.scans:
            fields = tuple(
                f for name in schema for f in source_fields(scan.rows.schema, name)
            )
            scan_paths[result.file.fleet, fields].extend(scan.paths)
    return union(
        conform(
            spark.read.schema(StructType(list(fields))).parquet(*paths), fleet, schema
        )
        for (fleet, fields), paths in scan_paths.items()
    )


def read_rows_by_file(
    spark: SparkSession,
    source: str,
    files: Sequence[MonthlyFile],
    schema: Schema = TRIP_SCHEMA,
) -> DataFrame:
    """Read and conform all raw rows, adding the source file's name and month."""
    return union_with_file_metadata(open_files(spark, source, files), schema)


def union_with_file_metadata(
    load_results: Iterable[FileLoadResult], schema: Schema = TRIP_SCHEMA
) -> DataFrame:
    return union(
        conform(result.rows, result.file.fleet, schema).withColumns(
            {FILE_NAME: F.lit(result.file.name), FILE_MONTH: F.lit(result.file.month)}
        )
        for result in filter_loaded(load_results)
    )


def file_bit() -> Column:
    """Return the bit for a row's source file. `bit_or` combines these into a compact bitmask."""
    return F.call_function("shiftleft", F.lit(1), F.col(FILE_MONTH))


def clean_trips_with_lineage(df: DataFrame, config: RunConfig) -> DataFrame:
    """Build Silver trips with the `holding_files` lineage mask. Requires a `file_month` column."""
    grouped = group_trips(
        df.filter(passes(silver_rules(config))), [*TRIP_SCHEMA, FLEET]
    )
    return with_month(grouped.agg(F.bit_or(file_bit()).alias(HOLDING_FILES)))


def with_month(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn(MONTH, F.month(PICKUP))


def with_hour(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn(HOUR, F.hour(PICKUP))


def filter_by_month(trips_df: DataFrame, month: int) -> DataFrame:
    return trips_df.filter(F.col(MONTH) == month)


def to_gold(silver_df: DataFrame) -> DataFrame:
    """Filter to trips with a positive amount and passenger count, and add the pickup hour."""
    return with_hour(silver_df.filter(passes(GOLD_RULES)))


def read_valid_rows(
    spark: SparkSession, source: str, config: RunConfig, schema: Schema = TRIP_SCHEMA
) -> DataFrame:
    """Read rows that pass the quality rules, including duplicates, and add the pickup month."""
    df = read_rows(spark, source, config.selected_files, schema)
    return with_month(df.filter(passes(silver_rules(config))))


def read_silver(
    spark: SparkSession, source: str, config: RunConfig, schema: Schema = TRIP_SCHEMA
) -> DataFrame:
    """Read each fleet's valid trips, deduplicated on the columns of `schema`."""
    df = read_rows(spark, source, config.selected_files, schema)
    return with_month(clean(df, silver_rules(config)))


def read_gold(
    spark: SparkSession, source: str, config: RunConfig, schema: Schema = TRIP_SCHEMA
) -> DataFrame:
    return to_gold(read_silver(spark, source, config, schema))
