"""Report schema differences between source layouts and schema drift across months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_NAME, FLEET, TRIP_SCHEMA, VENDOR
from tripmart.config import STANDARD, RunConfig
from tripmart.operators.rules import passes, silver_rules
from tripmart.sources.files import filter_loaded, open_files, list_existing_files
from tripmart.sources.layouts import conform, detect_layout, source_fields
from tripmart.sources.spines import create_local_table
from tripmart.sources.stacking import resolve_union_types, union

_LAYOUT_REPORT_SCHEMA = "source_name string, layout string, filled_columns int, passing_rows bigint, vendor_rows bigint"


def describe_layouts(
    sources: Mapping[str, DataFrame], config: RunConfig = STANDARD
) -> DataFrame:
    """Report the detected layout, missing column count and valid row count of each source.

    A source with no recognised pickup column is reported as "unknown", with null counts.
    """
    is_valid = passes(silver_rules(config))

    def describe_source(source_name: str, raw_df: DataFrame) -> DataFrame:
        layout = detect_layout(raw_df.columns)
        if layout is None:
            unknown_row = (source_name, "unknown", None, None, None)
            return create_local_table(
                raw_df.sparkSession, [unknown_row], _LAYOUT_REPORT_SCHEMA
            )
        missing_cols = [
            column for column in TRIP_SCHEMA if not source_fields(raw_df.schema, column)
        ]
        valid_df = conform(raw_df, source_name).filter(is_valid)
        return valid_df.select(
            F.lit(source_name).alias("source_name"),
            F.lit(layout).alias("layout"),
            F.lit(len(missing_cols)).alias("filled_columns"),
            F.count("*").alias("passing_rows"),
            F.count(VENDOR).alias("vendor_rows"),
        )

    return union(
        describe_source(source_name, raw_df) for source_name, raw_df in sources.items()
    )


def schema_drift_report(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compare each delivered file with its fleet's merged schema, reading only Parquet footers."""
    files = list_existing_files(spark, source, config.candidate_files)
    schemas = {
        d.file: d.rows.schema for d in filter_loaded(open_files(spark, source, files))
    }
    rows = []
    for file, schema in schemas.items():
        merged_types = resolve_union_types(
            s for other, s in schemas.items() if other.fleet == file.fleet
        )
        file_fields = {
            f.name.lower(): (position, f.dataType.simpleString())
            for position, f in enumerate(schema, 1)
        }
        rows += [
            (
                file.name,
                file.fleet,
                name,
                *file_fields.get(name, (None, None)),
                data_type.simpleString(),
            )
            for name, data_type in merged_types.items()
        ]
    columns_df = create_local_table(
        spark,
        rows,
        f"{FILE_NAME} string, {FLEET} string, column_name string, column_no int, "
        "file_type string, bronze_type string",
    )
    drift = (
        F.when(F.col("file_type").isNull(), "absent")
        .when(F.col("file_type") != F.col("bronze_type"), "widened")
        .otherwise("none")
    )
    return columns_df.withColumn("drift", drift)
