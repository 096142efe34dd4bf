"""Profile raw columns to inspect nulls, invalid values and ranges before defining quality rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from tripmart.columns import FILE_NAME
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.casts import safe_cast, finite_or_null
from tripmart.functions.names import quote_identifier
from tripmart.sources.files import filter_loaded, open_files
from tripmart.sources.spines import create_local_table
from tripmart.sources.stacking import TIME_TYPES, union

_COUNT_COLUMNS = ["row_count", "null_count", "unusable_count", "distinct_count"]
# Each value is stored in the field for its type. Distinct large integers would collide as doubles.
_VALUE_FIELD_TYPES = {
    "whole": "bigint",
    "fraction": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}


def column_profile(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Profile each column of each selected file: null, unusable and distinct counts, min and max.

    NaN, infinities and blank strings count as unusable. Each file is read once and aggregated by
    column and value, which reduces most columns before the shuffle. All statistics are derived
    from these value counts.
    """
    column_metadata, unpivoted_dfs = [], []
    for delivery in filter_loaded(open_files(spark, source, config.selected_files)):
        fields = dict(enumerate(delivery.rows.schema, start=len(column_metadata)))
        column_metadata += [
            (column_id, delivery.file.name, field.name)
            for column_id, field in fields.items()
        ]
        structs_sql = ", ".join(
            _build_value_struct(column_id, field) for column_id, field in fields.items()
        )
        unpivoted_dfs.append(delivery.rows.selectExpr(f"inline(array({structs_sql}))"))
    value_counts_df = (
        union(unpivoted_dfs)
        .groupBy("column_id", *_VALUE_FIELD_TYPES)
        .agg(F.count("*").alias("n"))
    )
    columns_df = create_local_table(
        spark, column_metadata, f"column_id int, {FILE_NAME} string, column_name string"
    )
    # The statistics have one row per column, so they are small enough to broadcast.
    profile_df = columns_df.join(
        F.broadcast(_aggregate_column_stats(value_counts_df)), "column_id", "left"
    )
    return profile_df.drop("column_id").fillna(0, _COUNT_COLUMNS)


def _build_value_struct(column_id: int, field: StructField) -> str:
    """Build a SQL struct of the column ID and value fields, populating only the matching type."""
    column_sql = quote_identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        populated_field = {"whole": column_sql}
    elif isinstance(data_type, NumericType):
        populated_field = {"fraction": column_sql}
    elif isinstance(data_type, TIME_TYPES):
        populated_field = {"moment": safe_cast(column_sql, data_type, "timestamp_ntz")}
    else:
        populated_field = {"text": column_sql}
    values = dict.fromkeys(_VALUE_FIELD_TYPES, "NULL") | populated_field
    field_exprs = [
        f"CAST({values[name]} AS {sql_type}) AS {name}"
        for name, sql_type in _VALUE_FIELD_TYPES.items()
    ]
    return f"struct({column_id} AS column_id, {', '.join(field_exprs)})"


def _aggregate_column_stats(value_counts_df: DataFrame) -> DataFrame:
    numeric_value = F.expr(f"coalesce(double(whole), {finite_or_null('fraction')})")
    is_null = F.expr(" AND ".join(f"{name} IS NULL" for name in _VALUE_FIELD_TYPES))
    is_usable = numeric_value.isNotNull() | F.expr(
        "moment IS NOT NULL OR (trim(text) <> '') IS TRUE"
    )
    return value_counts_df.groupBy("column_id").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(is_null, F.col("n"))).alias("null_count"),
        F.sum(F.when(~is_null & ~is_usable, F.col("n"))).alias("unusable_count"),
        F.count_if(is_usable).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("moment").alias("min_time"),
        F.max("moment").alias("max_time"),
        F.max(F.length("text")).alias("max_length"),
    )
