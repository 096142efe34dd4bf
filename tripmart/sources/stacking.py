"""Union DataFrames by name, handling schema drift in column presence, order, case and type."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.casts import safe_cast
from tripmart.functions.names import quote_identifier

_INTEGRAL_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def resolve_common_type(types: Iterable[DataType]) -> DataType:
    """Return the common supertype: the widest within a type family, or string across families."""
    distinct_types = set(types) - {NullType()} or {NullType()}
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if all(dtype in _INTEGRAL_TYPES for dtype in distinct_types):
        return max(distinct_types, key=_INTEGRAL_TYPES.index)
    if all(isinstance(dtype, NumericType) for dtype in distinct_types):
        return DoubleType()
    if all(isinstance(dtype, TIME_TYPES) for dtype in distinct_types):
        return TimestampNTZType()
    return StringType()


def resolve_union_types(schemas: Iterable[StructType]) -> dict[str, DataType]:
    """Map each lowercase column name to its common type, in order of first appearance."""
    types_by_column = defaultdict(list)
    for schema in schemas:
        for field in schema:
            types_by_column[field.name.lower()].append(field.dataType)
    return {name: resolve_common_type(types) for name, types in types_by_column.items()}


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames using the schema from `resolve_union_types`.

    Names and types are resolved explicitly because Spark's coercion depends on session settings:
    in ANSI mode it would cast strings to numbers and fail on the first invalid value.
    """
    target_types = resolve_union_types(df.schema for df in dfs)
    return union(_widen_columns(df, target_types) for df in dfs)


def _widen_columns(df: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        name: F.expr(_cast_sql(quote_identifier(name), dtype, target_types[name]))
        for name, dtype in source_types.items()
        if dtype != target_types[name]
    }
    if list(source_types) != df.columns:
        df = df.toDF(*source_types)
    return df.withColumns(casts) if casts else df


def _cast_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    if isinstance(source_type, TIME_TYPES):
        expr = safe_cast(expr, source_type, "timestamp_ntz")
    return f"CAST({expr} AS {target_type.simpleString()})"
