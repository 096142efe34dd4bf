"""Filters that prevent counterproductive predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Filter on an expensive column without recomputing it.

    Predicate pushdown inlines the column's expression into the filter, which doubles the work and
    can exceed JVM codegen size limits. Wrapping the column in `explode` blocks the pushdown.
    """
    return df.withColumn(column, F.explode(F.array(column))).filter(condition)
