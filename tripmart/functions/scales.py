"""Logarithmic bucketing and clamping for unbounded measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the logarithmic bucket index, or null if the value is not positive."""
    return F.floor(F.log2(value) * buckets_per_doubling)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
