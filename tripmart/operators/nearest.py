"""As-of join on the nearest timestamp, without generating candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.stacking import union


def join_nearest(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: int,
) -> DataFrame:
    """Add `value_col` from the candidate with matching `keys` and the nearest `time_col`.

    Times must be non-negative bigints. The value is null if no candidate is within `tolerance`.
    Ties are broken by earliest time, then lowest value. A candidate can match multiple rows.

    Both inputs are unioned and sorted per key and time bucket of width `tolerance`, which spreads
    hot keys across buckets. Only a bucket's first and last candidates can match outside it, so they
    are replicated to the previous and next bucket respectively.
    """
    bucket = F.expr(f"{time_col} div {tolerance}").alias("slot")
    timestamp = F.col(time_col)
    candidates = candidates.groupBy(*keys, time_col).agg(
        F.min(value_col).alias(value_col)
    )
    candidates = candidates.select(
        *keys, bucket, F.struct(time_col, value_col).alias("offer")
    )
    boundary_candidates = F.array(
        F.struct((F.col("slot") - 1).alias("slot"), F.min("offer").alias("offer")),
        F.struct((F.col("slot") + 1).alias("slot"), F.max("offer").alias("offer")),
    )
    replicas = (
        candidates.groupBy(*keys, "slot")
        .agg(boundary_candidates.alias("edge"))
        .select(*keys, F.inline("edge"))
    )
    candidates = union([candidates, replicas]).withColumn(
        time_col, F.col("offer")[time_col]
    )

    bucket_window = Window.partitionBy(*keys, "slot")
    last_candidate = F.last("offer", ignorenulls=True)
    with_neighbours = union([df.select("*", bucket), candidates]).withColumns(
        {
            "earlier": last_candidate.over(bucket_window.orderBy(timestamp)),
            "later": last_candidate.over(bucket_window.orderBy(timestamp.desc())),
        }
    )
    earlier, later = F.col("earlier"), F.col("later")
    is_later_closer = earlier.isNull() | (
        later[time_col] - timestamp < timestamp - earlier[time_col]
    )
    nearest = F.when(is_later_closer, later).otherwise(earlier)
    matched_value = F.when(
        F.abs(nearest[time_col] - timestamp) <= tolerance, nearest[value_col]
    )
    return with_neighbours.filter(F.col("offer").isNull()).select(
        *df.columns, matched_value.alias(value_col)
    )
