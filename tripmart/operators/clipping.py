"""Sigma clipping: iteratively remove outliers until convergence."""

import math
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.spines import create_local_table
from tripmart.sources.workspace import materialize

_NUM_BLOCKS = 2**14
# Bounds are inclusive. This tolerance stops rounding errors from clipping boundary values.
_TOLERANCE = 1e-10
# Moments lose precision when the values span only a small fraction of the scaling range.
_MIN_FILL_RATIO = 1 / 16


@dataclass
class _ClipBounds:
    """A group's retained value range, original row count and number of clipping passes."""

    low: float
    high: float
    total: int
    passes: int = 0


def clip_outliers(
    df: DataFrame, key: str, value_col: str, num_sigmas: float = 3
) -> DataFrame:
    """Return `total` and `kept` row counts, clipped `mean` and `std_dev`, and `passes` per key.

    Each pass removes values more than `num_sigmas` population standard deviations from the mean of
    the remaining values, so these always form a contiguous range. The input is scanned once to
    count rows per value. Spark aggregates the counts into a fixed number of blocks per range, and
    passes run on the driver until a bound splits a block and the narrower range is re-aggregated.

    All blocks are collected to the driver, so `key` must have low, fixed cardinality (e.g. month).
    """
    histogram = materialize(
        df.groupBy(key, value_col).agg(F.count("*").alias("n")), "histogram"
    )
    group_stats = (
        histogram.groupBy(key)
        .agg(F.min(value_col), F.max(value_col), F.sum("n"))
        .collect()
    )
    bounds_by_group = {group: _ClipBounds(*stats) for group, *stats in group_stats}

    n, scaled = F.col("n"), F.col("scaled")
    row_count = F.sum(n)
    sum_values = F.sum(n * scaled)
    sum_squares = F.sum(n * scaled * scaled)
    unconverged = bounds_by_group
    while unconverged:
        blocks = (
            _filter_and_scale(histogram, key, value_col, unconverged)
            .groupBy(key, F.floor(scaled * _NUM_BLOCKS))
            .agg(row_count, sum_values, sum_squares, F.min(value_col), F.max(value_col))
            .toDF(
                key, "block", "n", "first_moment", "second_moment", "least", "greatest"
            )
        )
        unconverged = {
            group: bounds_by_group[group]
            for group, group_blocks in blocks.toArrow().to_pandas().groupby(key)
            if not _narrow_bounds(bounds_by_group[group], group_blocks, num_sigmas)
        }

    width = F.col("high") - F.col("low")
    variance = F.greatest(
        F.lit(0.0), sum_squares / row_count - (sum_values / row_count) ** 2
    )
    inliers = _filter_and_scale(histogram, key, value_col, bounds_by_group).groupBy(
        key, "total", "passes", "low", "high"
    )
    return inliers.agg(
        row_count.alias("kept"),
        (F.col("low") + width * (sum_values / row_count)).alias("mean"),
        (width * F.sqrt(variance)).alias("std_dev"),
    ).drop("low", "high")


def _filter_and_scale(
    histogram: DataFrame, key: str, value_col: str, bounds_by_group: dict
) -> DataFrame:
    """Filter to each group's bounds and add values `scaled` to [0, 1] so squares can't overflow."""
    bounds_table = create_local_table(
        histogram.sparkSession,
        [(group, *astuple(bounds)) for group, bounds in bounds_by_group.items()],
        f"{key} {dict(histogram.dtypes)[key]}, low double, high double, total bigint, passes int",
    )
    low, high = F.col("low"), F.col("high")
    inliers = histogram.join(F.broadcast(bounds_table), key).where(
        F.col(value_col).between(low, high)
    )
    return inliers.withColumn(
        "scaled", F.zeroifnull(F.try_divide(F.col(value_col) - low, high - low))
    )


def _narrow_bounds(
    bounds: _ClipBounds, blocks: pd.DataFrame, num_sigmas: float
) -> bool:
    """Narrow `bounds` in place as far as the block statistics allow. Return True if converged."""
    origin = bounds.low
    width = bounds.high - bounds.low
    while True:
        min_value = float(blocks.least.min())
        max_value = float(blocks.greatest.max())
        splits_block = min_value < bounds.low or max_value > bounds.high
        bounds.low, bounds.high = max(bounds.low, min_value), min(
            bounds.high, max_value
        )
        if splits_block or max_value - min_value < width * _MIN_FILL_RATIO:
            return False
        scaled_mean = float(blocks.first_moment.sum() / blocks.n.sum())
        variance = max(
            0.0, blocks.second_moment.sum() / blocks.n.sum() - scaled_mean**2
        )
        mean = origin + width * scaled_mean
        threshold = width * math.sqrt(variance) * (
            num_sigmas + _TOLERANCE
        ) + 8 * math.ulp(mean)
        if mean - threshold <= min_value and max_value <= mean + threshold:
            return True
        bounds.low, bounds.high = max(min_value, mean - threshold), min(
            max_value, mean + threshold
        )
        bounds.passes += 1
        blocks = blocks[(blocks.greatest >= bounds.low) & (blocks.least <= bounds.high)]
