"""Exact percentiles for groups of any size, without sorting or collecting an entire group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.workspace import prepare_lookup_table, materialize

GROUP_SIZE = "group_size"
# Log-scale blocks have a relative width of 0.01%, so $1 to $1M spans about 130,000 blocks.
_BLOCKS_PER_LOG_UNIT = 10_000


def _block_index(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's size and exact percentiles, using the nearest-rank method.

    Rows are counted per value, then bucketed into narrow blocks. Cumulative block counts locate
    the block containing each percentile, and only that block's values are sorted.

    Keys must not be null. Null values are ignored.
    """
    values = df.select(*keys, value.alias("value")).filter(F.col("value").isNotNull())
    value_counts = materialize(
        values.groupBy(*keys, "value").agg(F.count("*").alias("n")), "histogram"
    )
    histogram = value_counts.withColumn("block", _block_index(F.col("value")))

    group_window = Window.partitionBy(*keys)
    block_counts = histogram.groupBy(*keys, "block").agg(F.sum("n").alias("n"))
    block_offsets = block_counts.withColumns(
        {
            GROUP_SIZE: F.sum("n").over(group_window),
            "before": F.sum("n").over(group_window.orderBy("block")) - F.col("n"),
        }
    ).withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
    target_rank = F.greatest(F.lit(1), F.expr(f"({GROUP_SIZE} * percent + 99) div 100"))
    target_blocks = (
        block_offsets.withColumn("place_in_block", target_rank - F.col("before"))
        .filter(F.col("place_in_block").between(1, F.col("n")))
        .drop("n", "before")
    )

    block_window = Window.partitionBy(*keys, "percent").orderBy("value")
    candidates = (
        histogram.join(
            prepare_lookup_table(target_blocks, "percentile-blocks"), [*keys, "block"]
        )
        .withColumn("reached", F.sum("n").over(block_window))
        .filter(F.col("reached") >= F.col("place_in_block"))
    )
    return candidates.groupBy(*keys, GROUP_SIZE).agg(
        *(
            F.min(F.when(F.col("percent") == percentile, F.col("value"))).alias(name)
            for name, percentile in percentiles.items()
        )
    )
