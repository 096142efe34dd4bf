"""Compute leave-one-out z-scores within peer groups."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.scales import clamp
from tripmart.operators.lookups import join_lookup
from tripmart.sources.workspace import broadcast_if_small, materialize_with_metrics


def with_peer_z_scores(
    df: DataFrame,
    peer_keys: Mapping[str, Sequence[str]],
    min_std_dev: float,
    max_peer_value: float = math.inf,
) -> DataFrame:
    """Add a peer group z-score, `<value>_z`, for each value column in `peer_keys`.

    `peer_keys` maps each value column to its grouping keys. Each row is excluded from its own peer
    statistics so that an outlier can't inflate the standard deviation it is scored against. Every
    group includes one pseudo-row with the global moments, which shrinks small groups toward them.
    Values are capped at `max_peer_value` in the peer statistics, but are scored uncapped.
    `df` is rescanned for each value column, so it should be materialized.
    """
    scored = df
    for value_col, keys in peer_keys.items():
        capped_value = clamp(F.col(value_col), -math.inf, max_peer_value)
        squared_value = capped_value * capped_value
        group_sums = df.groupBy(*keys).agg(
            F.count(capped_value).alias("n"),
            F.sum(capped_value).alias("total"),
            F.sum(squared_value).alias("squares"),
        )
        group_stats, metrics = materialize_with_metrics(
            group_sums,
            "peers",
            groups="count(*)",
            mean="coalesce(try_divide(sum(total), sum(n)), 0)",
            mean_square="coalesce(try_divide(sum(squares), sum(n)), 0)",
        )
        n = F.nullifzero("n")
        mean = (F.col("total") - capped_value + metrics["mean"]) / n
        variance = (
            F.col("squares") - squared_value + metrics["mean_square"]
        ) / n - mean * mean
        std_dev = F.sqrt(F.greatest(variance, F.lit(min_std_dev**2)) * (1 + 1 / n))
        scored = (
            join_lookup(
                scored, broadcast_if_small(group_stats, metrics["groups"]), keys
            )
            .withColumn(f"{value_col}_z", (F.col(value_col) - mean) / std_dev)
            .drop("n", "total", "squares")
        )
    return scored
