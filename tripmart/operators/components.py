"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.workspace import (
    materialize,
    materialize_with_count,
    temporary_tables,
)


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by a representative node.

    `edges` has bigint endpoints `left` and `right`, and non-null `keys` identify separate graphs.
    Each iteration merges every node into the minimum of its neighbourhood under a new random
    ordering. The graph shrinks geometrically, so a path of n nodes takes about log n iterations,
    and a large component is never concentrated on a single join key.
    """
    with temporary_tables() as scope:
        return scope.keep(materialize(_label_components(edges, keys), "components"))


def _label_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    edges, edge_count = materialize_with_count(edges, "edges")
    merge_steps = [_choose_merge_targets(edges, keys, seed=0)]
    while edge_count:
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, merge_steps[-1], keys), "edges"
        )
        if edge_count:
            merge_steps.append(
                _choose_merge_targets(edges, keys, seed=len(merge_steps))
            )

    labels = merge_steps.pop()
    for step in reversed(merge_steps):
        target_labels = labels.selectExpr(*keys, "node AS target", "target AS last")
        labels = step.join(target_labels, [*keys, "target"], "left").select(
            *keys, "node", F.coalesce("last", "target").alias("target")
        )
    return labels.withColumnRenamed("target", "component")


def _choose_merge_targets(
    edges: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Choose the `target` each `node` merges into. The hash is one-to-one, so there are no ties.

    The result is materialized because Spark's skew join handling, needed for high-degree nodes,
    only applies to a join of two plain tables.
    """
    endpoints = F.array("left", "right")
    neighbours = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "other", F.explode(endpoints)
    )
    target = F.min_by("other", F.xxhash64(F.lit(seed), "other"))
    return materialize(
        neighbours.groupBy(*keys, "node").agg(target.alias("target")), "targets"
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("left", "right"):
        endpoint_targets = targets.withColumnsRenamed(
            {"node": endpoint, "target": f"{endpoint}_to"}
        )
        edges = edges.join(endpoint_targets, [*keys, endpoint])
    left, right = F.col("left_to"), F.col("right_to")
    return (
        edges.filter(left != right)
        .select(
            *keys,
            F.least(left, right).alias("left"),
            F.greatest(left, right).alias("right"),
        )
        .distinct()
    )
