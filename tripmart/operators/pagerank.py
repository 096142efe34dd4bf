"""PageRank on a weighted graph, by power iteration over DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.stacking import union
from tripmart.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    temporary_tables,
)

_CHECKPOINT_INTERVAL = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its `weight_out`, `weight_in` and PageRank `score`. Scores sum to 1.

    `edges` has one row per `source` and `target`, with a positive `weight`. The random walk follows
    an edge with probability `damping`. Otherwise, or at a dangling node, it teleports to any node.

    A node's score is proportional to its visits times its expected visit length, which is derived
    from its self-loop. Teleportation is uniform, so visits = 1 + (visits from other nodes), and
    each iteration is one join and one aggregation. Iteration stops when the relative change in
    every node's visits is at most `tolerance`.
    """
    with temporary_tables() as scope:
        return scope.keep(
            materialize(_compute_scores(edges, damping, tolerance), "page-rank")
        )


def _compute_scores(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    edges = materialize(edges, "graph")
    nodes, node_count = materialize_with_count(_build_nodes(edges, damping), "nodes")
    degrees = nodes.drop("visit_length")
    if not node_count:
        return degrees.withColumn("score", F.lit(None).cast("double"))
    transitions = materialize(_build_transitions(edges, nodes, damping), "moves")

    visits = nodes.select("node", F.lit(1 / (1 - damping)).alias("visits"))
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            visits = _run_iteration(transitions, visits)
        visits, metrics = materialize_with_metrics(
            visits,
            "visits",
            change="max(abs(1 - previous / visits))",
            total="sum(visits * visit_length)",
            jumps="sum(visits * visit_length * jump_chance)",
        )
        if metrics["change"] <= tolerance:
            score = F.col("visits") * F.col("visit_length") / metrics["total"]
            return degrees.join(visits.select("node", score.alias("score")), "node")
        # Rescale to one teleport per node, as at convergence, to remove the slowest-decaying error.
        visits = visits.withColumn(
            "visits", F.col("visits") * (node_count / metrics["jumps"])
        )


def _build_nodes(edges: DataFrame, damping: float) -> DataFrame:
    self_loop_expr = "IF(source = target, weight, 0) AS weight_loop"
    outgoing = edges.selectExpr(
        "source AS node", "weight AS weight_out", self_loop_expr
    )
    incoming = edges.selectExpr("target AS node", "weight AS weight_in")
    self_loop_prob = damping * F.zeroifnull(F.sum("weight_loop") / F.sum("weight_out"))
    by_node = union([outgoing, incoming]).groupBy("node")
    return by_node.agg(
        F.zeroifnull(F.sum("weight_out")).alias("weight_out"),
        F.zeroifnull(F.sum("weight_in")).alias("weight_in"),
        (1 / (1 - self_loop_prob)).alias("visit_length"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return transition probabilities, plus zero-probability self-loops holding node attributes."""
    transition_prob = (
        F.col("visit_length") * damping * F.col("weight") / F.col("weight_out")
    )
    outgoing = edges.filter("source <> target").join(
        nodes, F.col("source") == F.col("node")
    )
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("chance"),
        "visit_length",
        F.when(F.col("weight_out") > 0, 1 - damping)
        .otherwise(1.0)
        .alias("jump_chance"),
    )
    return union(
        [
            outgoing.select("source", "target", transition_prob.alias("chance")),
            self_loops,
        ]
    )


def _run_iteration(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    # Each iteration leaves `visits` partitioned by node, so the hash join doesn't reshuffle it.
    contributions = transitions.join(
        visits.selectExpr("node AS source", "visits").hint("shuffle_hash"), "source"
    )
    return contributions.groupBy(F.expr("target AS node")).agg(
        F.expr("1 + sum(visits * chance) AS visits"),
        F.expr("max(visits) FILTER (WHERE source = target) AS previous"),
        F.expr("max(visit_length) AS visit_length"),
        F.expr("max(jump_chance) AS jump_chance"),
    )
