"""Approximate nearest neighbour search by inner product, on a graph built with NN-descent.

NN-descent (Dong, Charikar and Li, 2011) starts from a random graph and repeatedly compares each
node's neighbours pairwise (a local join) until few neighbour lists change. Queries then run a
greedy beam search over the graph. A single graph covers all rows. It is stored as a table, and
every build and search iteration is a join against it.

Each vector is fetched once per *block* of nodes or queries, so hub nodes do not become hot keys.
Identical vectors share one node, keyed by their hash, so duplicates cannot fill a neighbour list.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.llm import arrays
from tripmart.llm.cluster import (
    save,
    save_with_count,
    save_with_metrics,
    distribute_library,
)
from tripmart.llm.frames import top_n_per_key, is_valid_vector
from tripmart.sources.stacking import union
from tripmart.sources.workspace import release, temporary_tables

# Approximate memory limit for a block's vectors, even if its neighbour lists do not overlap.
_BLOCK_BYTES = 256 << 20
# Initial neighbours are the best matches from a few random groups of about this size.
_RANDOM_GROUP_SIZE = 512
# Maximum number of candidates a node receives from the local join of one neighbourhood.
_MAX_CANDIDATES = 8
_NEIGHBOURS_SCHEMA = "node long, links array<long>, scores array<float>"
# Search state per query: the best nodes found (`members`), all nodes selected for expansion so far
# (`left`), and the frontier to expand in the next iteration (`next`).
_WALKS_SCHEMA = "id long, vector array<float>, members array<long>, left array<long>, next array<long>"


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized tables: `rows` (id, node, vector), `nodes` (node, vector), `links` (node, links)."""

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    dimensions: int
    degree: int

    def release(self) -> None:
        release(self.rows, self.nodes, self.links)


def build_graph(
    df: DataFrame,
    degree: int = 32,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tolerance: float = 0.15,
    max_steps: int = 20,
) -> NeighbourGraph:
    """Link each vector to `degree` approximate neighbours and up to `degree` reverse neighbours.

    Stops once an iteration updates at most a `tolerance` fraction of all links. Rows with a null
    id are dropped, as are vectors that are null, zero or contain a null or non-finite value. Rows
    are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    """
    if degree < 1:
        raise ConfigError(f"expected a positive degree, got {degree}")
    distribute_library(df.sparkSession)
    with temporary_tables() as scope:
        rows, vector_stats = save_with_metrics(
            _prepare_vectors(df, id_col, vector_col),
            "vectors",
            dimensions="coalesce(max(size(vector)), 1)",
            largest="coalesce(max(greatest(array_max(vector), -array_min(vector))), 1)",
        )
        dimensions = vector_stats["dimensions"]
        vector = _scale_to_float32(dimensions, F.lit(vector_stats["largest"]))
        nodes, node_count = save_with_count(
            rows.select("node", vector).dropDuplicates(["node"]), "nodes"
        )
        block_count = _block_count(nodes, node_count * 2 * degree, dimensions)

        groups = _random_groups(nodes, node_count, degree)
        neighbours = df.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA).limit(0)
        for _ in range(max_steps + 1):
            previous_tables = groups, neighbours
            neighbours, metrics = save_with_metrics(
                _run_descent_step(neighbours, groups, nodes, degree, block_count),
                "neighbours",
                fresh="coalesce(sum(size(array_remove(fresh, false))), 0)",
            )
            groups = save(_build_neighbourhoods(neighbours, degree), "neighbourhoods")
            release(*previous_tables)
            if metrics["fresh"] <= tolerance * node_count * degree:
                break
        links = save(groups.selectExpr("node", "members AS links"), "links")
        return NeighbourGraph(
            *map(scope.keep, (rows, nodes, links)), dimensions, degree
        )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = 96,
) -> DataFrame:
    """Return each query's approximate top k: `query_id`, `rank`, `id_col` and the exact `score`.

    The search starts from `width` fixed entry points, plus the query's own node if it exists. Each
    iteration expands the `width` best unvisited nodes, until no unvisited node remains in the top
    2 * (k + 1). A larger beam width improves recall.

    The row with the query's own id is excluded, and ties are broken by the smaller id. Queries are
    preprocessed as in `build_graph`; invalid queries and those without candidates return no rows.
    """
    if k < 1 or width < 1:
        raise ConfigError(f"expected a positive k and width, got {k} and {width}")
    shortlist = 2 * (k + 1)
    dimensions = graph.dimensions
    search_step = partial(_beam_search_step, shortlist, width)
    entry_points = [
        node for (node,) in graph.nodes.select("node").orderBy("node").take(width)
    ]
    with temporary_tables() as scope:
        queries, active_count = save_with_count(
            _prepare_vectors(queries, id_col, vector_col), "queries"
        )
        max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
        start_nodes = F.expr(
            f"array({', '.join(['node', *(f'{node}L' for node in entry_points)])})"
        )
        vector = _scale_to_float32(dimensions, max_abs)
        states = queries.select(
            "id", vector, *map(start_nodes.alias, ("members", "left", "next"))
        )
        finished = [states.limit(0)]
        while active_count and entry_points:
            expanded = states.select("id", F.explode("next").alias("node")).join(
                graph.links, "node"
            )
            candidates = union(
                [states.drop("next"), expanded.selectExpr("id", "links AS members")]
            )
            block_count = _block_count(
                queries, active_count * width * 2 * graph.degree, dimensions
            )
            candidates = candidates.withColumn(
                "block", F.pmod(F.xxhash64("id"), F.lit(block_count))
            )
            states = _apply_with_vectors(
                candidates, graph.nodes, search_step, _WALKS_SCHEMA
            )
            states, metrics = save_with_metrics(
                states, "walks", n="count_if(size(next) > 0)"
            )
            finished.append(states.where("size(next) = 0"))
            states, active_count = states.where("size(next) > 0"), metrics["n"]

        top_nodes = union(finished).selectExpr(
            "id", f"explode(slice(members, 1, {shortlist})) AS node"
        )
        query_candidates = top_nodes.join(
            queries.selectExpr("id", "vector AS query"), "id"
        )
        # Only the first k duplicates of a vector can be returned; keep one extra for a self-match.
        rows = top_n_per_key(graph.rows, ["node"], ["id"], k + 1)
        pairs = query_candidates.withColumnRenamed("id", "query_id").join(rows, "node")
        return scope.keep(save(_rank_top_k(pairs, k, id_col), "nearest"))


def compute_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_size: int = 200,
) -> float:
    """Compute recall@k of `results` against a brute-force search for `sample_size` queries."""
    sampled = (
        _prepare_vectors(queries, id_col, vector_col)
        .orderBy(F.xxhash64("id"))
        .limit(sample_size)
    )
    sampled = sampled.select("id", _pad_vector(graph.dimensions)).toArrow()
    query_ids, query_vectors = _to_matrix(sampled, "id", graph.dimensions)

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _to_matrix(batch.sort_by("id"), "id")
            scores = np.einsum("qd,rd->qr", query_vectors, vectors)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            scores = np.take_along_axis(scores, top_indices, axis=1).ravel()
            columns = [
                np.repeat(query_ids, top_indices.shape[1]),
                ids[top_indices].ravel(),
                scores,
            ]
            yield pa.record_batch(columns, ["query_id", "id", "score"])

    rows = graph.rows.select("id", _pad_vector(graph.dimensions))
    scored = rows.mapInArrow(
        find_top_k_per_batch, "query_id long, id long, score double"
    )
    ground_truth = top_n_per_key(
        scored.where("id <> query_id"), ["query_id"], [F.desc("score"), "id"], k
    )
    hits = results.select("query_id", F.col(id_col).alias("id"), F.lit(1).alias("hit"))
    recall = F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))
    return ground_truth.join(hits, ["query_id", "id"], "left").agg(recall).first()[0]


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    rows = rows.where(F.col("id").isNotNull() & is_valid_vector("vector")).groupBy("id")
    return rows.agg(F.min("vector").alias("vector")).withColumn(
        "node", F.xxhash64("vector")
    )


def _pad_vector(dimensions: int) -> Column:
    zeros = F.array_repeat(F.lit(0.0), dimensions - F.size("vector"))
    return F.slice(F.concat("vector", zeros), 1, dimensions).alias("vector")


def _scale_to_float32(dimensions: int, max_abs: Column) -> Column:
    """Scale the vector so float32 products cannot overflow. Scaling preserves the score order."""
    scaled = F.transform(
        _pad_vector(dimensions), lambda value: (value / max_abs).cast("float")
    )
    return scaled.alias("vector")


def _rank_top_k(pairs: DataFrame, k: int, id_col: str) -> DataFrame:
    products = F.zip_with("query", "vector", lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    score = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
    scored = pairs.where("id <> query_id").select(
        "query_id", "id", score.alias("score")
    )
    ranked = top_n_per_key(
        scored, ["query_id"], [F.desc("score"), "id"], k, rank_col="rank"
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _block_count(df: DataFrame, vector_count: int, dimensions: int) -> int:
    min_blocks = 2 * df.sparkSession.sparkContext.defaultParallelism
    return max(min_blocks, math.ceil(vector_count * dimensions * 4 / _BLOCK_BYTES))


def _random_groups(nodes: DataFrame, node_count: int, degree: int) -> DataFrame:
    draws = nodes.select(
        "node",
        F.explode(F.lit(list(range(-(-degree // _MAX_CANDIDATES))))).alias("draw"),
    )
    group = F.pmod(
        F.xxhash64("draw", "node"), F.lit(node_count // _RANDOM_GROUP_SIZE + 1)
    )
    groups = draws.groupBy(F.xxhash64("draw", group).alias("group"))
    members = groups.agg(F.sort_array(F.collect_list("node")).alias("members"))
    return members.selectExpr(
        "group AS node", "members", "array_repeat(true, size(members)) fresh"
    )


def _build_neighbourhoods(lists: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with up to `degree` reverse neighbours, flagging new ones."""
    edges = lists.select("node", F.inline(F.arrays_zip("links", "fresh")))
    edges = edges.selectExpr("links AS node", "node AS member", "fresh")
    sampled = top_n_per_key(
        edges, ["node"], [F.xxhash64("node", "member")], degree
    ).groupBy("node")
    reverse_neighbours = sampled.agg(
        F.collect_list(F.struct("member", "fresh")).alias("back")
    )
    return lists.join(reverse_neighbours, "node", "left").selectExpr(
        "node",
        "coalesce(concat(links, back.member), links) AS members",
        "coalesce(concat(fresh, back.fresh), fresh) AS fresh",
    )


def _apply_with_vectors(
    lists: DataFrame, nodes: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each `block` of `lists`, cogrouped with the `nodes` rows of its `members`."""
    lookup_keys = lists.select(
        F.col("block").alias("asker"), F.explode("members").alias("node")
    )
    fetched = lookup_keys.distinct().join(nodes, "node").groupBy("asker")
    cogrouped = lists.groupBy("block").cogroup(fetched)
    return cogrouped.applyInArrow(
        lambda block_rows, vectors: func(block_rows, vectors), schema
    )


def _run_descent_step(
    lists: DataFrame, groups: DataFrame, nodes: DataFrame, degree: int, block_count: int
) -> DataFrame:
    """Run one NN-descent iteration: local-join every group and keep each node's best links."""
    block = F.pmod("node", F.lit(block_count))
    thresholds = lists.select("node", F.get("scores", degree - 1).alias("bar"))
    candidates = _apply_with_vectors(
        groups.withColumn("block", block),
        nodes.join(thresholds, "node", "left"),
        partial(_local_join, degree),
        _NEIGHBOURS_SCHEMA,
    )
    inputs = {False: lists.drop("fresh"), True: candidates}
    rows = union(
        df.withColumn("is_offer", F.lit(is_candidate))
        for is_candidate, df in inputs.items()
    )
    by_block = rows.withColumn("block", block).groupBy("block")
    return by_block.applyInArrow(
        lambda block_rows: _merge_candidates(degree, block_rows),
        f"{_NEIGHBOURS_SCHEMA}, fresh array<boolean>",
    )


def _merge_candidates(degree: int, rows: pa.Table) -> pa.Table:
    """Keep the best of each node's existing and candidate links, flagging new ones as `fresh`."""
    rows = rows.sort_by("is_offer")
    src_indices, nodes = pd.factorize(arrays.to_numpy(rows["node"]))
    (links, counts), (scores, _) = map(
        arrays.from_lists, (rows["links"], rows["scores"])
    )
    src_indices = src_indices.repeat(counts)
    is_new = arrays.to_numpy(rows["is_offer"]).repeat(counts)
    return _top_k_neighbours(
        nodes, src_indices, degree, links=links, scores=scores, fresh=is_new
    )


def _to_matrix(
    rows: pa.Table, key_col: str, dimensions: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    values, _ = arrays.from_lists(rows["vector"])
    return arrays.to_numpy(rows[key_col]), values.reshape(len(rows), dimensions)


def _top_k_neighbours(
    nodes: np.ndarray, src_indices: np.ndarray, degree: int, **columns
) -> pa.Table:
    """Return one row per source node with its top `degree` `links` by `scores`.

    Links are deduplicated per node, keeping the first occurrence.
    """
    edge_hashes = columns["links"] ^ arrays.mix64(src_indices.astype(np.uint64)).view(
        np.int64
    )
    unique_indices = np.flatnonzero(~pd.Index(edge_hashes).duplicated())
    # Convert the float bits to an integer key that sorts by descending score.
    bits = columns["scores"][unique_indices].view(np.int32)
    descending_key = ~(bits ^ ((bits >> 31) & 0x7FFFFFFF))
    order = unique_indices[
        np.argsort((src_indices[unique_indices] << 32) + descending_key)
    ]
    top_indices = order[arrays.ranks(src_indices[order]) < degree]
    starts, counts = arrays.find_runs(src_indices[top_indices])
    list_columns = {
        name: arrays.to_lists(values[top_indices], counts)
        for name, values in columns.items()
    }
    return pa.table({"node": nodes[src_indices[top_indices[starts]]], **list_columns})


def _local_join(degree: int, groups: pa.Table, fetched: pa.Table) -> pa.Table:
    """Generate candidate links by comparing the members of each group pairwise.

    A candidate must meet the node's score threshold (`bar`), and at least one of the pair must be new.
    """
    nodes, vectors = _to_matrix(fetched, "node")
    thresholds = arrays.to_numpy(fetched["bar"].fill_null(np.finfo(np.float32).min))
    (members, sizes), (is_new, _) = map(
        arrays.from_lists, (groups["members"], groups["fresh"])
    )
    members = pd.Index(nodes).get_indexer(members)
    candidates = []
    for start, end in pairwise(arrays.offsets(sizes).tolist()):
        group = members[start:end]
        is_old = ~is_new[start:end]
        scores = vectors[group] @ vectors[group].T
        scores[(group[:, None] == group) | (is_old[:, None] & is_old)] = -np.inf
        kth = max(len(group) - _MAX_CANDIDATES, 0)
        min_scores = np.maximum(np.partition(scores, kth)[:, kth], thresholds[group])
        rows, cols = np.nonzero(scores >= min_scores[:, None])
        candidates.append((group[rows], group[cols], scores[rows, cols]))
    src_indices, dst_indices, scores = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    return _top_k_neighbours(
        nodes, src_indices, degree, links=nodes[dst_indices], scores=scores
    )


def _beam_search_step(
    shortlist: int, width: int, lists: pa.Table, fetched: pa.Table
) -> pa.Table:
    """Score each query's candidate nodes, keep the best, and select the `next` frontier."""
    nodes, vectors = _to_matrix(fetched.sort_by("node"), "node")
    lists = lists.sort_by("id")
    node_index = pd.Index(nodes)
    members, sizes = arrays.from_lists(lists["members"])
    query_starts, _ = arrays.find_runs(arrays.to_numpy(lists["id"]))
    members = np.split(
        node_index.get_indexer(members), arrays.offsets(sizes)[query_starts[1:]]
    )
    states = lists.filter(lists["vector"].is_valid())
    _, queries = _to_matrix(states, "id")

    next_states = []
    visited_per_query = arrays.to_numpy(states["left"])
    for query, candidates, visited in zip(
        queries, members, visited_per_query, strict=True
    ):
        candidates = np.sort(pd.unique(candidates[candidates >= 0]))
        top_nodes = nodes[candidates[np.argsort(vectors[candidates] @ -query)]]
        top_nodes = top_nodes[: shortlist + len(visited) + 2 * width]
        is_unvisited = ~np.isin(top_nodes, visited)
        frontier = top_nodes[is_unvisited][
            : width if is_unvisited[:shortlist].any() else 0
        ]
        next_states.append((top_nodes, np.concatenate([visited, frontier]), frontier))
    columns = (
        pa.array(column, pa.list_(pa.int64()))
        for column in zip(*next_states, strict=True)
    )
    names = ["id", "vector", "members", "left", "next"]
    return pa.table([states["id"], states["vector"], *columns], names)
