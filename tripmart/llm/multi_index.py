"""Exact nearest binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are cut into m segments, and indexed by each. A code within m * (r + 1) - 1 bits of a query
differs from it in at most r bits of some segment. Step r therefore looks up, in every segment,
the keys at distance exactly r, and verifies what it finds on the whole code. A query is finished
once its k-th distance is below m * (r + 1): nothing nearer, and no tie, can be left unseen.

The index is divided into cells by the low bits of a key, and a query is sent only to the cells
within its radius. A crowded cell is cut into tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.llm import arrays, hamming
from tripmart.llm.cluster import save, save_with_metrics, distribute_library
from tripmart.llm.frames import top_n_per_key, is_valid_vector
from tripmart.sources.stacking import union
from tripmart.sources.workspace import prepare_lookup_table, temporary_tables

_HITS_TYPE = "array<struct<distance:int,id:bigint>>"
_MIN_CELL_BITS = 3
_BATCH_SIZE = 1 << 17


def sign_code(vector_col: str) -> Column:
    """One bit per component, set if it is positive. Null for a null, zero or non-finite vector."""

    def byte(start: Column) -> Column:
        bits = (
            F.when(F.get(vector_col, start + n) > 0, 128 >> n).otherwise(0)
            for n in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    starts = F.sequence(F.lit(0), F.size(vector_col) - 1, F.lit(8))
    code = F.unhex(F.array_join(F.transform(starts, byte), ""))
    return F.when(is_valid_vector(vector_col), code)


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    code_col: str = "code",
    tile_rows: int = 100_000,
) -> DataFrame:
    """Each query's k items of least Hamming distance: `query_id`, `rank`, the id and `distance`.

    The item with the query's own id is left out, ties go to the smaller id, and a query gets all
    items if there are fewer than k. Rows with a null id or code take no part. Of rows that share
    an id, the one with the smallest code stands for all. Shorter codes are padded with zero bytes.
    `tile_rows` bounds the items and the queries that a task holds, and changes no result.
    """
    if k < 1:
        raise ConfigError(f"expected a positive number of neighbours, got {k}")
    distribute_library(items.sparkSession)
    with temporary_tables() as scope:
        items, item_totals = _deduplicate_ids(items, id_col, code_col)
        queries, query_totals = _deduplicate_ids(queries, id_col, code_col)
        code_bytes = max(item_totals["bytes"] or 1, query_totals["bytes"] or 1)
        layout = _Layout.for_index(code_bytes, item_totals["rows"], tile_rows)
        padded = F.expr(f"rpad(code, {code_bytes}, x'00')")
        # Of equal codes only the first k can be an answer, and one more if a query is among them.
        items = top_n_per_key(items.withColumn("code", padded), ["code"], ["id"], k + 1)
        index = save(items.select("*", layout.home_cells()), "code-index")

        searching = queries.withColumns(
            {"code": padded, "best": F.array().cast(_HITS_TYPE)}
        )
        finished = []
        for radius in range(layout.shortest_segment + 1):
            searching = _expand_search(searching, index, layout, radius, k, tile_rows)
            searching, left = save_with_metrics(
                searching, "code-search", n="count_if(NOT covered)"
            )
            finished.append(searching.filter("covered"))
            searching = searching.filter("NOT covered")
            if not left["n"]:
                break
        hits = union(finished).select(
            F.col("id").alias("query_id"), F.posexplode("best")
        )
        rank = (F.col("pos") + 1).alias("rank")
        item = F.col("col.id").alias(id_col)
        return scope.keep(
            save(hits.select("query_id", rank, item, "col.distance"), "nearest")
        )


@dataclass(frozen=True)
class _Layout:
    """The byte ranges of a code's segments, and how many low bits of a key name its cell."""

    segments: tuple[tuple[int, int], ...]
    cell_bits: int

    @classmethod
    def for_index(cls, code_bytes: int, items: int, tile_rows: int) -> "_Layout":
        """Segments of about log2(items) bits, so that a key holds about one item."""
        segment_bytes = min(max(round(math.log2(items + 1) / 8), 1), 4)
        count = math.ceil(code_bytes / segment_bytes)
        segments = tuple(pairwise(code_bytes * n // count for n in range(count + 1)))
        cell_bits = max(_MIN_CELL_BITS, (items // tile_rows).bit_length())
        return cls(segments, min(cell_bits, 8 * (code_bytes // count)))

    @property
    def shortest_segment(self) -> int:
        """In bits. A search of this radius has seen every item."""
        return 8 * min(end - start for start, end in self.segments)

    def home_cells(self) -> Column:
        parts = (
            F.substring("code", start + 1, end - start) for start, end in self.segments
        )
        cells = [
            F.conv(F.hex(part), 16, 10).cast("long") % (1 << self.cell_bits)
            for part in parts
        ]
        return F.posexplode(F.array(cells)).alias("segment", "cell")

    def keys(self, codes: np.ndarray, segment: int) -> np.ndarray:
        start, end = self.segments[segment]
        return codes[:, start:end] @ (256 ** np.arange(end - start)[::-1])


def _deduplicate_ids(
    rows: DataFrame, id_col: str, code_col: str
) -> tuple[DataFrame, dict]:
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")
    )
    rows = rows.dropna().groupBy("id").agg(F.min("code").alias("code"))
    return save_with_metrics(rows, "codes", rows="count(*)", bytes="max(length(code))")


def _expand_search(
    queries: DataFrame,
    index: DataFrame,
    layout: _Layout,
    radius: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Add to each query's `best` what lies at `radius` in a segment, and say if it is `covered`."""

    def probe(key: tuple, rows: pa.Table) -> pa.Table:
        return _probe_tile(rows, layout, key[0].as_py(), key[1].as_py(), radius, k)

    kth_distance = F.get("best", k - 1)["distance"]
    moves = F.split(
        F.lit(" ".join(map(str, hamming.ball_masks(layout.cell_bits, radius)))), " "
    )
    probes = (
        queries.select("id", "code", kth_distance.alias("bound"), layout.home_cells())
        .withColumn("move", F.explode(moves.cast("array<long>")))
        .selectExpr(
            "id", "code", "bound", "segment", "cell ^ move AS cell", "true AS is_query"
        )
    )
    tiles = _assign_tiles(
        union([probes, index.withColumn("is_query", F.lit(False))]), tile_rows
    )
    found = tiles.groupBy("segment", "cell", "item_tile", "query_tile").applyInArrow(
        probe, "query_id long, distance int, id long"
    )
    # Several segments may find an item, so places are counted without repeats.
    place = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "id")
    )
    nearest = (
        found.withColumn("place", place).filter(F.col("place") <= k).groupBy("query_id")
    )
    hits = nearest.agg(F.collect_set(F.struct("distance", "id")).alias("hits"))
    merged = F.array_union("best", F.coalesce("hits", "best"))
    covered = F.coalesce(
        kth_distance < len(layout.segments) * (radius + 1), F.lit(False)
    )
    return (
        queries.join(hits.withColumnRenamed("query_id", "id"), "id", "left")
        .select("id", "code", F.slice(F.sort_array(merged), 1, k).alias("best"))
        .withColumn("covered", covered | F.lit(radius == layout.shortest_segment))
    )


def _assign_tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Deal each cell's items and queries into tiles, so that each two meet in exactly one."""
    cells = rows.groupBy("segment", "cell").agg(
        F.expr(f"ceil(count_if(is_query) / {tile_rows}) AS query_tiles"),
        F.expr(f"ceil(count_if(NOT is_query) / {tile_rows}) AS item_tiles"),
    )
    cells = prepare_lookup_table(
        cells.filter("query_tiles > 0 AND item_tiles > 0"), "cells"
    )
    return (
        rows.join(cells, ["segment", "cell"])
        .withColumn(
            "own", F.expr("pmod(xxhash64(id), IF(is_query, query_tiles, item_tiles))")
        )
        .withColumn(
            "others", F.expr("sequence(0, IF(is_query, item_tiles, query_tiles) - 1)")
        )
        .withColumn("other", F.explode("others"))
        .withColumn("item_tile", F.expr("IF(is_query, other, own)"))
        .withColumn("query_tile", F.expr("IF(is_query, own, other)"))
        .drop("own", "other", "others", "item_tiles", "query_tiles")
    )


def _probe_tile(
    rows: pa.Table, layout: _Layout, segment: int, cell: int, radius: int, k: int
) -> pa.Table:
    """Each query's k nearest among a tile's items whose key is exactly `radius` bits from its."""
    codes = arrays.from_binary(rows["code"])[0].reshape(len(rows), -1)
    ids = arrays.to_numpy(rows["id"])
    is_query = arrays.to_numpy(rows["is_query"])
    bounds = arrays.to_numpy(rows["bound"].fill_null(8 * codes.shape[1]))
    words = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)

    def nearest(hits: np.ndarray) -> np.ndarray:
        hits = hits[:, np.lexsort(hits[::-1])]
        return hits[:, arrays.ranks(hits[0]) < k]

    found = [np.empty((3, 0), np.int64)]
    for queries, items in _find_candidates(
        codes, is_query, layout, segment, cell, radius
    ):
        distances = np.bitwise_count(words[queries] ^ words[items]).sum(
            axis=1, dtype=np.int64
        )
        close = np.flatnonzero(distances <= bounds[queries])
        hits = np.stack([ids[queries[close]], distances[close], ids[items[close]]])
        found.append(nearest(hits[:, hits[0] != hits[2]]))
    query_ids, distances, item_ids = nearest(np.hstack(found))
    return pa.table(
        {"query_id": query_ids, "distance": distances.astype(np.int32), "id": item_ids}
    )


def _find_candidates(
    codes: np.ndarray,
    is_query: np.ndarray,
    layout: _Layout,
    segment: int,
    cell: int,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Look up each query's keys at `radius` in the hash table of a tile's items."""
    start, end = layout.segments[segment]
    keys = layout.keys(codes, segment)
    slot_bits = 8 * (end - start) - layout.cell_bits
    slots = keys >> layout.cell_bits
    items = np.flatnonzero(~is_query)
    items = items[np.argsort(slots[items])]
    sizes = np.bincount(slots[items], minlength=1 << slot_bits)
    firsts = arrays.offsets(sizes)

    flips_left = radius - np.bitwise_count(
        keys % (1 << layout.cell_bits) ^ cell
    ).astype(np.int64)
    for flips in range(min(radius, slot_bits) + 1):
        masks = hamming.sphere(slot_bits, flips).view(np.int64)
        queries = np.flatnonzero(is_query & (flips_left == flips))
        for some in arrays.chunk_slices(np.full(len(queries), len(masks)), _BATCH_SIZE):
            probed = (slots[queries[some], None] ^ masks).ravel()
            filled = np.flatnonzero(sizes[probed])
            askers = queries[some][filled // len(masks)]
            probed = probed[filled]
            for piece in arrays.chunk_slices(sizes[probed], _BATCH_SIZE):
                counts = sizes[probed[piece]]
                entries = arrays.concat_ranges(firsts[probed[piece]], counts)
                yield np.repeat(askers[piece], counts), items[entries]
