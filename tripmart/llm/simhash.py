"""SimHash near-deduplication by meet-in-the-middle hashing of Hamming balls.

Two fingerprints are within Hamming distance r if and only if some *variant* is within floor(r / 2)
of one and ceil(r / 2) of the other. Each distinct fingerprint emits all its variants within
ceil(r / 2). The variants are partitioned into cells, and the pairs that collide in each cell are
deduplicated and verified.

A variant's cell id is computed by XOR-folding its 64 bits. Every bit contributes, which spreads a
large cluster of near-duplicates over many cells and limits skew. Flipping one input bit flips one
bit of the cell id, so the 2,081 variants at radius 2 map to a few dozen cells. A fingerprint is
therefore shuffled as one row per cell and expanded into its variants after the shuffle.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.functions.names import quote_identifier
from tripmart.llm import arrays, hamming
from tripmart.llm.cluster import save, save_with_count, distribute_library
from tripmart.llm.frames import document_key, top_n_per_key, unique_column_name
from tripmart.operators.components import connected_components
from tripmart.sources.workspace import temporary_tables

BITS = 64
HASH_SEED = 42
# Larger distances generate more than half a million variants per fingerprint.
MAX_DISTANCE = 6
_VARIANTS_PER_CELL = 1 << 22
_MIN_CELL_BITS = 8
_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null texts and
    texts without words have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved. Rows with a null id are matched too, but never supply a component's id. All other
    columns are dropped.
    """
    with temporary_tables() as scope:
        hashed_docs = scope.keep(
            _compute_fingerprints(docs, shingle_words, id_col, text_col)
        )
        representatives = scope.keep(
            _component_representatives(hashed_docs, max_distance)
        )
    return hashed_docs.join(representatives, "fingerprint").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept. A null id is kept only if the group has no non-null id.
    """
    key_col = unique_column_name(docs, "row_key")
    with temporary_tables() as scope:
        hashed_docs = _compute_fingerprints(docs, shingle_words, id_col, text_col)
        representatives = scope.keep(
            _component_representatives(hashed_docs, max_distance)
        )
    retained_keys = representatives.where(
        "fingerprint = leader.fingerprint"
    ).selectExpr(f"leader.key AS {key_col}")
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    # Break ties on id and text using the remaining columns, so the result is deterministic.
    tiebreakers = [
        F.col(quote_identifier(name)).cast("string")
        for name in docs.columns
        if name != text_col
    ]
    return (
        top_n_per_key(keyed_docs, [key_col], tiebreakers, 1)
        .join(retained_keys, key_col)
        .drop(key_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A to Z are
    lowercased, and words are split on ASCII whitespace. Repeated shingles count each time, and a
    text with fewer than `shingle_words` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.chunk_texts(batches, 1 << 20):
            fingerprints = [
                _simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()
            ]
            yield pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text.cast("string"))


def find_spanning_edges(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return (`left`, `right`) edges spanning each component of the distinct `fingerprints`.

    Each cell emits at most one edge per fingerprint, so an edge may represent a transitive match.
    """
    radius = math.ceil(max_distance / 2)
    num_variants = num_fingerprints * len(hamming.ball_masks(BITS, radius))
    cell_bits = max(_MIN_CELL_BITS, (num_variants // _VARIANTS_PER_CELL).bit_length())

    def find_cell_edges(key: tuple, table: pa.Table) -> pa.Table:
        cell_fingerprints = np.sort(
            arrays.to_numpy(table["fingerprint"]).view(np.uint64)
        )
        roots = _link_collisions(
            cell_fingerprints, key[0].as_py(), cell_bits, max_distance
        )
        is_child = roots != np.arange(len(roots))
        signed = cell_fingerprints.view(np.int64)
        return pa.table({"left": signed[roots[is_child]], "right": signed[is_child]})

    shift_exprs = (
        f"shiftrightunsigned(fingerprint, {shift})"
        for shift in range(0, BITS, cell_bits)
    )
    base_cell_expr = f"({' ^ '.join(shift_exprs)}) & {(1 << cell_bits) - 1} AS home"
    offset_literals = ", ".join(
        f"{offset}L" for offset in hamming.ball_masks(cell_bits, radius)
    )
    return (
        fingerprints.selectExpr("fingerprint", base_cell_expr)
        .selectExpr("*", f"explode(array({offset_literals})) AS move")
        .selectExpr("fingerprint", "home ^ move AS cell")
        .groupBy("cell")
        .applyInArrow(find_cell_edges, "left long, right long")
        .distinct()
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ConfigError(f"expected a positive shingle length, got {shingle_words}")
    distribute_library(docs.sparkSession)
    hashed_docs = docs.select(
        F.col(id_col).alias("id"),
        document_key(id_col, text_col).alias("key"),
        fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
    )
    return save(hashed_docs, "fingerprints")


def _component_representatives(hashed_docs: DataFrame, max_distance: int) -> DataFrame:
    """Deduplicate fingerprints, then map each one to the first row of its connected component."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigError(
            f"expected a bit distance of 0 to {MAX_DISTANCE}, got {max_distance}"
        )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "key", "fingerprint")
    fingerprints, count = save_with_count(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("own")), "prints"
    )
    components = connected_components(
        find_spanning_edges(fingerprints, count, max_distance)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    first_rows = fingerprints.join(components, "fingerprint").groupBy("component")
    first_rows = save(first_rows.agg(F.min("own").alias("first")), "firsts")
    joined = fingerprints.join(
        components.join(first_rows, "component"), "fingerprint", "left"
    )
    return save(
        joined.select("fingerprint", F.coalesce("first", "own").alias("leader")),
        "leaders",
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fold_to_cell(values: np.ndarray, cell_bits: int) -> np.ndarray:
    folded = np.bitwise_xor.reduce(
        [values >> shift for shift in range(0, BITS, cell_bits)]
    )
    return folded & ((1 << cell_bits) - 1)


@cache
def _masks_by_cell_offset(radius: int, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    masks = hamming.ball_masks(BITS, radius)
    masks = masks[np.argsort(_fold_to_cell(masks, cell_bits))]
    return masks, _fold_to_cell(masks, cell_bits)


def _generate_variants(
    fingerprints: np.ndarray, cell: int, cell_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the variants within `radius` that map to `cell`, with source indices."""
    masks, cell_offsets = _masks_by_cell_offset(radius, cell_bits)
    target_offsets = _fold_to_cell(fingerprints, cell_bits) ^ cell
    starts = np.searchsorted(cell_offsets, target_offsets)
    counts = np.searchsorted(cell_offsets, target_offsets, "right") - starts
    for chunk in arrays.chunk_slices(counts, _BATCH_SIZE):
        source_idx = chunk.start + arrays.segment_ids(counts[chunk])
        yield fingerprints[source_idx] ^ masks[
            arrays.concat_ranges(starts[chunk], counts[chunk])
        ], source_idx


def _link_collisions(
    fingerprints: np.ndarray, cell: int, cell_bits: int, max_distance: int
) -> np.ndarray:
    """Return each fingerprint's component root index, based on the collisions within one cell.

    A fingerprint within floor(max_distance / 2) of a variant matches every fingerprint that emits
    that variant. Connecting them to one such *hub* gives the same components as checking all pairs.
    """
    inner_batches = zip(
        *_generate_variants(fingerprints, cell, cell_bits, max_distance // 2),
        strict=True,
    )
    inner_variants, hubs = map(np.concatenate, inner_batches)
    inner_variants, first_idx = np.unique(inner_variants, return_index=True)
    variant_index = pd.Index(inner_variants)
    hubs = hubs[first_idx]
    encoded_pairs = []
    for variants, source_idx in _generate_variants(
        fingerprints, cell, cell_bits, math.ceil(max_distance / 2)
    ):
        matches = variant_index.get_indexer(variants)
        encoded_pairs.append(
            hubs[matches[matches >= 0]] * len(fingerprints) + source_idx[matches >= 0]
        )
    left, right = np.divmod(pd.unique(np.concatenate(encoded_pairs)), len(fingerprints))
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return _find_component_roots(
        len(fingerprints), left[within_distance], right[within_distance]
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
