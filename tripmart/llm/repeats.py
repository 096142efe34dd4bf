"""Suffix-array deduplication: remove passages that already appear in an earlier document.

A *window* is a substring of `length` bytes within one document. The suffix array of a corpus does
not fit on one machine, but identical windows only need to land in the same partition. Each window
is therefore keyed by an *anchor* (a minimizer), the smallest hash among its half-length substrings,
and consecutive windows that share an anchor form a *passage*. Identical windows have the same
anchor, so these steps find every duplicate:

1. Collect the anchors of each block of documents and find those that occur more than once.
2. Shuffle the passages of those anchors into buckets by anchor.
3. Sort each bucket's suffixes in two stages, and use the longest common prefixes of adjacent
   suffixes to find the first document that contains each window.
4. Merge the windows first seen in an earlier document into spans per document.

Hashes are only used for partitioning: nothing is removed without a byte-level comparison. To avoid
skew from duplicates and boilerplate, each block deduplicates its passages before the shuffle, and
hot anchors are split by the hashes of their full windows. Records are packed into one row per
block and bucket for the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.llm import arrays
from tripmart.llm.cluster import save, save_with_metrics, distribute_library
from tripmart.llm.frames import unique_column_name
from tripmart.llm.suffix_array import PaddedBytes
from tripmart.sources.workspace import temporary_tables

_MESSAGE_SCHEMA = "receiver long, sender long, records binary"
_SPAN_ARRAY_TYPE = "array<struct<start:int,end:int>>"
_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("passages", "u2")])
_ANCHOR_STATUS_DTYPE = np.dtype([("anchor", "u8"), ("crowded", "?")])
# A run of consecutive windows, identified by its byte offset within the block.
_RUN_DTYPE = np.dtype([("position", "u4"), ("windows", "u4")])
# Sentinel sender ids for the metadata a block sends itself for the merge stage: its documents
# (`version` distinguishes texts that share an id), and passages duplicated within the block.
_DOCUMENTS, _COPIES = -1, -2
_DOCUMENT_DTYPE = np.dtype([("id", "i8"), ("version", "i4"), ("position", "u4")])
_DUPLICATE_RUN_DTYPE = np.dtype(
    [("position", "u4"), ("windows", "u4"), ("original", "u4")]
)
# Number of positions hashed per chunk, sized to keep the working set in the CPU cache.
_STRIDE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizes and the hot-anchor threshold. These settings do not affect the result."""

    block_bytes: int = 4 << 20
    bucket_passages: int = 40_000
    crowded_passages: int = 40_000


def find_repeats(
    docs: DataFrame,
    length: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "repeats",
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Add the maximal byte spans [start, end) covered by windows that also occur under a smaller id.

    Texts are compared as UTF-8 in their original form; repeats within one document are ignored.
    Null, empty and short texts have no spans. Rows with a null id are excluded from matching and
    have no spans either. Rows that share an id are not matched against each other. All rows and
    other columns are preserved, and an existing `output_col` is overwritten.
    """
    if length < 1:
        raise ConfigError(f"expected a positive window length, got {length}")
    distribute_library(docs.sparkSession)
    row_id = F.col(id_col).cast("long")
    text = _as_bytes(text_col)
    key = F.struct(row_id.alias("id"), F.hash(text).alias("version"))
    texts = docs.select(
        key["id"].alias("id"), key["version"].alias("version"), text.alias("text")
    )
    texts = texts.where(F.col("id").isNotNull() & (F.length("text") >= length))
    with temporary_tables() as scope:
        spans = scope.keep(save(_find_repeated_spans(texts, length, sizing), "repeats"))

    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "row_spans")
    keyed_spans = spans.select(
        F.struct("id", "version").alias(key_col), F.col("spans").alias(spans_col)
    )
    joined = docs.withColumn(key_col, key).join(keyed_spans, key_col, "left")
    empty_spans = F.array().cast(_SPAN_ARRAY_TYPE)
    return joined.withColumn(output_col, F.coalesce(spans_col, empty_spans)).drop(
        key_col, spans_col
    )


def remove_repeats(
    docs: DataFrame, length: int = 50, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the spans found by `find_repeats`, along with any multi-byte character they split.

    Null texts stay null, and a fully duplicated text becomes an empty string.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), spans, strict=True)
        return pa.array(
            (
                _remove_spans(text.as_py(), text_spans.as_py())
                for text, text_spans in rows
            ),
            pa.string(),
        )

    spans_col = unique_column_name(docs, "repeats")
    docs_with_spans = find_repeats(
        docs, length, id_col=id_col, text_col=text_col, output_col=spans_col
    )
    deduplicated_text = remove_spans_udf(
        F.col(text_col).cast("string"), F.col(spans_col)
    )
    return docs_with_spans.withColumn(text_col, deduplicated_text).drop(spans_col)


def bytes_outside_spans(text_col: str, spans_col: str) -> Column:
    """Return the exact bytes of a text outside its spans. The result may not be valid UTF-8."""

    def slice_between_spans(text: Column) -> Column:
        starts = F.array_prepend(F.col(spans_col)["end"], 0)
        ends = F.array_append(F.col(spans_col)["start"], F.length(text))
        return F.zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )

    # Bind the text to a lambda argument so it is cast once instead of once per span.
    segments = F.transform(F.array(_as_bytes(text_col)), slice_between_spans)[0]
    return F.array_join(segments.cast("array<string>"), "").cast("binary")


def _as_bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def _remove_spans(text: bytes | None, spans: list[dict[str, int]]) -> str | None:
    if text is None:
        return None
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return "".join(
        text[a:b].decode(errors="ignore") for a, b in zip(starts, ends, strict=True)
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, sizing: PartitionConfig
) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    block_count = math.ceil(total_bytes / sizing.block_bytes)
    block = F.pmod(F.xxhash64("id", "version"), F.lit(block_count))
    texts = texts.withColumn("block", block).repartition("block")
    blocks = texts.dropDuplicates(["block", "id", "version"]).groupBy("block")

    def emit_anchors(key: tuple, documents: pa.Table) -> pa.Table:
        return _emit_anchors(_Block(key, documents, length), block_count)

    def classify_anchors(messages: pa.Table) -> pa.Table:
        return _classify_anchors(messages, sizing.crowded_passages)

    anchor_counts = blocks.applyInArrow(emit_anchors, _MESSAGE_SCHEMA).groupBy(
        "receiver"
    )
    anchor_statuses, metrics = save_with_metrics(
        anchor_counts.applyInArrow(
            classify_anchors, f"{_MESSAGE_SCHEMA}, passages long"
        ),
        "anchors",
        n="sum(passages)",
    )
    bucket_count = math.ceil((metrics["n"] or 1) / sizing.bucket_passages)

    def partition_passages(
        key: tuple, documents: pa.Table, messages: pa.Table
    ) -> pa.Table:
        return _partition_passages(
            _Block(key, documents, length), messages, bucket_count
        )

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _search_bucket(batches, length, 4 * sizing.bucket_passages):
            yield from results.to_batches()

    def merge_results(messages: pa.Table) -> pa.Table:
        return _merge_bucket_results(messages, length)

    return (
        blocks.cogroup(anchor_statuses.groupBy("receiver"))
        .applyInArrow(partition_passages, _MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(search_bucket, _MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(merge_results, f"id long, version int, spans {_SPAN_ARRAY_TYPE}")
    )


class _Block:
    """One block's documents, concatenated in id order, and their passages."""

    def __init__(self, key: tuple, documents: pa.Table, length: int) -> None:
        documents = documents.sort_by([("id", "ascending"), ("version", "ascending")])
        data, sizes = arrays.from_binary(documents["text"])
        self.number, self.length = key[0].as_py(), length
        self.text = PaddedBytes(data, _passage_width(length))
        self.bounds = arrays.offsets(sizes)
        ids = documents["id"]
        versions = documents["version"]
        self.documents = _build_records(
            _DOCUMENT_DTYPE, ids, versions, self.bounds[:-1]
        )

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, window count and anchor of every passage."""
        size = len(self.text.data)
        is_window = np.ones(size, bool)
        tail_sizes = np.full(len(self.bounds) - 1, self.length - 1)
        is_window[arrays.concat_ranges(self.bounds[1:] - tail_sizes, tail_sizes)] = (
            False
        )
        chunks = [
            self._passages(start, is_window[start : start + _STRIDE])
            for start in range(0, size, _STRIDE)
        ]
        return tuple(np.concatenate(column) for column in zip(*chunks, strict=True))

    def digests(self, runs: np.ndarray) -> np.ndarray:
        """Hash the bytes of each run."""
        positions = runs["position"].astype(np.int64)
        sizes = self._sizes(runs)
        digests = sizes.astype(np.uint64)
        for offset in range(0, self.text.depth, 8):
            unused_bits = (64 - 8 * np.clip(sizes - offset, 0, 8)).astype(np.uint64)
            digests = arrays.mix64(
                digests + (self.text.words[positions + offset] << unused_bits)
            )
        return digests

    def find_copies(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the runs that duplicate an earlier run, and a record for each duplicate.

        `runs` must be sorted by position.
        """
        _, first_indices, inverse = np.unique(
            self.digests(runs), return_index=True, return_inverse=True
        )
        positions = runs["position"]
        sizes = self._sizes(runs)
        originals = first_indices[inverse]
        is_duplicate = (positions[originals] < positions) & (sizes[originals] == sizes)
        prefix_lengths = self.text.common_prefixes(
            positions[is_duplicate], positions[originals[is_duplicate]]
        )
        is_duplicate[is_duplicate] = prefix_lengths >= sizes[is_duplicate]
        return (
            is_duplicate,
            _build_records(
                _DUPLICATE_RUN_DTYPE, positions, runs["windows"], positions[originals]
            )[is_duplicate],
        )

    def spell_out(self, runs: np.ndarray) -> np.ndarray:
        """Build a passage record for each run, with its document id and zero-padded bytes."""
        width = self.text.depth
        content = sliding_window_view(np.pad(self.text.data, (0, width)), width)[
            runs["position"]
        ]
        content *= np.arange(width) < self._sizes(runs)[:, None]
        ids = self.documents["id"][
            _document_indices_at(self.documents, runs["position"])
        ]
        return _build_records(_passage_dtype(self.length), ids, runs, content)

    def _sizes(self, runs: np.ndarray) -> np.ndarray:
        return runs["windows"].astype(np.int64) + self.length - 1

    def _passages(
        self, chunk_start: int, is_window: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ngram_size = _anchor_length(self.length)
        ngrams_per_window = _max_passage_windows(self.length)
        ngram_count = len(is_window) + ngrams_per_window - 1
        words = self.text.words[
            chunk_start : chunk_start + ngram_count + ngram_size
        ] << max(0, 64 - 8 * ngram_size)
        hashes = np.zeros(ngram_count, np.uint64)
        for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
            hashes += words[offset : offset + ngram_count]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step

        starts, window_counts = arrays.find_runs(hashes, is_window)
        starts, window_counts = (
            starts[is_window[starts]],
            window_counts[is_window[starts]],
        )
        # Periodic text has the same anchor throughout, so split long runs into several passages.
        split_counts = -(-window_counts // ngrams_per_window)
        split_offsets = (
            arrays.concat_ranges(np.zeros_like(split_counts), split_counts)
            * ngrams_per_window
        )
        starts = np.repeat(starts, split_counts) + split_offsets
        window_counts = np.repeat(window_counts, split_counts) - split_offsets
        return (
            chunk_start + starts,
            np.minimum(window_counts, ngrams_per_window),
            hashes[starts],
        )


def _anchor_length(length: int) -> int:
    return length // 2 + 1


def _max_passage_windows(length: int) -> int:
    return length - _anchor_length(length) + 1


def _passage_width(length: int) -> int:
    return length + _max_passage_windows(length) - 1


def _passage_dtype(length: int) -> np.dtype:
    return np.dtype(
        [("id", "i8"), ("run", _RUN_DTYPE), ("bytes", "u1", (_passage_width(length),))]
    )


def _emit_anchors(block: _Block, partition_count: int) -> pa.Table:
    anchors, counts = np.unique(block.passages()[2], return_counts=True)
    records = _build_records(
        _ANCHOR_DTYPE, anchors, np.minimum(counts, np.iinfo(np.uint16).max)
    )
    return _pack_messages(
        records, arrays.mix64(anchors) % partition_count, block.number
    )


def _classify_anchors(messages: pa.Table, hot_threshold: int) -> pa.Table:
    """Return each block's anchors that occur more than once in the corpus, flagging hot ones."""
    records, block_ids = _unpack_messages(messages, _ANCHOR_DTYPE)
    codes, _ = pd.factorize(np.ascontiguousarray(records["anchor"]))
    totals = np.bincount(codes, records["passages"])[codes]
    records = records[totals > 1]
    block_ids = block_ids[totals > 1]
    totals = totals[totals > 1]
    statuses = _pack_messages(
        _build_records(_ANCHOR_STATUS_DTYPE, records["anchor"], totals > hot_threshold),
        block_ids,
    )
    passage_counts = np.bincount(
        np.unique_inverse(block_ids).inverse_indices, records["passages"]
    )
    return statuses.append_column("passages", pa.array(passage_counts.astype(np.int64)))


def _partition_passages(
    block: _Block, messages: pa.Table, bucket_count: int
) -> pa.Table:
    """Deduplicate the block's passages with repeated anchors and hash-partition them into buckets."""
    statuses, _ = _unpack_messages(messages, _ANCHOR_STATUS_DTYPE)
    positions, window_counts, anchors = block.passages()
    indices = pd.Index(np.ascontiguousarray(statuses["anchor"])).get_indexer(anchors)
    runs = _build_records(_RUN_DTYPE, positions, window_counts)[indices >= 0]
    statuses = statuses[indices[indices >= 0]]
    is_duplicate, duplicate_runs = block.find_copies(runs)
    is_regular = ~is_duplicate & ~statuses["crowded"]
    is_hot = ~is_duplicate & statuses["crowded"]

    hot_windows = _build_records(_RUN_DTYPE, _expand_runs(runs[is_hot]), 1)
    is_duplicate, duplicate_windows = block.find_copies(hot_windows)
    hot_windows = hot_windows[~is_duplicate]
    partition_keys = np.concatenate(
        [arrays.mix64(statuses["anchor"][is_regular]), block.digests(hot_windows)]
    )
    passages = block.spell_out(np.concatenate([runs[is_regular], hot_windows]))
    metadata = {
        _DOCUMENTS: block.documents,
        _COPIES: np.concatenate([duplicate_runs, duplicate_windows]),
    }
    metadata_messages = (
        _pack_messages(records, np.full(len(records), block.number), sender)
        for sender, records in metadata.items()
    )
    return pa.concat_tables(
        [
            _pack_messages(passages, partition_keys % bucket_count, block.number),
            *metadata_messages,
        ]
    )


def _search_bucket(
    batches: Iterator[pa.RecordBatch], length: int, buffer_limit: int
) -> Iterator[pa.Table]:
    """Yield, for each block, the runs of its windows that occur in an earlier document.

    When the buffer exceeds `buffer_limit` passages, fully duplicated passages are emitted and
    evicted. This is safe because the earlier documents' copies of their windows stay buffered.
    """
    buffer = np.empty(0, _passage_dtype(length))
    block_ids = np.empty(0, np.int64)
    for batch in batches:
        table = pa.table(batch)
        is_metadata = arrays.to_numpy(batch["sender"]) < 0
        yield table.filter(is_metadata)
        if len(buffer) > buffer_limit:
            runs, rows = _find_repeated_windows(buffer, length)
            is_full_duplicate = runs == buffer["run"][rows]
            yield _pack_messages(
                runs[is_full_duplicate], block_ids[rows[is_full_duplicate]]
            )
            buffer = np.delete(buffer, rows[is_full_duplicate])
            block_ids = np.delete(block_ids, rows[is_full_duplicate])
            buffer_limit = max(buffer_limit, 2 * len(buffer))
        passages, senders = _unpack_messages(table.filter(~is_metadata), buffer.dtype)
        buffer = np.concatenate([buffer, passages])
        block_ids = np.concatenate([block_ids, senders])
    runs, rows = _find_repeated_windows(buffer, length)
    yield _pack_messages(runs, block_ids[rows])


def _find_repeated_windows(
    passages: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of windows that also occur under a smaller id, and each run's passage index."""
    width = _passage_width(length)
    runs = passages["run"]
    text = PaddedBytes(passages["bytes"].ravel(), length)
    suffixes = text.suffix_array(
        arrays.concat_ranges(np.arange(len(runs)) * width, runs["windows"])
    )
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[1:] = text.common_prefixes(suffixes[:-1], suffixes[1:]) < length
    ids = np.ascontiguousarray(passages["id"])[suffixes // width]
    min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    repeated = np.sort(suffixes[ids > min_ids])
    starts, counts = arrays.find_runs(
        repeated - np.arange(len(repeated)), repeated // width
    )
    rows, offsets = np.divmod(repeated[starts], width)
    return _build_records(_RUN_DTYPE, runs["position"][rows] + offsets, counts), rows


def _merge_bucket_results(messages: pa.Table, length: int) -> pa.Table:
    """Merge a block's bucket results into spans per document, omitting documents without any."""
    senders = arrays.to_numpy(messages["sender"])
    documents, _ = _unpack_messages(
        messages.filter(senders == _DOCUMENTS), _DOCUMENT_DTYPE
    )
    duplicates, _ = _unpack_messages(
        messages.filter(senders == _COPIES), _DUPLICATE_RUN_DTYPE
    )
    matches, _ = _unpack_messages(messages.filter(senders >= 0), _RUN_DTYPE)
    match_positions = _expand_runs(matches)
    duplicate_positions = _expand_runs(duplicates)
    is_repeat = np.zeros(
        max(match_positions.max(initial=0), duplicate_positions.max(initial=0)) + 1,
        bool,
    )
    is_repeat[match_positions] = True

    # A duplicate in a later document is always a repeat; any other inherits its original's flag.
    # Propagation takes two passes when the original was itself split into single windows.
    duplicate_ids, original_ids = (
        documents["id"][_document_indices_at(documents, duplicates[field])]
        for field in ("position", "original")
    )
    is_repeat[_expand_runs(duplicates[duplicate_ids > original_ids])] = True
    original_positions = arrays.concat_ranges(
        duplicates["original"], duplicates["windows"]
    )
    for _ in range(2):
        is_repeat[duplicate_positions] |= is_repeat[original_positions]
    return _merge_windows(is_repeat, documents, length)


def _merge_windows(
    is_repeat: np.ndarray, documents: np.ndarray, length: int
) -> pa.Table:
    """Merge overlapping or adjacent windows into spans within each document."""
    starts, window_counts = arrays.find_runs(is_repeat)
    starts, ends = (
        starts[is_repeat[starts]],
        (starts + window_counts + length - 1)[is_repeat[starts]],
    )
    rows = _document_indices_at(documents, starts)
    is_span_start = (starts > np.roll(ends, 1)) | (np.diff(rows, prepend=-1) > 0)
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
    bounds = [
        (positions - documents["position"][rows]).astype(np.int32)
        for positions in (starts, ends)
    ]
    first_indices, counts = arrays.find_runs(rows)
    spans = arrays.to_lists(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), counts
    )
    return pa.table(
        {
            **{
                field: documents[field][rows[first_indices]]
                for field in ("id", "version")
            },
            "spans": spans,
        }
    )


def _document_indices_at(documents: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(documents["position"], positions, "right") - 1


def _expand_runs(runs: np.ndarray) -> np.ndarray:
    return arrays.concat_ranges(runs["position"], runs["windows"])


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _pack_messages(
    records: np.ndarray, receivers: np.ndarray, sender: int = 0
) -> pa.Table:
    """Serialize the records into one row per receiver.

    Records are compressed here because the shuffle codec performs poorly on short text fragments.
    """
    order = np.argsort(receivers)
    starts, counts = arrays.find_runs(receivers[order])
    data = records.take(order).view(np.uint8)
    bounds = arrays.offsets(counts) * records.itemsize
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "records": pa.array(
                [compress(data[a:b]) for a, b in pairwise(bounds)], pa.binary()
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed rows, returning the records and each record's sender."""
    payloads = list(
        map(
            zstandard.ZstdDecompressor().decompress,
            arrays.to_numpy(messages["records"]),
        )
    )
    counts = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    senders = np.repeat(arrays.to_numpy(messages["sender"]), counts)
    return np.frombuffer(b"".join(payloads), dtype), senders
