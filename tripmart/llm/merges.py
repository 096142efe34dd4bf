"""Exact BPE encoding: repeatedly apply the lowest-rank merge, leftmost first, until none applies."""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tripmart.llm import arrays

# Vectorised merging is quadratic in word length, so longer words use a heap instead.
_SHORT_WORD_LENGTH = 48


class Merges:
    """BPE merge rules in rank order, each given as (left id, right id, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(_pair_keys(left_ids, right_ids))
        self._results = merged_ids.copy()

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Return the merged ids of each word (a slice of `symbols`). Mutates `symbols` in place."""
        token_counts = lengths.copy()
        for word in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            ids = self._merge_long(symbols[starts[word] :][: lengths[word]].tolist())
            symbols[starts[word] :][: len(ids)], token_counts[word] = ids, len(ids)

        # Batch words by length, longest first. After one merge, a word moves to the next batch.
        max_length = lengths[lengths <= _SHORT_WORD_LENGTH].max(initial=1)
        words = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            new_ids = symbols[starts[new_words, None] + np.arange(length)]
            next_ids = np.pad(new_ids[:, 1:], ((0, 0), (0, 1)), constant_values=-1)
            words = np.concatenate([words, new_words])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate([ranks, self._ranks(new_ids, next_ids)])

            merge_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(words)), merge_positions] >= len(self._results)
            symbols[starts[words[done], None] + np.arange(length)] = ids[done]
            token_counts[words[done]] = length
            words = words[~done]
            ids, ranks = self._merge_at(
                ids[~done], ranks[~done], merge_positions[~done]
            )
        return arrays.to_lists(
            symbols[arrays.concat_ranges(starts, token_counts)], token_counts
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 if it has no merge rule."""
        indices = self._pairs.get_indexer(_pair_keys(left_ids, right_ids).ravel())
        return indices.astype(np.uint32).reshape(left_ids.shape)

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `cols` in each row. `ranks` holds the rank of each adjacent pair."""
        rows = np.arange(len(ids))
        length = ids.shape[1] - 1
        merged_ids = ids[rows, cols] = self._results[ranks[rows, cols]]
        keep_mask = np.arange(length + 1) != cols[:, None] + 1
        ids, ranks = (
            matrix[keep_mask].reshape(len(rows), length) for matrix in (ids, ranks)
        )
        next_ids = np.where(
            cols + 1 < length, ids[rows, np.minimum(cols + 1, length - 1)], -1
        )
        prev_ids = np.where(cols > 0, ids[rows, cols - 1], -1)
        ranks[rows, cols - 1] = self._ranks(prev_ids, merged_ids)
        ranks[rows, cols] = self._ranks(merged_ids, next_ids)
        return ids, ranks

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        get_rank = self._rank_by_pair.get
        heap = [(get_rank(pair), pos) for pos, pair in enumerate(pairwise(ids))]
        heap = sorted(entry for entry in heap if entry[0] is not None)
        ids.append(None)
        next_links = list(range(1, len(ids) + 1))
        prev_links = list(range(-1, len(ids) - 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_links[pos]
            if get_rank((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = int(self._results[rank]), None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            for left, right in ((prev_pos, pos), (pos, next_pos)):
                if (rank := get_rank((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id is not None]

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(key, 1 << 32): rank for rank, key in enumerate(self._pairs.tolist())
        }


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.int64) << 32) | right_ids
