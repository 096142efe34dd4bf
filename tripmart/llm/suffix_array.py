"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of one bucket's text.

Only S-type suffixes (those smaller than their successor) are sorted directly. The remaining L-type
suffixes are induced: each is placed when a scan of the first-byte buckets reaches its successor.
"""

import numpy as np

from tripmart.llm.arrays import offsets, concat_ranges, ranks


class PaddedBytes:
    """A zero-padded byte buffer that supports 8-byte reads at any offset."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.data = data
        self.depth = depth
        padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
        self.words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def suffix_array(self, starts: np.ndarray) -> np.ndarray:
        """Sort the suffixes at the ascending offsets `starts` by at least `depth` leading bytes."""
        if not len(starts):
            return starts
        is_s_type = self._smaller_than_successor()
        is_requested = np.zeros(len(is_s_type), bool)
        is_requested[starts] = True
        # Inducing an L-type suffix requires all its successors, up to the next S-type suffix.
        s_positions = np.flatnonzero(is_s_type)
        run_ends = starts[~is_s_type[starts] & ~is_requested[starts + 1]]
        needs_sort = is_requested.copy()
        needs_sort[
            concat_ranges(
                run_ends + 1,
                s_positions[np.searchsorted(s_positions, run_ends)] - run_ends,
            )
        ] = True

        s_suffixes = self._sort_directly(np.flatnonzero((needs_sort & is_s_type)[:-1]))
        order = self._induce(s_suffixes, needs_sort & ~is_s_type)
        return order[is_requested[order]]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at `depth`."""
        lcp = np.minimum(len(self.data) - np.maximum(left, right), self.depth)
        active_idx = np.arange(len(left))
        for offset in range(0, self.depth, 8):
            difference = self.words[left + offset] ^ self.words[right + offset]
            is_equal = difference == 0
            mismatch_idx = active_idx[~is_equal]
            diff_bits = difference[~is_equal]
            equal_bytes = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(
                np.int64
            )
            lcp[mismatch_idx] = np.minimum(lcp[mismatch_idx], offset + equal_bytes)
            active_idx = active_idx[is_equal]
            left = left[is_equal]
            right = right[is_equal]
        return lcp

    def _smaller_than_successor(self) -> np.ndarray:
        """Return a mask of the S-type suffixes, with a trailing True for the empty suffix."""
        data = self.data
        is_s_type = np.concatenate([data[:-1] < data[1:], [False, True]])
        # Every position in a run of identical bytes has the type of the run's last position.
        ties = np.flatnonzero(data[:-1] == data[1:])
        run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
        is_s_type[ties] = np.repeat(
            is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
        )
        return is_s_type

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by a few bytes per pass, re-sorting only the suffixes that are still tied."""
        tied_idx = np.arange(len(suffixes))
        keys = self.words[suffixes].byteswap()
        prefix_len = 8
        while len(tied_idx):
            # After the first pass the keys are nearly sorted, which a merge sort exploits.
            order = np.argsort(keys, kind="quicksort" if prefix_len == 8 else "stable")
            keys = keys[order]
            sorted_suffixes = suffixes[tied_idx[order]]
            suffixes[tied_idx] = sorted_suffixes
            if prefix_len >= self.depth:
                break
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            tied_idx = tied_idx[is_tied]
            group_ids = np.cumsum(is_boundary[:-1][is_tied], dtype=np.uint64)
            step = (64 - max(len(tied_idx), 1).bit_length()) // 8
            next_bytes = self.words[
                sorted_suffixes[is_tied] + prefix_len
            ].byteswap() >> (64 - 8 * step)
            keys = (group_ids << (8 * step)) | next_bytes
            prefix_len = prefix_len + step
        return suffixes

    def _induce(self, s_suffixes: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Induce the L-type suffixes at the head of each bucket, before its sorted `s_suffixes`."""
        data = self.data
        l_counts = np.bincount(data[is_l_type[:-1]], minlength=256)
        s_counts = np.bincount(data[s_suffixes], minlength=256)
        bounds = offsets(l_counts + s_counts)
        order = np.empty(bounds[-1], np.int64)
        order[concat_ranges(bounds[:-1] + l_counts, s_counts)] = s_suffixes
        heads = bounds[:-1].copy()

        def place_predecessors(suffixes: np.ndarray) -> None:
            predecessors = suffixes[is_l_type[suffixes - 1]] - 1
            predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
            buckets = data[predecessors]
            order[heads[buckets] + ranks(buckets)] = predecessors
            heads[:] += np.bincount(buckets, minlength=256)

        place_predecessors(np.array([len(data)]))
        for bucket in np.flatnonzero(l_counts + s_counts):
            position = bounds[bucket]
            while position < (head := heads[bucket]):
                place_predecessors(order[position:head])
                position = head
            place_predecessors(order[position : bounds[bucket + 1]])
        return order
