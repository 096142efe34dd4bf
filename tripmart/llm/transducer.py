"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token ids.

Each arc consumes one byte and emits zero or more ids. Ids are emitted on the earliest arc where all
words that use it share them, and states with identical arcs are merged, so words share both
prefixes and suffixes. This is the minimal subsequential transducer of Mihov and Maurel (2001).

The file is an array of 32-bit integers: the arc count, the start state, each arc's key
(state * 256 + byte, ascending), each arc's target state, the output offsets, and all outputs.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np

from tripmart.llm import arrays

# End-of-word sentinel that labels the arcs to the final state. This byte never occurs in UTF-8.
_END = 0xFE
_FINAL = 0
# Longer words are not compiled; they are too rare to justify the extra states.
MAX_WORD_BYTES = 64


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that accepts exactly the given words and emits their ids."""
    words = sorted(word + bytes([_END]) for word in entries)
    outputs = [tuple(entries[word[:-1]]) for word in words]
    states: dict[tuple, int] = {(): _FINAL}

    def build_state(lo: int, hi: int, depth: int, num_emitted: int) -> int:
        """Return the state id for words[lo:hi] after `depth` shared bytes and `num_emitted` ids."""
        arcs = []
        while lo < hi:
            word = words[lo]
            byte = word[depth]
            end = bisect_left(words, word[:depth] + bytes([byte + 1]), lo, hi)
            output_prefix = (
                commonprefix(outputs[lo:end]) if end > lo + 1 else outputs[lo]
            )
            target = (
                _FINAL
                if byte == _END
                else build_state(lo, end, depth + 1, len(output_prefix))
            )
            arcs.append((byte, target, output_prefix[num_emitted:]))
            lo = end
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(0, len(words), 0, 0)
    arcs = list(chain.from_iterable(states))
    sections = [
        [len(arcs), start_state],
        (
            state_id * 256 + byte
            for out_arcs, state_id in states.items()
            for byte, _, _ in out_arcs
        ),
        (target for _, target, _ in arcs),
        arrays.offsets([len(ids) for _, _, ids in arcs]),
        chain.from_iterable(ids for _, _, ids in arcs),
    ]
    return b"".join(np.fromiter(section, "<u4").tobytes() for section in sections)


class Transducer:
    """A compiled FST, memory-mapped read-only so all workers on an executor share one copy."""

    def __init__(self, path: str) -> None:
        content = np.asarray(np.memmap(path, "<u4", mode="r"))
        num_arcs, self._start = content[:2].tolist()
        sections = np.split(content[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self._keys, self._targets, self._bounds, self._outputs = sections

    @property
    def state_count(self) -> int:
        return self._start + 1

    def lookup(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up all the words concatenated in `data` in one vectorized traversal.

        Returns the ids of the accepted words in order, and the id count per word (0 if unknown).
        """
        ends = arrays.offsets(sizes)[1:]
        data = np.insert(data, ends, _END)
        word_idx = np.arange(len(sizes) if len(self._keys) else 0)
        positions = (ends - sizes)[word_idx] + word_idx
        states = np.full(len(word_idx), self._start, np.uint32)
        arc_taken = np.zeros(len(data), np.int32)
        accepted = np.zeros(len(sizes), bool)
        while len(word_idx):
            keys = (states << 8) | data[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            states = self._targets[arcs]
            arc_taken[positions] = arcs
            accepted[word_idx[has_arc & (states == _FINAL)]] = True
            active = has_arc & (states != _FINAL)
            word_idx = word_idx[active]
            positions = positions[active] + 1
            states = states[active]

        arcs = arc_taken[np.repeat(accepted, sizes + 1)]
        starts = self._bounds[arcs].astype(np.int64)
        output_lengths = self._bounds[arcs + 1] - starts
        counts = np.diff(
            arrays.offsets(output_lengths)[arrays.offsets((sizes + 1) * accepted)]
        )
        return (
            self._outputs[arrays.concat_ranges(starts, output_lengths)].astype(
                np.int32
            ),
            counts,
        )
