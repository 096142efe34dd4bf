"""Vectorized tokenization of text batches, with a rolling hash for arbitrary character spans."""

from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import regex

from tripmart.llm import arrays

SPACE, LETTER, DIGIT, SYMBOL, MARK = range(5)
# Texts are processed in chunks of this many bytes to fit in the CPU cache.
CHUNK_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens:
    """A batch of lowercased texts, tokenized into runs of letters, digits or other symbols.

    Combining marks are treated as letters. `starts`, `ends`, `kinds` and `rows` (the index of the
    source text) hold one entry per token. With `words_only`, non-letters are treated as spaces.
    """

    def __init__(self, texts: Sequence[str], words_only: bool = False) -> None:
        lowercased = [text.lower() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), "<u4"
        )
        text_starts = arrays.offsets(np.fromiter(map(len, lowercased), np.int64) + 1)
        kinds = _character_kinds().take(code_points)
        self.has_letter = np.logical_or.reduceat(kinds == LETTER, text_starts[:-1])
        kinds[kinds == MARK] = LETTER
        if words_only:
            kinds *= kinds == LETTER
            code_points = np.where(kinds, code_points, ord(" "))

        starts, lengths = arrays.find_runs(kinds)
        non_space_runs = np.flatnonzero(kinds[starts])
        self.starts = starts[non_space_runs]
        self.ends = (starts + lengths)[non_space_runs]
        self.kinds = kinds[self.starts]
        self.rows = arrays.segment_ids(
            np.diff(np.searchsorted(self.starts, text_starts))
        )
        powers, self._inverses = _hash_powers(
            max(len(code_points), CHUNK_BYTES).bit_length()
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[: len(code_points)], out=self._sums[1:])

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each span [start, end)."""
        return arrays.mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


@cache
def _character_kinds() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(all_chars), SYMBOL, np.uint8)
    patterns_by_kind = {
        SPACE: r"\s+",
        LETTER: r"\p{L}+",
        DIGIT: r"\p{N}+",
        MARK: r"\p{M}+",
    }
    for kind, pattern in patterns_by_kind.items():
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return kinds


@lru_cache(maxsize=2)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first 2 ** bits powers of the hash base and of its modular inverse."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
