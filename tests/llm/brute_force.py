"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Sequence

import xxhash


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    )
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = (
        2 * bits.count("1") > len(hashes) for bits in zip(*hashes, strict=True)
    )
    return sum(bit << (63 - position) for position, bit in enumerate(majority_bits))


def connected_components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    labels: list[int | None] = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if labels[index := stack.pop()] is None:
                labels[index] = root
                distances = (
                    (fingerprints[index] ^ other).bit_count() for other in fingerprints
                )
                stack += [
                    n
                    for n, distance in enumerate(distances)
                    if distance <= max_distance
                ]
    return labels


def repeated_spans(
    rows: Sequence[tuple[int | None, str | None]], window_size: int
) -> list[list[tuple]]:
    """Return each row's maximal byte spans covered by windows that also occur at a smaller ID."""
    texts = [
        (doc_id, b"" if doc_id is None else (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, text in texts:
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    spans = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                mask[start : start + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def split_around_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    """Return the byte segments of `text` that lie outside the given spans."""
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
