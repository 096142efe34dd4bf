"""A word-level BPE vocabulary in the JSON format of the `tokenizers` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tripmart.errors import ConfigError
from tripmart.llm import arrays
from tripmart.llm.merges import Merges

# Required normalization and pre-tokenization settings. They ensure that no word spans whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin and Cyrillic characters and common punctuation. Text limited to these is already
# in NFC, and their character classes and lowercase forms are the same in all Unicode versions.
_NFC_STABLE_PATTERN = r"^[\x21-\x7E\xA1-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}]*$"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class Vocabulary:
    """BPE tokens and ranked merges, with their normalization and pre-tokenization rules."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec, path)
        model = spec["model"]
        token_to_id = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {id_: token for token, id_ in token_to_id.items()}
        id_to_token |= {id_: token.decode() for token, id_ in self._special.items()}
        self.tokens = pa.array(
            [id_to_token.get(id_) for id_ in range(max(id_to_token) + 1)], pa.string()
        )

        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [token_to_id[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs]
        )
        empty_model_spec = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._preparation = json.dumps(spec | empty_model_spec)

    def split(self, strings: pa.Array) -> pa.ListArray:
        """Normalize and split strings into UTF-8 words. Inputs must contain no ASCII whitespace."""
        fast_path_mask = pc.match_substring_regex(strings, _NFC_STABLE_PATTERN)
        for token in self._special:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(strings, token.decode())
            )
        find_words = regex.compile(WORD_PATTERN).findall
        words = []
        for string, use_fast_path in zip(
            *map(arrays.to_numpy, (strings, fast_path_mask)), strict=True
        ):
            if use_fast_path:
                lowercased = string.lower()
                words.append(
                    (lowercased,) if lowercased.isalpha() else find_words(lowercased)
                )
            else:
                words.append(self._split_unusual(string))
        return pa.array(words, pa.list_(pa.binary()))

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode the words from `split` as BPE token ids. A special token maps to a single id."""
        data, sizes = arrays.from_binary(words)
        symbols = self._inner_ids[data]
        last_idx = arrays.offsets(sizes)[1:] - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        for token, id_ in self._special.items():
            is_token = arrays.to_numpy(pc.equal(words, token))
            symbols[last_idx[is_token]], sizes[is_token] = id_, 1
        return self._merges.apply(symbols, last_idx + 1 - sizes, sizes)

    def _split_unusual(self, string: str) -> list[bytes]:
        """Split a string using `tokenizers`, since the result can depend on its Unicode tables."""
        words = []
        for segment in self._special_pattern.split(string):
            if segment.encode() in self._special:
                words.append(segment.encode())
                continue
            normalized = self._preparer.normalizer.normalize_str(segment)
            for pre_token, _ in self._preparer.pre_tokenizer.pre_tokenize_str(
                normalized
            ):
                words.append(bytes(map(_CHAR_TO_BYTE.get, pre_token)))
        return words

    @cached_property
    def _preparer(self) -> Tokenizer:
        return Tokenizer.from_str(self._preparation)

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(
            (token.decode() for token in self._special), key=len, reverse=True
        )
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


def _check_supported(spec: dict, path: str | Path) -> None:
    model = spec["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        and all(
            regex.fullmatch(r"<\S*\w\S*>", token["content"])
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ConfigError(
            f"{path} is not a lower-casing, word-level BPE vocabulary over bytes"
        )
