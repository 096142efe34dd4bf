"""Tests for the transducer lexicon and for BPE encoding and decoding against `tokenizers`."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_text_df,
    vocabulary_path,
    with_conflicting_columns,
)
from tripmart.errors import ConfigError
from tripmart.llm import arrays, bpe
from tripmart.llm.queries import document_tokens
from tripmart.llm.transducer import Transducer, compile_transducer
from tripmart.llm.vocabulary import Vocabulary
from tripmart.sources.spines import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's WE'LL 'tis ''s x'd, 3.14159 ½²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "İstanbul ΟΔΟΣ Straße é ́ Å ǅ ﬁ 한글 하 日本語 😀👍🏽",
    "a\xa0b\x85c\x1cd e​f\0g\xadh﻿",
    "a" * 5_001 + " " + "!?" * 700 + " " + generate_text(1, 500).replace(" ", ""),
    generate_text(2, 40_000),
    generate_text(3, 50, "cc").upper(),
    generate_text(3, 50, "cc").upper(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_path())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def build_transducer(output_dir, entries):
    (output_dir / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(output_dir / "lexicon"))


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"": [], b"s": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    # Expected states: start, "alk", "ump", end of stem, "i" and "in", end of word, and final.
    assert build_transducer(tmp_path, entries).state_count == 1 + 3 + 3 + 1 + 2 + 1 + 1


words = st.text("abé", min_size=1, max_size=5).map(str.encode)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(words, st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    st.lists(words),
)
def test_transducer_accepts_exactly_the_lexicon_words(
    tmp_path_factory, entries, extra_words
):
    lookup_words = [*extra_words, *entries]
    transducer = build_transducer(tmp_path_factory.mktemp("lexicon"), entries)
    result = transducer.lookup(*arrays.from_binary(pa.array(lookup_words, pa.binary())))
    assert arrays.to_lists(*result).to_pylist() == [
        entries.get(word, []) for word in lookup_words
    ]


def encode_without_lexicon(vocabulary, text):
    strings = pa.array(
        [string.decode() for string in text.encode().split()], pa.string()
    )
    return vocabulary.merge(vocabulary.split(strings).flatten()).flatten().to_pylist()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("aeinrst'.! 1É", max_size=120))
def test_split_and_merge_match_reference_tokenizer(vocabulary, tokenizer, text):
    assert encode_without_lexicon(vocabulary, text) == tokenizer.encode(text).ids


def test_character_classes_match_reference_tokenizer(vocabulary, tokenizer):
    characters = map(chr, [*range(0x500), *range(0x2000, 0x2070)])
    text = " ".join(f"{c} a{c}b .{c}. {c}{c}" for c in characters)
    assert encode_without_lexicon(vocabulary, text) == tokenizer.encode(text).ids


@pytest.mark.parametrize("max_words", [0, 300])
def test_lexicon_size_does_not_affect_output(spark, vocabulary, tokenizer, max_words):
    docs = with_conflicting_columns(
        make_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    encoded_df = bpe.encode(docs, bpe.build_lexicon(docs, vocabulary, max_words))
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert [
        row.text for row in rows
    ] == EDGE_CASE_TEXTS and conflicting_columns_preserved(rows)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    df = create_local_table(
        spark, [(None,), ([None, -5, 320, 10**6],)], "ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(df, vocabulary), "decoded") == [
        ("",),
        ("a</w>",),
    ]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ConfigError, match="word-level"):
        Vocabulary(vocabulary_path("byte_bpe_50k.json"))


def test_document_tokens_hashes_ids_and_decoded_text(spark, small_source, tokenizer):
    expected = []
    for row in read_sample_rows("documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(document_tokens(spark, small_source)) == sorted(expected)
