"""Tests for suffix array construction and substring deduplication."""

import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tripmart.llm.queries import repeated_passages
from tripmart.llm.repeats import (
    PartitionConfig,
    find_repeats,
    bytes_outside_spans,
    remove_repeats,
)
from tripmart.llm.suffix_array import PaddedBytes

REPEATED_NOTICE = "This notice stands in very many of the documents, word for word."
EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, "short"),
    (3, "a" * 700),
    (4, "a" * 49),
    (5, "b" + "a" * 50 + "b"),
    (6, "ab" * 200 + "\0" * 80),
    (7, "\0" * 60 + "ba" * 40),
    (8, generate_text(1) * 3),
    (-9, generate_text(2)),
    (10, generate_text(2)),
    (10, generate_text(2)),
    (10, generate_text(3) + generate_text(1)),
    (None, generate_text(2)),
    (11, generate_text(4, 12_000)),
    (12, generate_text(4, 12_000)[30_000:40_000] + generate_text(5, 30, "cc")),
    (2**62, generate_text(5, 30, "cc")),
    *(
        (100 + n, f"{generate_text(n, 8)} {REPEATED_NOTICE} {generate_text(-n, n % 5)}")
        for n in range(60)
    ),
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 1, 2, 255]), st.booleans()), max_size=90)
)
def test_two_stage_sort_orders_any_subset_of_suffixes(positions):
    data = bytes(byte for byte, _ in positions)
    text = PaddedBytes(np.frombuffer(data, np.uint8), depth=len(data) + 1)
    for starts in (
        np.arange(len(data)),
        np.flatnonzero([selected for _, selected in positions]),
    ):
        suffix_array = text.suffix_array(starts)
        suffixes = [data[start:] for start in suffix_array]
        assert suffixes == sorted(data[start:] for start in starts)
        expected_lcp = [
            len(commonprefix(pair))
            for pair in zip(suffixes, suffixes[1:], strict=False)
        ]
        assert (
            text.common_prefixes(suffix_array[:-1], suffix_array[1:]).tolist()
            == expected_lcp
        )


@pytest.mark.parametrize(
    ("length", "sizing"),
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(4_000, 100, 5)),
        (9, PartitionConfig(60_000, 5_000, 50)),
    ],
    ids=["one block", "many blocks and crowded anchors", "short windows"],
)
def test_repeated_spans_match_brute_force(spark, length, sizing):
    docs_df = with_conflicting_columns(make_text_df(spark, EDGE_CASE_ROWS))
    rows = find_repeats(docs_df, length, output_col="spans", sizing=sizing).collect()
    expected = dict(
        zip(
            EDGE_CASE_ROWS,
            brute_force.repeated_spans(EDGE_CASE_ROWS, length),
            strict=True,
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and conflicting_columns_preserved(rows)
    assert {
        (row.doc_id, row.text): list(map(tuple, row.spans)) for row in rows
    } == expected


def test_bucket_overflow_does_not_drop_spans(new_session):
    new_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(n, REPEATED_NOTICE + "!" * (n % 3)) for n in range(40)]
    repeats_df = find_repeats(
        make_text_df(new_session, rows), sizing=PartitionConfig(70, 1, 1_000)
    )
    assert [
        spans for *_, spans in collect_sorted_rows(repeats_df)
    ] == brute_force.repeated_spans(rows, 50)


def test_windows_do_not_cross_document_boundaries(spark):
    rows = [
        (1, generate_text(1) + REPEATED_NOTICE[:32]),
        (2, REPEATED_NOTICE[32:] + generate_text(2)),
        (3, REPEATED_NOTICE),
    ]
    assert (
        collect_sorted_rows(find_repeats(make_text_df(spark, rows)), "repeats")
        == [([],)] * 3
    )


def test_byte_removal_is_exact_and_text_removal_respects_utf8_boundaries(spark):
    # At each end of the passage, the differing characters share one of their two UTF-8 bytes.
    docs_df = make_text_df(
        spark,
        [
            (1, f"é{REPEATED_NOTICE}é"),
            (2, f"xĩ{REPEATED_NOTICE}èy"),
            (3, None),
            (4, REPEATED_NOTICE),
        ],
    )
    remaining_bytes_df = (
        find_repeats(docs_df)
        .filter("doc_id = 2")
        .select(bytes_outside_spans("text", "repeats"))
    )
    assert remaining_bytes_df.first()[0] == b"x\xc4\xa8y"
    assert collect_sorted_rows(remove_repeats(docs_df)) == [
        (1, f"é{REPEATED_NOTICE}é"),
        (2, "xy"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_text_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small_source):
    rows = sorted((row["doc_id"], row["text"]) for row in read_sample_rows("documents"))
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force.repeated_spans(rows, 50), strict=True
    ):
        num_bytes = len(text.encode())
        remaining = b"".join(brute_force.split_around_spans(text, spans))
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert collect_sorted_rows(repeated_passages(spark, small_source)) == expected
