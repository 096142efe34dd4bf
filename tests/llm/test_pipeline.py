"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    generate_text,
    vocabulary_path,
    with_conflicting_columns,
)
from tripmart.llm.frames import with_row_position
from tripmart.sources.spines import create_local_table
from tripmart.sources.workspace import get_persisted_names, materialize

SHARED_PASSAGE = generate_text(500, 60)
CLEAN_DOCS = {n: generate_text(n, 200, "bb" if n % 2 else "aa") for n in range(30)}
DIRTY_DOCS = {
    30: None,
    31: "12345 !!!",
    32: CLEAN_DOCS[0],
    33: generate_text(33, 20_000),
    34: generate_text(33, 20_000) + " more",
    35: f"{generate_text(35, 200)}\n{SHARED_PASSAGE}",
    36: f"{SHARED_PASSAGE}\n{generate_text(36, 200)}",
    None: generate_text(37, 200),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rows = [
        (
            doc_id,
            text,
            "bb" if doc_id in CLEAN_DOCS and doc_id % 2 else "aa",
            ["x", "y", None][n % 3],
            None,
        )
        for n, (doc_id, text) in enumerate((CLEAN_DOCS | DIRTY_DOCS).items())
    ]
    docs_df = with_conflicting_columns(
        create_local_table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    )
    rows_by_stage = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns and conflicting_columns_preserved(
            docs_df.collect()
        )
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_language_id_drops_only_documents_with_no_detected_language(results):
    assert {*CLEAN_DOCS, *DIRTY_DOCS} - {
        row.doc_id for row in results["language_id"]
    } == {30, 31}


def test_removes_exact_and_near_duplicates(results):
    doc_id_counts = Counter(row.doc_id for row in results["simhash_near_dedup"])
    assert doc_id_counts == Counter([*CLEAN_DOCS, 33, 35, 36, None])


def test_keeps_only_first_occurrence_of_repeated_passage(results):
    expected = (
        CLEAN_DOCS | DIRTY_DOCS | {36: DIRTY_DOCS[36].removeprefix(SHARED_PASSAGE)}
    )
    assert len(results["suffix_array_dedup"]) == len(results["simhash_near_dedup"])
    for row in results["suffix_array_dedup"]:
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )


def test_encodes_all_mixed_rows_including_upsampled_duplicates(results):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    mixed_rows = results["source_mixing"]
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in mixed_rows
    )
    assert (
        Counter((row.doc_id, *row.ids) for row in results["bpe_encoding"]) == expected
    )


def test_encoded_row_positions_match_storage_order(spark, tmp_path):
    docs_df = create_local_table(
        spark,
        [(n, generate_text(n, n), None, None, None) for n in range(90)],
        DOCUMENTS_SCHEMA,
    )
    sorted_df = docs_df.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    sorted_df.write.parquet(f"{tmp_path}/t")
    _, encode = corpus_pipeline.STAGES[-1]
    encoded_df = encode(spark, spark.read.parquet(f"{tmp_path}/t"), "unused")
    assert sorted(row[:2] for row in encoded_df.collect()) == [
        (n, n) for n in range(90)
    ]
    assert (
        with_row_position(docs_df, "position").filter("position IS NULL").count() == 90
    )


def test_empty_input_returns_no_rows_and_persists_only_result(new_session, tmp_path):
    create_local_table(new_session, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    persisted_before = get_persisted_names(new_session)
    assert corpus_pipeline.run(new_session, str(tmp_path)).collect() == []
    assert len(get_persisted_names(new_session) - persisted_before) == 1
