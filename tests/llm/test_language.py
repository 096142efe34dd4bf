"""Tests for language identification on held-out documents and edge-case texts."""

import zlib

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tripmart.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tripmart.llm.queries import document_languages
from tripmart.sources.spines import create_local_table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    # Add a loanword that is spelled like one language but only occurs in another.
    rows += [(None, "schungverberein", "aa")] * 3 + [
        (1, None, "dd"),
        (2, "unlabelled", None),
    ]
    return train_language_model(
        with_conflicting_columns(create_local_table(spark, rows, LABELLED_SCHEMA))
    )


def test_known_word_takes_precedence_over_character_ngrams(model):
    languages, _ = model.predict(["schungverberein", "schungverbereinlich"])
    assert languages.tolist() == ["aa", "bb"]


def test_unseen_words_back_off_to_single_characters(model):
    languages, scores = model.predict(
        ["kakakikikukutatata", "xxlichxx", "ЖЖЖ", "日本語"]
    )
    assert languages.tolist() == ["aa", "bb", "cc", "aa"]
    assert min(scores[:3]) > 0.5 and scores[3] == 0


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    digit_prefixed_text = "1 " * 200_000 + generate_text(1, 5, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ́ 😀"),
        (None, digit_prefixed_text),
        *[(4, generate_text(99, 9, "bb"))] * 2,
    ]
    docs = with_conflicting_columns(make_text_df(spark, rows)).selectExpr(
        "*", "-1 AS score"
    )
    predictions = collect_sorted_rows(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[1:4] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [language for _, language, _ in predictions[:1] + predictions[4:]] == [
        "cc",
        "bb",
        "bb",
    ]
    filtered_rows = filter_by_language_score(docs, model).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (None, -1),
        (4, -1),
        (4, -1),
    ]
    assert conflicting_columns_preserved(filtered_rows)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_local_table(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert model.predict(["words"])[0].tolist() == ["und"]


def test_document_languages_is_accurate_on_held_out_documents(spark, sample_source):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    rows = document_languages(spark, sample_source).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.98
