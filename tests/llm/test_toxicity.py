"""Tests for the label model and toxicity classifier. All abusive text here is synthetic."""

import zlib

import numpy as np
import pytest

from tests.deliveries import sample_data_dir
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tripmart.llm.label_model import fit_label_model
from tripmart.llm.queries import document_toxicity
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model
from tripmart.sources.spines import create_local_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, *texts):
    docs_df = with_conflicting_columns(
        make_text_df(spark, [(None, text) for text in texts])
    )
    rows = score_toxicity(docs_df, model).collect()
    assert conflicting_columns_preserved(rows)
    return [row.score for row in rows]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.3], [0.7, 0.6, 0.5, 0.4, 0.3]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    correlated_votes = votes[:, 2] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(np.int8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        true_labels @ votes.astype(int) / votes.sum(0), abs=0.03
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 2]
    assert model.correlations[2, 5] > 0.8 > 0.05 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 1, 0, 0, 1], [0, 1, 1, 0, 0, 1]])
    )
    assert correlated_posterior < 0.5 < independent_posterior


def test_classifier_learns_terms_not_covered_by_labeling_functions(spark):
    toxic_phrases = [
        "idiot loser",
        "pathetic scum",
        "shut up moron",
        "worthless stupid creep",
    ]
    rows = [(n, generate_text(n, 20)) for n in range(300)]
    rows += [
        (300 + n, f"{generate_text(-n, 20)} {toxic_phrases[n % 4]} snarfle")
        for n in range(60)
    ]
    model = train_toxicity_model(make_text_df(spark, rows))
    assert max(model.weights, key=model.weights.get).startswith("sna")
    learned_term_score, clean_score = score_texts(
        spark, model, "what a snarfle", generate_text(1_000)
    )
    assert learned_term_score > 0.5 > clean_score


def test_mines_lexicons_from_dirty_labels_and_detects_toxicity_in_long_text(spark):
    rows = [
        (n, f"{generate_text(n, 20, 'cc')} {'жужжало' * (n % 6 == 0)}")
        for n in range(300)
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, [*rows, rows[0], (None, "x"), (300, None)])
    )
    labels = [(n, int(n % 6 == 0)) for n in range(150)] + [
        (0, 0),
        (None, 1),
        (200, None),
        (999, 1),
    ]
    model = train_toxicity_model(
        docs_df, create_local_table(spark, labels, LABELS_SCHEMA)
    )
    assert any("жужжало" in voter.terms for voter in model.voters)
    long_text = generate_text(1, 100_000, "cc")
    null_score, empty_score, clean_score, toxic_score = score_texts(
        spark, model, None, "", long_text, f"{long_text} ЖУЖЖАЛО!"
    )
    assert null_score == empty_score < 0.1 and clean_score < 0.5 < toxic_score


def test_model_trained_on_empty_input_returns_low_scores(spark):
    model = train_toxicity_model(
        make_text_df(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert score_texts(spark, model) == []
    assert score_texts(spark, model, "anything") == [pytest.approx(0.1)]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = document_toxicity(spark, str(sample_data_dir("sf0.1"))).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    positive_rates = [
        np.mean([row.predicted for row in held_out if true_labels[row.doc_id] == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9
