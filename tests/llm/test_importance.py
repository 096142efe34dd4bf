"""Tests for importance weighting and resampling."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tripmart.llm.importance import fit_log_ratios, kth_largest, resample
from tripmart.llm.queries import quality_sample, read_documents
from tripmart.sources.spines import create_local_table


@pytest.mark.parametrize("k", [0, 1, 1_234, 3_000, 3_001])
def test_kth_largest_is_exact(spark, k):
    rng = random.Random(1)
    keys = sorted((rng.expovariate(1) ** 5 for _ in range(3_000)), reverse=True)
    df = create_local_table(
        spark, [(key,) for key in keys + [keys[7]] * 1_500], "key double"
    )
    assert kth_largest(df, k, ranked_keys=50) == [math.inf, *keys, -math.inf][k]


def test_samples_documents_in_proportion_to_weight(spark):
    # With a single bucket, one token has weight 2, and two tokens plus their bigram have weight 8.
    docs = make_text_df(spark, [(n, "a b" if n % 2 else "a") for n in range(20_000)])
    sampled_rows = resample(docs, np.log([2.0]), 500).filter("selected").collect()
    assert len(sampled_rows) == 500
    assert {round(math.exp(row.log_weight)) for row in sampled_rows} == {2, 8}
    assert sum(row.doc_id % 2 for row in sampled_rows) / 500 == pytest.approx(
        0.8, abs=0.05
    )


def test_weights_edge_case_rows_and_samples_duplicates_consistently(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 50_000)),
        *[(3, generate_text(2, 9_000, "bb"))] * 3,
    ]
    docs = with_conflicting_columns(make_text_df(spark, rows))
    log_ratios = fit_log_ratios(
        make_text_df(spark, [(1, generate_text(3, 50_000))]), docs
    )
    result_rows = resample(docs, log_ratios, 3).orderBy("log_weight").collect()
    assert [np.sign(row.log_weight) for row in result_rows] == [-1, -1, -1, 0, 0, 1]
    assert [row.selected for row in result_rows] == [False] * 3 + [True] * 3


def test_penalizes_repetition_regardless_of_repeated_word(spark):
    target_rows = [(n, generate_text(n, 2_000)) for n in range(20)]
    raw_df = make_text_df(spark, [*target_rows, (20, "zu " * 2_000)])
    log_ratios = fit_log_ratios(make_text_df(spark, target_rows), raw_df)
    docs = make_text_df(spark, [(1, "ka " * 100), (2, generate_text(99, 100))])
    assert [
        row.doc_id for row in resample(docs, log_ratios, 1).collect() if row.selected
    ] == [2]


def test_empty_input_yields_zero_log_ratios_and_empty_sample(spark):
    empty_df = make_text_df(spark, [])
    log_ratios = fit_log_ratios(empty_df, empty_df)
    assert np.allclose(log_ratios, 0)
    assert resample(empty_df, log_ratios, 5).collect() == []


def test_selection_matches_held_out_quality_labels(spark, sample_source):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    docs = read_documents(spark, sample_source)
    target_df = docs.filter(
        docs.doc_id.isin([doc_id for doc_id in labels if labels[doc_id] and doc_id % 3])
    )
    rows = (
        resample(docs, fit_log_ratios(target_df, docs), 850)
        .filter("doc_id % 3 = 0")
        .collect()
    )
    correct = [
        row.selected == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(correct) / len(correct) >= 0.93


def test_quality_sample_fraction_matches_positive_label_rate(spark, small_source):
    labels = [row["quality"] for row in read_sample_rows("labels")]
    rows = (
        quality_sample(spark, small_source)
        .orderBy("gumbel_key", ascending=False)
        .collect()
    )
    total = len(read_sample_rows("documents"))
    sample_size = round(total * sum(labels) / len(labels))
    assert [row.selected for row in rows] == [True] * sample_size + [False] * (
        total - sample_size
    )
