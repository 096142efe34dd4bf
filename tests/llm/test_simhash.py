"""Tests for SimHash fingerprints, spanning edges and near-duplicate grouping."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tripmart.llm import simhash
from tripmart.llm.cluster import distribute_library
from tripmart.llm.queries import near_duplicates
from tripmart.sources.spines import create_local_table


def test_fingerprints_match_reference_implementation(spark):
    distribute_library(spark)
    texts = [None, "", " \t\n", "One", "one  TWO", "a b c d", "É é\xa0x\x1cy\x0bz"]
    texts.append("a b c " * 30_000)
    docs_df = make_text_df(spark, list(enumerate(texts)))
    fingerprints = collect_sorted_rows(
        docs_df.select("doc_id", simhash.fingerprint(F.col("text")))
    )
    assert [value % 2**64 for _, value in fingerprints] == list(
        map(brute_force.fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_spanning_edges_produce_same_components_as_brute_force(spark, max_distance):
    distribute_library(spark)
    rng, fingerprints = random.Random(max_distance), [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    fingerprints_df = create_local_table(spark, signed_rows, "fingerprint bigint")

    labels = list(range(len(fingerprints)))
    for edge in simhash.find_spanning_edges(
        fingerprints_df, len(fingerprints), max_distance
    ).collect():
        min_label, max_label = sorted(
            labels[fingerprints.index(node % 2**64)] for node in edge
        )
        labels = [min_label if label == max_label else label for label in labels]
    assert labels == brute_force.connected_components(fingerprints, max_distance)


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 3_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} end"),
        (3, f"{long_text} end"),
        (None, long_text),
        (3, generate_text(2)),
    ]
    rows += [
        (9, None),
        (8, " "),
        (None, generate_text(3)),
        *((20 + n, generate_text(4)) for n in range(50)),
    ]
    docs_df = with_conflicting_columns(make_text_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert (
        deduplicated_df.columns == docs_df.columns
        and conflicting_columns_preserved(rows)
        and len(rows) == 5
    )
    expected = {
        (3, f"{long_text} end"),
        (3, generate_text(2)),
        (8, " "),
        (None, generate_text(3)),
        (20, generate_text(4)),
    }
    assert {row[:2] for row in rows} == expected


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_text_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, small_source):
    rows = sorted((row["doc_id"], row["text"]) for row in read_sample_rows("documents"))
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    assignments = zip(
        rows,
        fingerprints,
        brute_force.connected_components(fingerprints, 3),
        strict=True,
    )
    expected = [
        (doc_id, f"{value:016x}", rows[root_index][0])
        for (doc_id, _), value, root_index in assignments
    ]
    assert collect_sorted_rows(near_duplicates(spark, small_source)) == expected
