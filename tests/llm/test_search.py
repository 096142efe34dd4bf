"""Check exact Hamming search and approximate vector search against brute-force results."""

import math
import random

import numpy as np
import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tripmart.llm import nn_descent
from tripmart.llm.multi_index import find_nearest_codes, sign_code
from tripmart.llm.queries import nearest_sign_codes, nearest_vectors
from tripmart.llm.sql import NEAREST_SIGN_CODES_SQL
from tripmart.sources.spines import create_local_table
from tripmart.sources.workspace import get_persisted_names

CODES_SCHEMA = "vec_id bigint, code binary"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def brute_force_top_k(rows, query_ids, k, distance_fn):
    """Return each query's k nearest neighbours, excluding itself, as (query, rank, id, distance)."""
    neighbours = []
    for query_id in query_ids:
        distances = sorted(
            (distance_fn(rows[query_id], row), vec_id)
            for vec_id, row in rows.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:k], start=1)
        ]
    return neighbours


def hamming(left, right):
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


def test_sign_codes_have_one_bit_per_dimension(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 5.0], [-1.0], *INVALID_VECTORS]
    codes_df = create_local_table(
        spark, list(enumerate(vectors)), VECTORS_SCHEMA
    ).select(sign_code("embedding"))
    assert [code for (code,) in codes_df.collect()] == [
        b"\x90\x80",
        b"\0",
        *[None] * len(INVALID_VECTORS),
    ]


def test_code_search_is_exact_with_ties_duplicates_and_small_tiles(spark):
    rng = random.Random(1)
    codes = [b"\x12\x34\x56"] * 100 + [b"\x12" + rng.randbytes(2) for _ in range(100)]
    codes_by_id = dict(enumerate(codes + [rng.randbytes(3) for _ in range(100)]))
    codes_df = with_conflicting_columns(
        create_local_table(spark, codes_by_id.items(), CODES_SCHEMA)
    )
    neighbours_df = find_nearest_codes(
        codes_df, codes_df.filter("vec_id % 5 = 0"), 4, tile_rows=25
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_top_k(
        codes_by_id, range(0, 300, 5), 4, hamming
    )


def test_code_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, b"\0\0"),
        (2, b"\xff\xff"),
        (2, b"\xff\xff"),
        (3, b"\1"),
        (4, None),
        (None, b"\0"),
    ]
    codes_df = create_local_table(spark, rows, CODES_SCHEMA)
    assert collect_sorted_rows(
        find_nearest_codes(codes_df, codes_df.filter("vec_id = 1"))
    ) == [(1, 1, 3, 1), (1, 2, 2, 16)]


def test_nearest_sign_codes_query_matches_reference_sql(spark, small_source):
    neighbours_df = nearest_sign_codes(spark, small_source)
    assert_matches_sql(neighbours_df, NEAREST_SIGN_CODES_SQL, small_source)


def test_unseen_queries_have_high_recall_with_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_000, 12)) * rng.uniform(0.7, 1.3, size=(4_000, 1))
    vectors[::3] = vectors[0]
    query_vectors = rng.normal(size=(40, 12))
    vectors_df = create_local_table(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    queries_df = create_local_table(
        spark,
        [(-1 - n, row) for n, row in enumerate(query_vectors.tolist())],
        VECTORS_SCHEMA,
    )

    graph = nn_descent.build_graph(vectors_df, degree=12)
    neighbours_df = nn_descent.search_graph(graph, queries_df, 10, width=16)

    scores = np.einsum("qd,rd->qr", query_vectors, vectors)
    exact_top_k = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    rows = neighbours_df.collect()
    assert all(
        row.score == pytest.approx(scores[-1 - row.query_id, row.vec_id])
        for row in rows
    )
    recall = (
        sum(row.vec_id in exact_top_k[-1 - row.query_id] for row in rows)
        / exact_top_k.size
    )
    assert recall >= 0.9
    assert nn_descent.compute_recall(
        graph, queries_df, neighbours_df, 10
    ) == pytest.approx(recall)


def test_vector_search_returns_all_valid_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [5.0]),
        (2, [5.0]),
        (4, [-1e150, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, start=10)]
    vectors_df = with_conflicting_columns(
        create_local_table(spark, rows, VECTORS_SCHEMA)
    )
    neighbours_df = nn_descent.search_graph(
        nn_descent.build_graph(vectors_df), vectors_df.filter("vec_id IN (1, 12)")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (1, 3, 4, -1e150),
    ]


def test_empty_input_returns_no_neighbours(spark):
    codes_df = create_local_table(spark, [], CODES_SCHEMA)
    vectors_df = create_local_table(spark, [], VECTORS_SCHEMA)
    assert find_nearest_codes(codes_df, codes_df).collect() == []
    assert (
        nn_descent.search_graph(
            nn_descent.build_graph(vectors_df), vectors_df
        ).collect()
        == []
    )


def test_nearest_vectors_query_has_high_recall_and_persists_only_result(
    new_session, small_source
):
    vectors_by_id = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_sample_rows("embeddings")
    }
    exact_top_k = brute_force_top_k(
        vectors_by_id,
        range(0, len(vectors_by_id), 20),
        20,
        lambda left, right: -(left @ right),
    )
    persisted_before = get_persisted_names(new_session)
    neighbours = collect_sorted_rows(nearest_vectors(new_session, small_source))
    assert [row[:2] for row in neighbours] == [row[:2] for row in exact_top_k]
    assert len(
        {row[::2] for row in neighbours} & {row[::2] for row in exact_top_k}
    ) >= 0.95 * len(exact_top_k)
    assert len(get_persisted_names(new_session) - persisted_before) == 1
