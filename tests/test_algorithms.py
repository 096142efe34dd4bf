"""Check the distributed algorithms against brute-force results on small inputs and edge cases."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import collect_sorted_rows
from tripmart.operators.clipping import clip_outliers
from tripmart.operators.components import connected_components
from tripmart.operators.effects import Factor, fit_effects
from tripmart.operators.kmeans import refine_clusters
from tripmart.operators.pagerank import page_rank
from tripmart.operators.peers import with_peer_z_scores
from tripmart.operators.proximity import find_proximity_clusters
from tripmart.operators.quantiles import exact_percentiles
from tripmart.sources.spines import create_local_table


@pytest.fixture
def draw():
    return random.Random(11)


def make_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_local_table(spark, rows, "name string, x double")


def test_exact_percentiles_use_nearest_rank(spark, draw):
    groups = {
        "single": [4.0],
        "tied": [1.0] * 50 + [2.0] * 50,
        "signed": [draw.uniform(-5, 5) for _ in range(333)] + [0.0, -1e300, 1e300],
        "one block": [100 + draw.random() * 1e-6 for _ in range(101)],
    }
    percentiles = {
        f"p{percentile}": percentile for percentile in (1, 25, 50, 51, 99, 100)
    }
    df = make_grouped_df(spark, groups | {"single": [4.0, None]})
    assert collect_sorted_rows(
        exact_percentiles(df, ["name"], F.col("x"), percentiles)
    ) == [
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in sorted(groups.items())
    ]


def test_clip_outliers_matches_iterative_sigma_clipping(spark, draw):
    groups = {
        "single": [4.0],
        "constant": [0.1] * 20,
        "exactly on the bound": [10.1] * 9 + [20.3],
        "just beyond it": [10.1] * 10 + [20.3],
        "long tail": [round(draw.lognormvariate(3, 1), 2) for _ in range(2000)],
        "both tails": [draw.gauss(500, 1) for _ in range(300)] + [1.0, 490.0, 900.0],
        "absurd": [float(n) for n in range(1, 60)] + [1e6, 1e12, 1e200],
    }
    clipped_df = clip_outliers(make_grouped_df(spark, groups), "name", "x")
    rows = collect_sorted_rows(
        clipped_df, "name", "total", "kept", "mean", "std_dev", "passes"
    )
    assert {name: tuple(stats) for name, *stats in rows} == {
        name: pytest.approx((len(values), *brute_force.clip(values)), rel=1e-9)
        for name, values in groups.items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark, draw):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1100)]
    edges += [tuple(draw.sample(range(2000, 2300), 2)) for _ in range(150)]
    labels = collect_sorted_rows(
        connected_components(
            create_local_table(spark, edges, "left bigint, right bigint")
        )
    )
    assert len(labels) == len(dict(labels))
    assert brute_force.components(labels) == brute_force.components(edges)
    assert len(set(dict(labels).values())) == len(brute_force.components(edges))


def test_proximity_clusters_match_brute_force(spark, draw):
    points = {
        (draw.choice("ab"), draw.randrange(250), draw.randrange(250))
        for _ in range(600)
    }
    points |= {
        ("border", 1750 + draw.randrange(99), 1750 + draw.randrange(99))
        for _ in range(50)
    }
    points |= {("chain", 10 * n, 10 * n) for n in range(200)} | {("chain", 2001, 1990)}
    edges = [
        (a, b)
        for a, b in itertools.combinations(points, 2)
        if a[0] == b[0] and abs(a[1] - b[1]) <= 10 and abs(a[2] - b[2]) <= 10
    ]
    points_df = create_local_table(spark, points, "name string, x bigint, y bigint")
    clusters_df = find_proximity_clusters(points_df, ["name"], 10)
    assert collect_sorted_rows(
        clusters_df, "name", "x", "y", "cluster_size", "first_x", "first_y"
    ) == sorted(
        (*point, len(cluster), *min(cluster)[1:])
        for cluster in brute_force.components(edges)
        for point in cluster
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_cycles(spark):
    edges = [
        (1, 2, 5),
        (2, 3, 1),
        (3, 1, 1),
        (3, 3, 2),
        (3, 4, 1),
        (5, 1, 9),
        (2, 6, 1),
        (6, 6, 1),
    ]
    ranks_df = page_rank(
        create_local_table(spark, edges, "source bigint, target bigint, weight bigint")
    )
    scores = dict(collect_sorted_rows(ranks_df, "node", "score"))
    assert scores == pytest.approx(brute_force.stationary_distribution(edges), rel=1e-7)
    assert (4, 0, 1) in collect_sorted_rows(ranks_df, "node", "weight_out", "weight_in")


@pytest.mark.parametrize(("different", "expected"), [(2, 2), (12, 4)])
def test_kmeans_fills_empty_clusters_and_converges(spark, draw, different, expected):
    vectors = [[draw.random(), draw.random()] for _ in range(different)] * 2
    points_df = create_local_table(
        spark, [(v, 0) for v in vectors], "v array<double>, cluster_id int"
    )
    vectors, cluster_ids, distances = map(
        np.array, zip(*refine_clusters(points_df, "v", 4).collect())
    )
    assigned_distances, nearest_distances = brute_force.distances_to_centroids(
        vectors, cluster_ids
    )
    assert set(cluster_ids) == set(range(expected))
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert assigned_distances == pytest.approx(nearest_distances, abs=1e-9)


def test_peer_z_scores_use_leave_one_out_statistics(spark, draw):
    groups = {
        "many": [draw.gauss(5, 2) for _ in range(30)],
        None: [1.0, 2.0, 9.0],
        "alone": [7.0],
    }
    all_values = np.concatenate(list(groups.values()))
    expected = {None: None}
    for values in groups.values():
        for value in values:
            other_values = [other for other in values if other != value]
            # The global distribution acts as a prior with the weight of one extra peer.
            peers = np.concatenate(
                [np.repeat(other_values, len(all_values)), all_values]
            )
            expected[value] = (
                (value - peers.mean()) / peers.std() / (1 + 1 / len(values)) ** 0.5
            )
    scores_df = with_peer_z_scores(
        make_grouped_df(spark, groups | {"void": [None]}), {"x": ["name"]}, 0.1
    )
    assert dict(collect_sorted_rows(scores_df, "x", "x_z")) == pytest.approx(expected)


def test_effects_are_additive_and_zero_for_unseen_levels(spark):
    level_pairs = itertools.product({"x": 0, None: 10}.items(), {1: 0, 2: 4}.items())
    rows = [
        (a, b, float(a_effect + b_effect))
        for (a, a_effect), (b, b_effect) in level_pairs
    ]
    train_df = create_local_table(spark, rows, "a string, b int, y double")
    model = fit_effects(train_df, F.col("y"), [Factor(("a",), 0), Factor(("b",), 2)])
    test_df = create_local_table(
        spark, [(None, 2), ("new", 1), ("x", 3)], "a string, b int"
    )
    assert collect_sorted_rows(model.predict(test_df, "y")) == [
        (None, 2, 13.0),
        ("new", 1, 6.0),
        ("x", 3, 2.0),
    ]
