"""Brute-force, single-machine reference implementations of the distributed algorithms."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np


def clip(values: Iterable[float]) -> tuple[int, float, float, int]:
    """Iteratively clip at 3 sigma and return (count, mean, stddev, passes that removed values)."""
    remaining, passes = [Fraction(str(value)) for value in values], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return len(remaining), float(mean), float(variance) ** 0.5, passes
        remaining, passes = inliers, passes + 1


def components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node: dict[object, frozenset] = {}
    for left, right in edges:
        merged = component_by_node.get(left, frozenset([left])) | component_by_node.get(
            right, frozenset([right])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def stationary_distribution(edges: Sequence[tuple[int, int, int]]) -> dict[int, float]:
    """Compute the weighted PageRank of each node with a damping factor of 0.85."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition, 512)[0], strict=True))


def distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its assigned centroid and to the nearest centroid."""
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return distances[np.arange(len(points)), assignments], distances.min(axis=1)
