"""Lloyd's k-means, initialised from existing cluster assignments.

MLlib's KMeans starts from random centres. Starting from meaningful assignments is deterministic
and produces clusters at least as compact as the initial ones.
"""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER = "cluster_id"
CENTRE_DISTANCE = "centre_distance"
# Distances below this are treated as rounding error.
_EPSILON = 1e-12

Centres = list[list[float]]


def refine_clusters(points: DataFrame, vector_col: str, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, starting from the assignments in `cluster_id`.

    Adds `centre_distance`. Produces `num_clusters` clusters numbered from 0, or fewer if there are
    too few distinct points. `points` is scanned on every iteration, so it should be materialized.
    Only the centres are collected to the driver.
    """
    centres = _compute_centres(points, vector_col)
    if not centres:
        return points.withColumn(CENTRE_DISTANCE, F.lit(None).cast("double"))
    while True:
        assignments = _assign_clusters(points, vector_col, centres)
        if len(centres) < num_clusters:
            distance, furthest_point = assignments.agg(
                F.max(F.struct(CENTRE_DISTANCE, vector_col))
            ).first()[0]
            if distance > _EPSILON:
                centres.append(furthest_point)
                continue
        new_centres = _compute_centres(assignments, vector_col)
        if (
            len(new_centres) == len(centres)
            and max(map(math.dist, new_centres, centres)) <= _EPSILON
        ):
            return assignments
        centres = new_centres


def _compute_centres(assignments: DataFrame, vector_col: str) -> Centres:
    """Return the mean vector of each non-empty cluster, ordered by cluster ID."""
    coordinates = assignments.select(
        CLUSTER, F.posexplode(vector_col).alias("axis", "value")
    )
    centres: dict[int, list[float]] = {}
    for cluster_id, _, mean in sorted(
        coordinates.groupBy(CLUSTER, "axis").avg("value").collect()
    ):
        centres.setdefault(cluster_id, []).append(mean)
    return list(centres.values())


def _assign_clusters(points: DataFrame, vector_col: str, centres: Centres) -> DataFrame:
    # Pass the centres as a single JSON literal to avoid one literal per coordinate.
    squared_distances = F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"),
        lambda centre: F.aggregate(
            F.zip_with(vector_col, centre, lambda a, b: (a - b) ** 2),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    min_squared_distance = F.array_min(squared_distances)
    return points.withColumns(
        {
            CLUSTER: (
                F.array_position(squared_distances, min_squared_distance) - 1
            ).cast("int"),
            CENTRE_DISTANCE: F.sqrt(min_squared_distance),
        }
    )
