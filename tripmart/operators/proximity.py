"""Grid-based single-linkage clustering of 2D points, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.components import connected_components
from tripmart.sources.workspace import materialize

# Cell ID = column * _COLUMN_STRIDE + row.
_COLUMN_STRIDE = 2**40
# (x, y) offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
_CELLS_PER_TILE = 180
_NUM_SALTS = 256


def find_proximity_clusters(
    points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Return points in clusters of two or more, with `cluster_size`, `first_x` and `first_y`.

    Two points with equal `keys` are linked if their bigint `x` and `y` each differ by at most
    `radius` (Chebyshev distance). A cluster's first point is its minimum by (x, y). Points must be
    distinct, with non-null keys, 0 <= x / radius < 2**23 and 0 <= y / radius < 2**40.

    Points are bucketed into grid cells of side `radius`. All points in a cell are linked, so
    connected components runs on cells, each with at most eight edges regardless of point density.
    """
    cell_id = _grid_index(F.col("x"), radius) * _COLUMN_STRIDE + _grid_index(
        F.col("y"), radius
    )
    candidates = materialize(
        _drop_isolated_points(points, keys, radius).withColumn("node", cell_id),
        "candidates",
    )
    components = connected_components(_find_cell_edges(candidates, keys, radius), keys)
    labelled = candidates.join(components, [*keys, "node"], "left").select(
        *points.columns, F.coalesce("component", "node").alias("component")
    )
    with_summary = _with_cluster_summary(
        materialize(labelled, "clusters"), [*keys, "component"]
    )
    return with_summary.filter(F.col("cluster_size") > 1).drop("component")


def _grid_index(coordinate: Column, cell_size: int) -> Column:
    return F.call_function("div", coordinate, F.lit(cell_size))


def _drop_isolated_points(
    points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Drop points that cannot have a neighbour, which is typically nearly all of them.

    Each tile is a separate window partition, so hot keys are spread over many tasks.
    Points near a tile boundary are kept because they may have a neighbour in an adjacent tile.
    """
    tile_size = radius * _CELLS_PER_TILE
    x, y = F.col("x"), F.col("y")
    tile_window = Window.partitionBy(
        _grid_index(x, tile_size), _grid_index(y, tile_size), *keys
    ).orderBy(x)
    min_x_gap = F.least(x - F.lag(x).over(tile_window), F.lead(x).over(tile_window) - x)
    is_interior_x, is_interior_y = (
        (axis % tile_size).between(radius, tile_size - radius - 1) for axis in (x, y)
    )
    is_candidate = ~is_interior_x | ~is_interior_y | (F.col("nearest") <= radius)
    return points.withColumn("nearest", min_x_gap).filter(is_candidate).drop("nearest")


def _find_cell_edges(points: DataFrame, keys: Sequence[str], radius: int) -> DataFrame:
    """Return edges between adjacent cells connected by at least one pair of linked points.

    Reflect y where needed so the right cell is ahead on both axes, then shift the left cell's
    points by `radius`. The cells are linked if a shifted point is >= a point in the right cell on
    both axes. This is checked in one sweep over descending x with a running maximum of y.
    """
    x, node = F.col("x"), F.col("node")

    def build_sweep_event(
        left: Column, right: Column, u: Column, v: Column, is_shifted: bool
    ) -> Column:
        fields = {
            "left": left,
            "right": right,
            "u": u,
            "v": v,
            "moved": F.lit(is_shifted),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    events = []
    for dx, dy in _DIRECTIONS:
        offset = dx * _COLUMN_STRIDE + dy
        y = -F.col("y") if dy < 0 else F.col("y")
        events.append(
            build_sweep_event(
                node, node + offset, x + radius, y + radius, is_shifted=True
            )
        )
        events.append(build_sweep_event(node - offset, node, x, y, is_shifted=False))
    sweep_window = Window.partitionBy("left", "right", *keys).orderBy(F.desc("u"))
    max_shifted_y = F.max(F.when(F.col("moved"), F.col("v"))).over(sweep_window)
    return (
        points.select(*keys, F.inline(F.array(events)))
        .withColumn("linked", ~F.col("moved") & (max_shifted_y >= F.col("v")))
        .filter("linked")
        .select(*keys, "left", "right")
        .distinct()
    )


def _with_cluster_summary(points: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Add each cluster's size and first point. Salts the join to avoid skew from large clusters."""
    salted = points.withColumn("salt", F.pmod(F.xxhash64("x", "y"), F.lit(_NUM_SALTS)))
    partial_stats = salted.groupBy(*cluster_keys, "salt").agg(
        F.count("*").alias("size"), F.min(F.struct("x", "y")).alias("first")
    )
    cluster_window = Window.partitionBy(*cluster_keys)
    first_point = F.min("first").over(cluster_window)
    summaries = partial_stats.select(
        *cluster_keys,
        "salt",
        F.sum("size").over(cluster_window).alias("cluster_size"),
        first_point["x"].alias("first_x"),
        first_point["y"].alias("first_y"),
    )
    return salted.join(summaries, [*cluster_keys, "salt"]).drop("salt")
