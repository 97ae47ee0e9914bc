"""Weighted geometric medians: the point on the globe minimizing mean distance to a group's sites.

Spark reduces each group to a bounded-size coreset, a single task finds the coreset's median, and
Spark evaluates that point against all the sites. Positions use the ``functions.geo`` format.
"""

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, struct

from starmart.functions import geo
from starmart.functions.geo import AXES, EARTH_RADIUS_KM
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

# A coreset cell's width is at most this fraction of its distance from the group centroid, or 50 m.
CELL_SIZE_RATIO = 1 / 128
MIN_CELL_SIZE = 0.05 / EARTH_RADIUS_KM
# The search stops when no point can improve the mean by more than this fraction, or by over 40 m.
TOLERANCE = 0.003
MIN_TOLERANCE = 0.04 / EARTH_RADIUS_KM
DISTANCE_BATCH_SIZE = 1 << 20


def compute_geometric_medians(sites: DataFrame, key: str) -> DataFrame:
    """Return each key's median ``point``, weighted ``mean_km`` to its sites and total ``weight``.

    ``sites`` must have a non-null key, a ``position`` and a positive ``weight``. The mean distance
    is within 1% or 100 m of the optimum, wherever on the globe the sites are.
    """
    sites = materialize(sites.select(key, "position", "weight"))
    coresets = _build_coresets(sites, key)
    medians = coresets.groupBy(key).applyInPandas(
        _make_median_solver(key), coresets.drop("weight").schema
    )
    # Materialize, because rounding may make a retried task converge to a different point.
    points = materialize(medians.select(key, struct(*AXES).alias("point")))
    distance_km = geo.distance_km("position", "point")
    return (
        lookup_join(sites, points, key)
        .groupBy(key, "point")
        .agg(
            (F.sum(col("weight") * distance_km) / F.sum("weight")).alias("mean_km"),
            F.sum("weight").alias("weight"),
        )
    )


def _build_coresets(sites: DataFrame, key: str) -> DataFrame:
    """Aggregate each key's sites into grid cells that grow with distance from their centroid.

    This exponential grid (Har-Peled and Mazumdar, 2004) covers the globe with a fixed cell count.
    """
    weight = col("weight")
    weighted_means = [
        (F.sum(col("position")[axis] * weight) / F.sum(weight)).alias(axis)
        for axis in AXES
    ]
    centroids = sites.groupBy(key).agg(struct(*weighted_means).alias("centre"))
    max_width = greatest(
        geo.chord_distance("position", "centre") * CELL_SIZE_RATIO, lit(MIN_CELL_SIZE)
    )
    width = F.pow(2, floor(log2(max_width)))
    cell = struct(width, *(floor(col("position")[axis] / width) for axis in AXES))
    cells = lookup_join(sites, centroids, key).groupBy(key, cell.alias("cell"))
    return cells.agg(*weighted_means, F.sum(weight).alias("weight")).drop("cell")


def _make_median_solver(key: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a branch-and-bound solver for the geometric median of one coreset.

    The mean distance is 1-Lipschitz: it changes by no more than the distance a point moves. The
    solver subdivides the globe's bounding cube and prunes cubes whose lower bound rules out an
    improvement. It is a closure so that it runs on executors without this library installed.
    """

    def solve_median(coreset: pd.DataFrame) -> pd.DataFrame:
        positions = coreset[list(AXES)].to_numpy()
        positions = positions / np.linalg.norm(positions, axis=1, keepdims=True)
        weights = (coreset["weight"] / coreset["weight"].sum()).to_numpy()

        def compute_mean_angles(points: np.ndarray) -> np.ndarray:
            chunks = np.array_split(
                points, 1 + len(points) * len(positions) // DISTANCE_BATCH_SIZE
            )
            return np.hstack(
                [
                    np.arccos((chunk @ positions.T).clip(-1, 1)) @ weights
                    for chunk in chunks
                ]
            )

        best_point = positions[weights.argmax()]
        best_cost = compute_mean_angles(best_point[None])[0]
        corners = np.array(list(product((-1, 1), repeat=3)))
        cubes, half_width = np.zeros((1, 3)), 1.0
        while len(cubes):
            half_width /= 2
            cubes = (cubes[:, None] + half_width * corners).reshape(-1, 3)
            norms = np.linalg.norm(cubes, axis=1)
            # Squared chord radius bounding the cube's intersection with the globe; negative if none.
            chord_sq = (3 * half_width**2 - (1 - norms) ** 2) / norms
            cubes, norms, chord_sq = (
                values[chord_sq >= 0] for values in (cubes, norms, chord_sq)
            )
            points = cubes / norms[:, None]
            costs = compute_mean_angles(points)
            if costs.min(initial=best_cost) < best_cost:
                best_point = points[costs.argmin()]
                best_cost = costs.min()
            lower_bounds = costs - 2 * np.arcsin(np.minimum(np.sqrt(chord_sq) / 2, 1))
            cubes = cubes[
                lower_bounds < best_cost - max(TOLERANCE * best_cost, MIN_TOLERANCE)
            ]
        return pd.DataFrame([[coreset[key].iloc[0], *best_point]], columns=[key, *AXES])

    return solve_median
