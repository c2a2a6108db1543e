"""Find typical phone orientations (postures) by k-means clustering of accelerometer readings.

Lloyd's algorithm needs a full scan per iteration and often converges to a poor local optimum. Here each
pass also bins the points on a grid that is fine near the current centres and coarser further away
(following Har-Peled and Mazumdar, "On coresets for k-means and k-median clustering", 2004). The
grid has a bounded number of cells, so random restarts on it are cheap and a few passes suffice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.readings import AXES, has_finite_axes
from stridelake.operators.frames import create_literal_df
from stridelake.operators.zones import filter_by_trusted_users, trusted_customers
from stridelake.storage.workspace import materialize

NUM_POSTURES = 4
CONVERGENCE_TOLERANCE_G = 0.005
MIN_RELATIVE_GAIN = 0.02
MAX_PASSES = 100
RESTARTS = 16

# Cell width grows by about a third per level. Each centre has at most (2 * 20 + 1) ** 3 cells.
_LEVELS_PER_E_FOLD = 3
_MAX_GRID_LEVEL = 20

_RESULT_DDL = "cluster_no int, centre_x double, centre_y double, centre_z double, readings bigint, squared_error double"


@dataclass(frozen=True)
class _Cells:
    """Statistics per grid cell: nearest centre, point count, within-cell sum of squares, and mean."""

    owner: np.ndarray
    weight: np.ndarray
    scatter: np.ndarray
    mean: np.ndarray

    def distances(self, centres: np.ndarray) -> np.ndarray:
        return ((self.mean[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def errors(self, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self.scatter + self.weight * ((self.mean - centres[labels]) ** 2).sum(
            axis=1
        )

    def cost(self, centres: np.ndarray) -> float:
        return float(self.errors(centres, self.distances(centres).argmin(axis=1)).sum())

    def centroids(self, labels: np.ndarray) -> np.ndarray:
        """Return the distinct centroids of the non-empty clusters, in ascending order."""
        masks = (labels == cluster for cluster in np.unique(labels))
        return np.unique(
            [
                np.average(self.mean[mask], axis=0, weights=self.weight[mask])
                for mask in masks
            ],
            axis=0,
        )


def find_postures(
    motion: DataFrame, customers: DataFrame, num_clusters: int = NUM_POSTURES
) -> DataFrame:
    """Run :func:`k_means` on the finite readings of consenting users."""
    readings = filter_by_trusted_users(
        motion.filter(has_finite_axes()).select("user", *AXES),
        trusted_customers(customers),
    )
    return k_means(materialize(readings.drop("user")), num_clusters)


def k_means(points: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Cluster on ``x``, ``y``, ``z`` and return the centres in ascending order, with point counts and squared errors.

    Returns ``num_clusters`` centres unless there are fewer distinct points. Ties go to the lower centre.
    """
    rng = np.random.default_rng(seed)
    centres, scale = np.zeros((1, len(AXES))), 0.25
    for _ in range(MAX_PASSES):
        cells = _aggregate_cells(points, centres, scale)
        if not len(cells.weight):
            return create_literal_df(points.sparkSession, [], _RESULT_DDL)
        new_centres = cells.centroids(cells.owner)
        best_restart = min(
            (_fit_local_k_means(cells, num_clusters, rng) for _ in range(RESTARTS)),
            key=cells.cost,
        )
        if len(best_restart) > len(new_centres) or cells.cost(best_restart) < (
            1 - MIN_RELATIVE_GAIN
        ) * cells.cost(new_centres):
            new_centres = best_restart
        elif _has_converged(cells, centres, new_centres, num_clusters):
            return create_literal_df(
                points.sparkSession, _summarize_clusters(cells, centres), _RESULT_DDL
            )
        centres = new_centres
        scale = np.sqrt(cells.cost(centres) / cells.weight.sum()) or scale
    raise RuntimeError(f"the centres did not settle in {MAX_PASSES} passes")


def _aggregate_cells(points: DataFrame, centres: np.ndarray, scale: float) -> _Cells:
    """Assign each point to its nearest centre and aggregate by grid cell around that centre, in a single pass."""
    axis_cols = [F.col(axis) for axis in AXES]

    def squared_distance(centre: list[float]) -> Column:
        dx, dy, dz = (
            value - coord for value, coord in zip(axis_cols, centre, strict=True)
        )
        return dx * dx + dy * dy + dz * dz

    def grid_level(value: Column, centre_coords: list[float]) -> Column:
        offset = (value - F.get(F.lit(centre_coords), "owner")) / float(scale)
        abs_level = F.least(
            F.rint(F.log1p(F.abs(offset)) * _LEVELS_PER_E_FOLD), F.lit(_MAX_GRID_LEVEL)
        )
        return (F.signum(offset) * abs_level).cast("int")

    variance = F.var_pop("x") + F.var_pop("y") + F.var_pop("z")
    cells = (
        points.withColumn(
            "distances", F.array(*map(squared_distance, centres.tolist()))
        )
        .withColumn(
            "owner",
            F.array_position("distances", F.array_min("distances")).cast("int") - 1,
        )
        .groupBy("owner", *map(grid_level, axis_cols, centres.T.tolist()))
        .agg(
            F.count("*").alias("weight"),
            (F.count("*") * variance).alias("scatter"),
            *(F.avg(a).alias(a) for a in AXES),
        )
        .select("owner", "weight", "scatter", *AXES)
    )
    # Sort so that restarts are deterministic regardless of task completion order.
    stats = np.array(sorted(map(tuple, cells.collect())), dtype=float).reshape(
        -1, 3 + len(AXES)
    )
    return _Cells(stats[:, 0].astype(int), stats[:, 1], stats[:, 2], stats[:, 3:])


def _fit_local_k_means(
    cells: _Cells, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ initialization and Lloyd's algorithm on the weighted cells."""
    centres = np.empty((0, len(AXES)))
    sampling_weights = cells.weight
    while len(centres) < num_clusters and sampling_weights.sum() > 0:
        centres = np.vstack(
            [
                centres,
                cells.mean[
                    rng.choice(
                        len(sampling_weights),
                        p=sampling_weights / sampling_weights.sum(),
                    )
                ],
            ]
        )
        sampling_weights = cells.weight * cells.distances(centres).min(axis=1)
    for _ in range(MAX_PASSES):
        new_centres = cells.centroids(cells.distances(centres).argmin(axis=1))
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _has_converged(
    cells: _Cells, centres: np.ndarray, new_centres: np.ndarray, num_clusters: int
) -> bool:
    """Check that each centre is near the mean of a non-empty cluster, and that no unused centre could split a cell."""
    if len(new_centres) < len(centres) or (
        len(centres) < num_clusters and cells.scatter.any()
    ):
        return False
    residual_sums = np.zeros_like(centres)
    np.add.at(
        residual_sums,
        cells.owner,
        cells.weight[:, None] * (cells.mean - centres[cells.owner]),
    )
    centre_shifts = np.linalg.norm(residual_sums, axis=1) / np.bincount(
        cells.owner, cells.weight
    )
    is_gain_small = cells.cost(new_centres) >= (1 - MIN_RELATIVE_GAIN) * cells.cost(
        centres
    )
    return np.array_equal(new_centres, centres) or bool(
        centre_shifts.max() <= CONVERGENCE_TOLERANCE_G and is_gain_small
    )


def _summarize_clusters(cells: _Cells, centres: np.ndarray) -> list[dict[str, object]]:
    counts = np.bincount(cells.owner, cells.weight)
    errors = np.bincount(cells.owner, cells.errors(centres, cells.owner))
    return [
        {
            "cluster_no": i + 1,
            **{
                f"centre_{axis}": value
                for axis, value in zip(AXES, centre, strict=True)
            },
            "readings": int(counts[i]),
            "squared_error": float(errors[i]),
        }
        for i, centre in enumerate(centres.tolist())
    ]
