"""Local quadratic regression (LOESS; Cleveland and Devlin, 1988) of a value against a count.

The series has one point per *distinct* count, such as each distinct number of ratings per item. Distinct
counts sum to at most the number of rows counted, so ``N`` rows yield fewer than ``sqrt(2 * N)`` points:
under five million, or 72 MB, for ten trillion ratings. The series is size-checked and broadcast, and the
local fits, whose total cost is quadratic, are distributed across the cluster.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

# Reaching this many distinct counts requires more than 10**14 rows.
MAX_POINTS = 1 << 24
_WEIGHTS_PER_TASK = 1 << 22
_MAX_WEIGHTS_IN_MEMORY = 1 << 16
_MIN_DEGREES_OF_FREEDOM = 1e-6


class Loess:
    """LOESS smoother for ``points``, a DataFrame of distinct counts ``x`` and their values ``y``.

    Each local fit weights the ``floor(span * m)`` nearest of the ``m`` points with the tricube kernel. If fewer
    than three points have non-zero weight, it falls back to the nearest point's value.
    """

    def __init__(self, points: DataFrame):
        series = (
            points.selectExpr("DOUBLE(x) AS x", "y")
            .limit(MAX_POINTS + 1)
            .toArrow()
            .sort_by("x")
        )
        if len(series) > MAX_POINTS:
            raise ValueError(
                f"x has more than {MAX_POINTS} values, so it is not a set of distinct counts"
            )
        self._spark = points.sparkSession
        self._n_points = len(series)
        self._series = self._spark.sparkContext.broadcast(
            (series["x"].to_numpy(), series["y"].to_numpy())
        )

    def at_points(self, spans: Sequence[float]) -> DataFrame:
        """Return ``grid_index``, ``span``, ``x``, ``y`` and ``fitted`` for each span and input point."""
        return self._fits(spans).selectExpr(
            "grid_index", "span", "BIGINT(x) AS x", "y", "fitted"
        )

    def curve(self, span: float, n_targets: int) -> DataFrame:
        """Return ``fitted`` and its standard error ``se`` at evenly spaced ``x``, indexed by ``point_index``.

        ``se`` is null when the fit interpolates every point, since the residual variance cannot be estimated.
        """
        dof_sql = "sum(1 - 2 * nearest_weight + squared_weights)"
        variance_sql = f"IF({dof_sql} < {_MIN_DEGREES_OF_FREEDOM}, NULL, sum(pow(y - fitted, 2)) / {dof_sql})"
        residual_variance = self._fits([span]).selectExpr(variance_sql).scalar()
        se = sqrt(residual_variance * col("squared_weights"))
        return self._fits([span], n_targets).select(
            "point_index", "x", "fitted", se.alias("se")
        )

    def _fits(
        self, spans: Sequence[float], n_curve_points: int | None = None
    ) -> DataFrame:
        if not all(0 < span <= 1 for span in spans):
            raise ValueError(f"spans must be above 0 and at most 1, not {spans}")
        series, n_points = self._series, self._n_points
        n_targets = n_curve_points if n_curve_points and n_points else n_points
        window_sizes = [
            max(1, math.floor(Fraction(str(span)) * n_points)) for span in spans
        ]

        def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            x, y = series.value
            for batch in batches:
                targets = (
                    np.linspace(x[0], x[-1], n_curve_points) if n_curve_points else x
                )
                point_indices, grid_indices = np.divmod(
                    batch["id"].to_numpy(), len(spans)
                )
                for grid_index, window_size in enumerate(window_sizes):
                    indices = point_indices[grid_indices == grid_index].astype("int32")
                    chunk_size = max(1, _MAX_WEIGHTS_IN_MEMORY // window_size)
                    for chunk in (
                        indices[start : start + chunk_size]
                        for start in range(0, len(indices), chunk_size)
                    ):
                        key_columns = {
                            "grid_index": np.full(len(chunk), grid_index, "int32"),
                            "span": np.full(len(chunk), spans[grid_index], "float64"),
                            "point_index": chunk,
                        }
                        yield pa.record_batch(
                            key_columns
                            | _fit_local_regressions(x, y, targets[chunk], window_size)
                        )

        max_tasks = 8 * self._spark.sparkContext.defaultParallelism
        n_tasks = min(max_tasks, 1 + n_targets * sum(window_sizes) // _WEIGHTS_PER_TASK)
        return self._spark.range(
            0, n_targets * len(spans), numPartitions=n_tasks
        ).mapInArrow(
            fit_batches,
            "grid_index int, span double, point_index int, x double, y double, fitted double, "
            "nearest_weight double, squared_weights double",
        )


def _fit_local_regressions(
    x: np.ndarray, y: np.ndarray, targets: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    """Fit at each target using its ``k`` nearest neighbours, which form a contiguous slice of the sorted ``x``."""
    window_start = np.searchsorted(x[: len(x) - k] + x[k:], 2 * targets)
    window = window_start[:, None] + np.arange(k)
    distance = np.abs(x[window] - targets[:, None])
    bandwidth = distance.max(axis=1, keepdims=True)
    kernel = (
        1
        - np.divide(
            distance, bandwidth, out=np.ones_like(distance), where=bandwidth > 0
        )
        ** 3
    ) ** 3

    nearest = (np.arange(len(targets)), distance.argmin(axis=1))
    weights = np.zeros_like(kernel)
    weights[nearest] = 1
    can_fit = np.count_nonzero(kernel, axis=1) >= 3
    origin = x[window[nearest]][can_fit, None]
    weights[can_fit] = _quadratic_weights(
        x[window[can_fit]] - origin, targets[can_fit, None] - origin, kernel[can_fit]
    )
    return {
        "x": targets,
        "y": y[window[nearest]],
        "fitted": (weights * y[window]).sum(axis=1),
        "nearest_weight": weights[nearest],
        "squared_weights": (weights**2).sum(axis=1),
    }


def _quadratic_weights(
    x: np.ndarray, target: np.ndarray, kernel: np.ndarray
) -> np.ndarray:
    """Return each point's smoother weight in the weighted least-squares quadratic fit at its row's target.

    Counts are heavy-tailed, so a target can lie far from a tight cluster of points. The normal equations are
    ill-conditioned in that case, whereas polynomials orthogonalized under the kernel remain numerically stable.
    """

    def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (kernel * left[:, 1:] * right[:, 1:]).sum(axis=1, keepdims=True)

    eval_points = np.hstack([target, x])
    basis, polynomial = [], np.ones_like(eval_points)
    for _ in range(3):
        for basis_vector in basis * 2:
            polynomial = (
                polynomial - inner_product(polynomial, basis_vector) * basis_vector
            )
        basis.append(polynomial / np.sqrt(inner_product(polynomial, polynomial)))
        polynomial = eval_points * basis[-1]
    return kernel * sum(vector[:, :1] * vector[:, 1:] for vector in basis)
