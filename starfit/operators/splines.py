"""Trend curves: penalized natural cubic splines with shrinkage, smoothed by REML (Wood, 2011 and 2017).

Every basis function is a cubic between adjacent knots, so a few power sums per knot interval are sufficient
statistics for the fit. Spark computes the exact knots and those sums. The driver then solves a 9x9 problem per
series, regardless of the number of points.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starfit.operators.selection import exact_quantiles
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import materialize

N_KNOTS = 10
N_CURVE_POINTS = 80
# Linear terms have no curvature. Penalize them by this fraction of the smallest penalty so a trend can shrink to zero.
_LINEAR_PENALTY_RATIO = 0.1
_ROUNDING_TOLERANCE = 1e-14


def fit_spline_trend(
    points_df: DataFrame, by: str | None = None, n_curve_points: int = N_CURVE_POINTS
) -> DataFrame:
    """Fit a smoothing spline of ``y`` on ``x`` for each series in the low-cardinality string column ``by``.

    Returns ``point_index``, evenly spaced ``x``, ``fitted`` and its posterior standard error ``se``. Series with
    fewer distinct ``x`` values than knots are omitted.
    """
    series_col = col(by) if by else lit("all")
    agg_exprs = ("count(*) AS n", "sum(y) AS total", "sum(y * y) AS squares")
    sums_df = materialize(
        points_df.groupBy(series_col.alias("series"), expr("DOUBLE(x) AS x")).agg(
            *map(expr, agg_exprs)
        )
    )
    probabilities = [Fraction(i, N_KNOTS - 1) for i in range(N_KNOTS)]
    quantiles = exact_quantiles(sums_df, col("series"), col("x"), probabilities)
    knots = {
        name: values
        for name, (values, n_distinct) in quantiles.items()
        if n_distinct >= N_KNOTS
    }

    rows = []
    for name, interval_sums in (
        _sum_by_interval(sums_df, knots).groupby("series") if knots else ()
    ):
        x = np.linspace(knots[name][0], knots[name][-1], n_curve_points)
        fitted, se = _fit_spline(np.array(knots[name]), interval_sums, x)
        rows += [
            (name, index, *point) for index, point in enumerate(zip(x, fitted, se))
        ]
    schema = (
        f"{by or 'series'} string, point_index int, x double, fitted double, se double"
    )
    curves_df = create_literal_df(points_df.sparkSession, rows, schema)
    return curves_df if by else curves_df.drop("series")


def _sum_by_interval(sums_df: DataFrame, knots: dict[str, list[float]]) -> pd.DataFrame:
    """Sum the powers of ``t`` per series and knot interval, where ``t`` is the position in the interval (0 to 1)."""

    def assign_intervals(name: str) -> DataFrame:
        knot_literals = [f"{knot!r}D" for knot in knots[name]]
        interval_expr = " + ".join(
            f"INT(x > {inner_knot})" for inner_knot in knot_literals[1:-1]
        )
        series_df = sums_df.where(col("series") == name)
        return series_df.selectExpr(
            "*",
            f"{interval_expr} AS piece",
            f"array({', '.join(knot_literals)}) AS knots",
        )

    def power_sums_sql(weight: str, degree: int) -> str:
        return f"array({', '.join('sum(' + weight + ' * t' * power + ')' for power in range(degree + 1))})"

    agg_exprs = (
        f"{power_sums_sql('n', 6)} AS powers",
        f"{power_sums_sql('total', 3)} AS products",
        "sum(squares) AS squares",
    )
    return (
        reduce(DataFrame.unionByName, map(assign_intervals, knots))
        .selectExpr("*", "(x - knots[piece]) / (knots[piece + 1] - knots[piece]) AS t")
        .groupBy("series", "piece")
        .agg(*map(expr, agg_exprs))
        .toArrow()
        .to_pandas()
    )


def _build_basis(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the linear map from knot values to per-interval cubic coefficients in ``t``, and the penalty root."""
    spacing = np.diff(knots) / (knots[-1] - knots[0])
    identity = np.eye(len(knots))
    first_diffs = np.diff(identity, axis=0)
    second_diffs = np.diff(first_diffs / spacing[:, None], axis=0)
    tridiagonal = (
        np.diag(spacing[:-1] + spacing[1:]) / 3
        + (np.diag(spacing[1:-1], 1) + np.diag(spacing[1:-1], -1)) / 6
    )
    curvature = np.pad(np.linalg.solve(tridiagonal, second_diffs), ((1, 1), (0, 0)))
    left, right = (
        spacing[:, None] ** 2 * end_curvature
        for end_curvature in (curvature[:-1], curvature[1:])
    )
    basis = np.stack(
        [
            identity[:-1],
            first_diffs - left / 3 - right / 6,
            left / 2,
            (right - left) / 6,
        ],
        axis=1,
    )

    _, singular_values, vt = np.linalg.svd(
        np.linalg.solve(np.linalg.cholesky(tridiagonal), second_diffs)
    )
    singular_values = np.append(
        singular_values, [singular_values[-1] * np.sqrt(_LINEAR_PENALTY_RATIO)] * 2
    )
    return basis, singular_values[:, None] * vt


def _fit_spline(
    knots: np.ndarray, interval_sums: pd.DataFrame, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one series from its interval sums and return the fitted values and standard errors at ``x``."""
    basis, penalty_root = _build_basis(knots)
    active_basis = basis[interval_sums.piece]
    powers = np.stack(interval_sums.powers)
    products = np.stack(interval_sums.products)
    n = powers[:, 0].sum()
    mean = products[:, 0].sum() / n
    total_ss = interval_sums.squares.sum() - n * mean**2
    if total_ss <= _ROUNDING_TOLERANCE * interval_sums.squares.sum():
        return np.full_like(x, mean), np.zeros_like(x)

    # Reparameterize so that the spline sums to zero over the points, its basis is orthonormal on them, and the
    # penalty is diagonal. Smoothing then reduces to shrinking each coefficient independently.
    degrees = np.arange(4)
    gram = np.einsum(
        "ipa,ipq,iqb->ab",
        active_basis,
        powers[:, degrees[:, None] + degrees],
        active_basis,
    )
    centred = np.linalg.svd(np.einsum("ipa,ip->a", active_basis, powers[:, :4])[None])[
        2
    ][1:].T
    orthonormal = np.linalg.solve(
        np.linalg.cholesky(centred.T @ gram @ centred), centred.T
    ).T
    _, singular_values, rotation = np.linalg.svd(penalty_root @ orthonormal)
    to_knot_values = orthonormal @ rotation.T
    coefficients = (
        np.einsum("ipa,ip->a", active_basis, products - mean * powers[:, :4])
        @ to_knot_values
    )

    shrinkage, noise_variance = _optimize_reml(
        coefficients, singular_values**2, total_ss, n
    )
    interval_index = np.searchsorted(knots[1:-1], x)
    t = (x - knots[interval_index]) / np.diff(knots)[interval_index]
    design = (
        np.einsum("ip,ipa->ia", t[:, None] ** degrees, basis[interval_index])
        @ to_knot_values
    )
    return mean + design @ (shrinkage * coefficients), np.sqrt(
        noise_variance * (1 / n + design**2 @ shrinkage)
    )


def _optimize_reml(
    coefficients: np.ndarray, penalties: np.ndarray, total_ss: float, n: float
) -> tuple[np.ndarray, float]:
    """Return each coefficient's shrinkage factor and the noise variance at the optimal smoothing parameter.

    The likelihood can have several local maxima, so this grid-searches from no smoothing to a constant fit.
    """
    lambdas = np.exp(
        np.arange(-np.log(penalties.max()) - 25, -np.log(penalties.min()) + 25, 0.005)
    )
    scaled_penalties = lambdas[:, None] * penalties
    shrinkage = 1 / (1 + scaled_penalties)
    penalized_rss = np.maximum(
        total_ss - shrinkage @ coefficients**2, _ROUNDING_TOLERANCE * total_ss
    )
    best_index = np.argmin(
        (n - 1) * np.log(penalized_rss) + np.log1p(1 / scaled_penalties).sum(axis=1)
    )
    return shrinkage[best_index], penalized_rss[best_index] / (n - 1)
