"""Dense-matrix reference solutions for problems that the library solves with aggregates and block operations."""

import decimal

import numpy as np
import pandas as pd

from tests.by_hand import rank_by_score


def natural_spline_basis(
    knots: np.ndarray, x: np.ndarray, second_derivative: bool = False
) -> np.ndarray:
    """Evaluate the cardinal natural cubic spline basis (1 at one knot, 0 at the others) from truncated powers.

    Uses 80-digit precision to avoid catastrophic cancellation when knot spacing ranges from minutes to decades.
    """
    to_decimal = np.frompyfunc(decimal.Decimal, 1, 1)
    knots = to_decimal(knots)

    def evaluate_power_basis(
        points: np.ndarray, differentiate_twice: bool
    ) -> np.ndarray:
        offsets = np.maximum(points[:, None] - knots, 0)
        powers = 6 * offsets if differentiate_twice else offsets**3
        divided_diffs = (powers[:, :-1] - powers[:, -1:]) / (knots[-1] - knots[:-1])
        linear_terms = np.column_stack([0 * points + 1, points]) * int(
            not differentiate_twice
        )
        return np.hstack([linear_terms, divided_diffs[:, :-1] - divided_diffs[:, -1:]])

    with decimal.localcontext(decimal.Context(prec=80)):
        basis = np.vstack(
            [
                evaluate_power_basis(knots, False),
                evaluate_power_basis(to_decimal(x), second_derivative),
            ]
        )
        for i in range(len(knots)):
            pivot_column = basis[:, i] / basis[i, i]
            basis = basis - np.outer(pivot_column, basis[i])
            basis[:, i] = pivot_column
    return basis[len(knots) :].astype(float)


def fit_dense_spline(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted values and standard errors using a dense truncated-power basis and numerically integrated penalty."""
    x = (x - x.min()) / np.ptp(x)
    knots = np.quantile(np.unique(x), np.linspace(0, 1, 10))
    nodes, node_weights = np.polynomial.legendre.leggauss(2)
    curvature = natural_spline_basis(
        knots,
        (knots[:-1, None] + np.diff(knots)[:, None] * (nodes + 1) / 2).ravel(),
        True,
    )
    _, singular_values, vt = np.linalg.svd(
        np.sqrt(np.outer(np.diff(knots), node_weights / 2)).reshape(-1, 1) * curvature
    )
    singular_values[-2:] = singular_values[-3] / np.sqrt(10)
    centering_matrix = np.linalg.qr(
        natural_spline_basis(knots, x).sum(axis=0)[:, None], "complete"
    )[0][:, 1:]
    penalty_root = np.pad(
        singular_values[:, None] * vt @ centering_matrix, [(0, 0), (1, 1)]
    )

    def build_design_matrix(points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones_like(points),
                natural_spline_basis(knots, points) @ centering_matrix,
            ]
        )

    data_root = np.linalg.qr(np.column_stack([build_design_matrix(x), y]), "r")

    def fit(penalty_weight: float) -> tuple:
        r = np.linalg.qr(
            np.vstack([np.sqrt(penalty_weight) * penalty_root, data_root]), "r"
        )
        r_inv = np.linalg.inv(r[:-1, :-1])
        noise_variance = r[-1, -1] ** 2 / (len(x) - 1)
        deviance = (
            (len(x) - 1) * np.log(noise_variance)
            + np.log(r.diagonal()[:-1] ** 2).sum()
            - 9 * np.log(penalty_weight)
        )
        return deviance, r_inv @ r[:-1, -1], np.sqrt(noise_variance) * r_inv

    _, beta, covariance_root = min(
        map(fit, np.exp(np.arange(-60, 20, 0.02))), key=lambda result: result[0]
    )
    grid_design = build_design_matrix(np.linspace(0, 1, 80))
    return grid_design @ beta, np.linalg.norm(grid_design @ covariance_root, axis=1)


def solve_joint_effects(ratings_df: pd.DataFrame) -> list[tuple]:
    """Solve the ridge normal equations and return (entity type, ID, count, adjusted rating) for each item and user."""
    items = pd.get_dummies(ratings_df.item_id, dtype=float)
    users = pd.get_dummies(ratings_df.user_id, dtype=float)
    design = np.hstack([items, users])
    mu = ratings_df.rating.mean()
    penalty = np.diag([2.5] * items.shape[1] + [5.0] * users.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (ratings_df.rating - mu)
    )
    entities = [
        *(("item", key) for key in items.columns),
        *(("user", key) for key in users.columns),
    ]
    return [
        (*entity, int(n), mu + effect)
        for entity, n, effect in zip(entities, design.sum(axis=0), effects)
    ]


def assert_singular_vectors(
    actual_df: pd.DataFrame, matrix: np.ndarray, n_components: int
) -> None:
    vectors = actual_df.pivot(
        index="item_id", columns="component", values="loading"
    ).to_numpy()
    values = actual_df.groupby("component").singular_value.first().to_numpy()
    np.testing.assert_allclose(
        values, np.linalg.svd(matrix, compute_uv=False)[:n_components], rtol=0.005
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(n_components), atol=1e-6)
    assert np.all(
        np.linalg.norm(matrix.T @ matrix @ vectors - vectors * values**2, axis=0)
        <= 0.0101 * values**2
    )


def compute_dense_neighbors(
    matrix: pd.DataFrame, k: int, min_common: int = 5, caution: float = 0
) -> pd.DataFrame:
    """Return each item's ``k`` nearest neighbors by all-pairs cosine similarity of columns, where NaN means unrated."""
    values = matrix.fillna(0).to_numpy()
    rated_mask = matrix.notna().to_numpy(float)
    ids = matrix.columns
    n_common = (rated_mask.T @ rated_mask).astype(int)
    norms = np.linalg.norm(values, axis=0)
    is_valid_pair = np.outer(norms >= 1e-9, norms >= 1e-9) & ~np.eye(
        len(ids), dtype=bool
    )
    i, j = np.nonzero(is_valid_pair & (n_common >= min_common))
    pairs_df = pd.DataFrame(
        {"item_id": ids[i], "neighbor_id": ids[j], "n_common": n_common[i, j]}
    )
    pairs_df["similarity"] = (values.T @ values)[i, j] / norms[i] / norms[j]
    pairs_df["weight"] = (
        pairs_df.similarity * pairs_df.n_common / (pairs_df.n_common + caution)
    )
    top_k_df = rank_by_score(
        pairs_df, pairs_df.weight, "neighbor_id", by="item_id"
    ).query(f"order < 0 and place <= {k}")
    return top_k_df[
        ["item_id", "place", "neighbor_id", "n_common", "similarity", "weight"]
    ]
