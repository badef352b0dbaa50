"""Joint estimation of item and user effects, which adjusts each item for the biases of the users who rated it.

Given the item effects, the optimal user effects have a closed form. Substituting them leaves a linear system in
the item effects alone, which preconditioned conjugate gradient solves in a few iterations; alternating least squares
would take about ten times as many. This is the variant of Chronopoulos and Gear (1989), which needs one set of
dot products per iteration. All vectors are columns of one item DataFrame, and only the dot products are collected:

* ``effect``: the current solution ``x``, and ``gap``: the residual ``r = b - Ax``;
* ``guess``: the preconditioned residual ``z`` (the update with user effects held fixed), and ``response``: ``Az``;
* ``direction``: the search direction ``p``, and ``pull``: ``Ap``.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit

from starfit.collaborative.blocks import BlockedMatrix, Terms
from starfit.functions.scores import number
from starfit.model.parameters import DEFAULT_PARAMETERS
from starfit.operators.splits import stack
from starfit.sources.scratch import materialize, release_materialized

_TOLERANCE = 5e-7
_MAX_ITERATIONS = 200


def fit_joint_effects(
    ratings: DataFrame,
    item_lambda: float = DEFAULT_PARAMETERS["item_lambda"],
    user_lambda: float = DEFAULT_PARAMETERS["user_lambda"],
) -> DataFrame:
    """Return ``kind``, ``entity_id``, ``n`` and ``adjusted_rating`` (``mu`` plus the effect) for every item and user.

    The effects minimize the squared error with an L2 penalty on each side, weighted by its lambda. Both lambdas must
    be positive.
    """
    if min(item_lambda, user_lambda) <= 0:
        raise ValueError("both lambdas must be positive for the minimum to be unique")
    mu = ratings.agg(avg("rating")).first()[0]
    # Keep one entry per rating. Pre-aggregating the few duplicate user-item pairs would cost a shuffle for little gain.
    matrix = BlockedMatrix(
        ratings.selectExpr("user_id", "item_id", "DOUBLE(rating) AS rating")
    )
    equations = _ItemNormalEquations(matrix, mu, item_lambda, user_lambda)

    items = _solve_conjugate_gradient(equations)
    users = equations.user_effects(items)
    effects = stack(
        "kind",
        item=items.toDF("entity_id", "n", "effect"),
        user=users.toDF("entity_id", "n", "effect"),
    )
    return effects.select(
        "kind", "entity_id", "n", (number(mu) + col("effect")).alias("adjusted_rating")
    )


class _ItemNormalEquations:
    """Normal equations for the item effects, with the user effects eliminated (the Schur complement system)."""

    def __init__(
        self,
        matrix: BlockedMatrix,
        mu: float | None,
        item_lambda: float,
        user_lambda: float,
    ):
        self._matrix = matrix
        self._mu = mu
        self._user_lambda = user_lambda
        self._weight = col("n") + item_lambda

    def start(self) -> DataFrame:
        """Return each item's ``n`` and initial residual (``gap``), with all item effects set to 0."""
        items = self._matrix.items.withColumn("effect", lit(0.0))
        return self._left_by_users(self._matrix, items, _residual_terms(self._mu))

    def probe(self, items: DataFrame) -> DataFrame:
        """Add the preconditioned residual (``guess``) and its product with the system matrix (``response``)."""
        items = items.withColumn("guess", col("gap") / self._weight)
        preconditioned = items.selectExpr("item_id", "home", "guess AS effect")
        user_corrections = self._left_by_users(
            self._matrix.without_values(), preconditioned, _residual_delta_terms
        )
        joined = items.join(
            user_corrections.selectExpr("item_id", "gap AS absorbed"), "item_id"
        )
        return joined.withColumn(
            "response", self._weight * col("guess") - col("absorbed")
        ).drop("absorbed")

    def user_effects(self, items: DataFrame) -> DataFrame:
        """Return each user's ``n`` and optimal ``effect``, given the item effects."""
        sums = self._matrix.sum_per_user(
            items.withColumn("vector", array("effect")), _residual_terms(self._mu), 2
        )
        effect = col("vector")[1] / (col("vector")[0] + self._user_lambda)
        return sums.select(
            "user_id", expr("BIGINT(vector[0]) AS n"), effect.alias("effect")
        )

    def _left_by_users(
        self, matrix: BlockedMatrix, items: DataFrame, terms: Terms
    ) -> DataFrame:
        items = items.withColumn("vector", array("effect"))
        user_lambda = self._user_lambda
        sums = matrix.sum_through_users(
            items,
            terms,
            2,
            lambda user_sums: user_sums[:, 1:] / (user_sums[:, :1] + user_lambda),
        )
        return sums.selectExpr(
            "item_id", "home", "BIGINT(vector[0]) AS n", "vector[1] AS gap"
        )


def _residual_terms(mu: float | None) -> Terms:
    """Build the per-rating terms: a count of 1 and the residual after subtracting ``mu`` and the other side's effect."""
    return lambda entries, effects: (
        np.ones(effects.shape[1]),
        entries["rating"] - mu - effects[0],
    )


def _residual_delta_terms(
    _: Mapping[str, np.ndarray], effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-rating terms: a count of 1 and the change in the residual due to the other side's effect."""
    return np.ones(effects.shape[1]), -effects[0]


def _solve_conjugate_gradient(equations: _ItemNormalEquations) -> DataFrame:
    """Iterate until convergence and return ``item_id``, ``n`` and ``effect``."""
    prev_checkpoint = materialize(equations.start())
    items = prev_checkpoint.selectExpr(
        "*", "0D AS effect", "0D AS direction", "0D AS pull"
    )
    prev_gamma = prev_alpha = float("inf")
    for _ in range(_MAX_ITERATIONS):
        items = materialize(equations.probe(items))
        release_materialized(prev_checkpoint)
        prev_checkpoint = items
        agg_exprs = ("sum(gap * guess)", "sum(response * guess)", "max(abs(guess))")
        gamma, delta, max_residual = items.selectExpr(*agg_exprs).first()
        if gamma:
            beta = gamma / prev_gamma
            alpha = gamma / (delta - beta * gamma / prev_alpha)
            items = _conjugate_gradient_step(items, beta, alpha)
            prev_gamma = gamma
            prev_alpha = alpha
        if not gamma or max_residual < _TOLERANCE:
            return items.select("item_id", "n", "effect")
    raise RuntimeError(f"the effects did not settle in {_MAX_ITERATIONS} passes")


def _conjugate_gradient_step(items: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction to ``z + beta * p``, then update the solution and residual with step size ``alpha``."""
    direction = f"(guess + {beta!r}D * direction)"
    matvec = f"(response + {beta!r}D * pull)"
    update_exprs = (
        f"effect + {alpha!r}D * {direction} AS effect",
        f"gap - {alpha!r}D * {matvec} AS gap",
    )
    return items.selectExpr(
        "item_id",
        "home",
        "n",
        *update_exprs,
        f"{direction} AS direction",
        f"{matvec} AS pull",
    )
