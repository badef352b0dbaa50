"""Significance tests for each effect's gain on held-out ratings.

Ratings from the same user are correlated, so they are not independent observations. Standard errors are therefore
clustered by user (Liang and Zeger, "Longitudinal Data Analysis Using Generalized Linear Models", 1986).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starfit.functions.scores import number
from starfit.model.fit import ModelFit
from starfit.model.rating_model import TERM_KEYS
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import materialize, release_materialized

# Critical value of the normal distribution for a two-sided test at the 5% level.
CRITICAL_VALUE = 1.96
# Smaller gains could be floating-point summation error.
_GAIN_TOLERANCE = 1e-9
_SIGNIFICANCE_SCHEMA = "step int, term string, n_validation bigint, n_users bigint, mean_gain double, se double, verdict string"


def compute_effect_significance(
    fit: ModelFit, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Return the held-out ``mean_gain``, its standard error ``se`` and a ``verdict`` for each of the six terms.

    A rating's gain is the reduction in its squared error when the term is added to the preceding ones. A term 'helps'
    or 'hurts' if the mean is over ``critical_value`` standard errors from 0, and is otherwise 'unclear'. The mean is
    null without held-out rows, and the standard error is null with fewer than two users.
    """
    terms = list(TERM_KEYS)
    gains = (
        F.sum(_squared_error_reduction(term, terms[step:])).alias(term)
        for step, term in enumerate(terms, 1)
    )
    user_gains = materialize(
        fit.held_out_residuals(terms[-1])
        .groupBy("user_id")
        .agg(count("*").alias("n"), *gains)
    )
    n_users, n_rows, *means = user_gains.agg(
        count("*"), F.sum("n"), *(F.sum(term) / F.sum("n") for term in terms)
    ).first()
    deviations = (
        col(term) - col("n") * number(mean) for term, mean in zip(terms, means)
    )
    sums_of_squares = user_gains.agg(
        *(F.sum(deviation * deviation) for deviation in deviations)
    ).first()
    release_materialized(user_gains)

    rows = []
    for step, (term, mean, sum_of_squares) in enumerate(
        zip(terms, means, sums_of_squares), 1
    ):
        se = (
            math.sqrt(sum_of_squares * n_users / (n_users - 1)) / n_rows
            if n_users > 1
            else None
        )
        rows.append(
            (
                step,
                term,
                n_rows or 0,
                n_users,
                mean,
                se,
                _classify_gain(mean, se, critical_value),
            )
        )
    return create_literal_df(fit.ratings.sparkSession, rows, _SIGNIFICANCE_SCHEMA)


def _squared_error_reduction(term: str, later_terms: list[str]) -> Column:
    """Return ``(e + b)^2 - e^2`` for an effect ``b`` and the error ``e`` after it; exactly 0 where ``b`` is 0."""
    error = sum((col(f"b_{later_term}") for later_term in later_terms), col("residual"))
    return col(f"b_{term}") * (2 * error + col(f"b_{term}"))


def _classify_gain(mean: float | None, se: float | None, critical_value: float) -> str:
    if se is None or abs(mean) <= critical_value * se + _GAIN_TOLERANCE:
        return "unclear"
    return "helps" if mean > 0 else "hurts"
