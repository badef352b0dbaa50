"""Minimize smooth, low-dimensional loss functions for models fitted to a bounded sample."""

import warnings
from collections.abc import Callable

import numpy as np

MAX_STEPS = 500

_MIN_IMPROVEMENT = 1e-4
_CURVE_PENALTY = 0.05


class ConvergenceWarning(RuntimeWarning):
    """The optimizer reached its iteration limit while the loss was still decreasing."""


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = MAX_STEPS,
) -> np.ndarray:
    """Run BFGS starting from ``params``, with a backtracking line search and the step norm clipped to 1.

    ``loss_fn`` returns the loss and its gradient. Emits :class:`ConvergenceWarning` if ``max_steps`` is exhausted.
    """
    identity = np.eye(len(params))
    (loss, gradient), inverse_hessian = loss_fn(params), identity
    for _ in range(max_steps):
        step = -inverse_hessian @ gradient
        if -gradient @ step < _MIN_IMPROVEMENT:
            return params
        step /= max(1, np.linalg.norm(step))
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
    warnings.warn(
        f"the fit has not converged in {max_steps} steps",
        ConvergenceWarning,
        stacklevel=2,
    )
    return params


def fit_logistic_curve(
    x: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    noise_rate: float,
    prior_mean: tuple[float, float],
) -> tuple[float, float]:
    """Fit a logistic regression of ``labels`` on ``x`` and return the intercept and the slope, clipped below at 0.

    Each point represents ``counts`` examples, mislabeled with probability ``noise_rate``. The coefficients are
    L2-regularized toward ``prior_mean``, which only matters when there are very few examples.
    """
    signed_features = np.column_stack([np.ones(len(x)), x]) * (2 * labels - 1)[:, None]

    def loss_fn(coef: np.ndarray) -> tuple[float, np.ndarray]:
        p_clean = np.exp(-np.logaddexp(0, -signed_features @ coef))
        penalty_grad = _CURVE_PENALTY * (coef - prior_mean)
        p_observed = noise_rate + (1 - 2 * noise_rate) * p_clean
        log_likelihood_grad = (
            counts * (1 - 2 * noise_rate) * p_clean * (1 - p_clean) / p_observed
        ) @ signed_features
        return (
            penalty_grad @ (coef - prior_mean) / 2 - counts @ np.log(p_observed),
            penalty_grad - log_likelihood_grad,
        )

    intercept, slope = minimize(loss_fn, np.array(prior_mean)).tolist()
    return intercept, max(slope, 0.0)
