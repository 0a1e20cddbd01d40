"""MAP estimation of per-series coefficients, the only forecasting step that runs in Python.

The model is ``z = trend * (1 + x @ beta) + noise`` (Taylor and Letham, "Forecasting at Scale",
2018). For a given trend, ``beta`` is a ridge regression and the noise level has a closed form, so
only the trend weights are optimised iteratively, using Gauss-Newton steps with an L1 penalty.

This module is pickled by value for executors, so it may import only constants from the package.
"""

from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from depotmart.forecasting.settings import YEAR_DAYS, YEARLY_ORDER, YEARLY_TERMS

# Scales of the zero-centred priors that are not configurable through ForecastSettings.
TREND_SCALE = 5.0
NOISE_SCALE = 0.5

# A series with fewer weeks than coefficients can be fitted exactly, which would drive sigma to 0.
MIN_SIGMA = 1e-3
MAX_PASSES = 200
TOLERANCE = 1e-6
STEP_SIZES = tuple(0.5**halvings for halvings in range(20))
DAMPING = 1e-10

COEFFICIENTS = pa.struct(
    [(name, pa.float64()) for name in ("k", "m", "sigma")]
    + [(name, pa.list_(pa.float64())) for name in ("delta", "beta")]
)


class _SolverState(NamedTuple):
    cost: float
    weights: np.ndarray
    beta: np.ndarray
    variance: float
    residual: np.ndarray


def fit_batch(problems: pa.Array) -> pa.Array:
    """Fit the coefficients of each series in an Arrow batch; null inputs return null.

    Series share the same weeks, so the yearly Fourier terms are computed once per batch.
    """
    unique_days = np.unique(problems.drop_null().field("design").flatten().field("day"))
    fourier_terms = yearly_terms(unique_days)

    def fit_series(problem: pa.StructScalar) -> dict:
        t, z, day, *regressors = map(np.asarray, problem["design"].values.flatten())
        return find_posterior_mode(
            t,
            z,
            np.column_stack(
                [fourier_terms[np.searchsorted(unique_days, day)], *regressors]
            ),
            np.array(problem["changepoints"].values),
            problem["changepoint_scale"].as_py(),
            np.array(problem["beta_scales"].values),
        )

    return pa.array(
        [fit_series(problem) if problem.is_valid else None for problem in problems],
        COEFFICIENTS,
    )


def yearly_terms(days: np.ndarray) -> np.ndarray:
    """Return the yearly Fourier terms (sine and cosine pairs) for days since the Unix epoch."""
    angles = 2 * np.pi * np.arange(1, YEARLY_ORDER + 1) * days[:, None] / YEAR_DAYS
    return np.dstack([np.sin(angles), np.cos(angles)]).reshape(len(days), YEARLY_TERMS)


def find_posterior_mode(t, z, x, changepoints, changepoint_scale, beta_scales) -> dict:
    """Minimise the negative log posterior. Return the best iterate if it does not converge."""
    basis = np.column_stack(
        [np.ones_like(t), t, np.maximum(t[:, None] - changepoints, 0.0)]
    )
    l2_penalty = np.r_[np.full(2, TREND_SCALE**-2), np.zeros(len(changepoints))]
    l1_penalty = np.r_[np.zeros(2), np.full(len(changepoints), 1 / changepoint_scale)]
    beta_penalty = np.diag(beta_scales**-2.0)

    def fit_ridge(trend, target, variance):
        """Regress ``target`` on the trend-scaled features; return the weights and residuals."""
        scaled_x = x * trend[:, None]
        weights = np.linalg.solve(
            scaled_x.T @ scaled_x + variance * beta_penalty, scaled_x.T @ target
        )
        return weights, target - scaled_x @ weights

    def evaluate(weights, variance) -> _SolverState:
        trend = basis @ weights
        beta, residual = fit_ridge(trend, z - trend, variance)
        rss = residual @ residual
        sqrt_discriminant = np.sqrt(len(z) ** 2 + 4 * rss / NOISE_SCALE**2)
        variance = max(2 * rss / (len(z) + sqrt_discriminant), MIN_SIGMA**2)
        noise_cost = (
            len(z) * np.log(variance) + rss / variance + variance / NOISE_SCALE**2
        )
        cost = (
            noise_cost + l2_penalty @ weights**2 + beta @ beta_penalty @ beta
        ) / 2 + l1_penalty @ abs(weights)
        return _SolverState(cost, weights, beta, variance, residual)

    def compute_step(state: _SolverState):
        """Compute the Gauss-Newton step, accounting for the dependence of beta on the trend."""
        jacobian = basis * (1 + x @ state.beta)[:, None]
        beta_sensitivity, projected_jacobian = fit_ridge(
            basis @ state.weights, jacobian, state.variance
        )
        shrinkage = beta_sensitivity.T @ beta_penalty
        hessian = (
            projected_jacobian.T @ projected_jacobian / state.variance
            + shrinkage @ beta_sensitivity
            + np.diag(l2_penalty)
        )
        neg_gradient = (
            projected_jacobian.T @ state.residual / state.variance
            + shrinkage @ state.beta
            - l2_penalty * state.weights
        )
        return (
            _lasso_minimum(hessian, neg_gradient, state.weights, l1_penalty)
            - state.weights
        )

    best = evaluate(
        np.r_[z.mean(), np.zeros(len(l2_penalty) - 1)], max(z.var(), MIN_SIGMA**2)
    )
    with suppress(np.linalg.LinAlgError):
        for _ in range(MAX_PASSES):
            previous, step = best, compute_step(best)
            trials = (
                evaluate(previous.weights + size * step, previous.variance)
                for size in STEP_SIZES
            )
            best = next(
                (trial for trial in trials if trial.cost < previous.cost), previous
            )
            if previous.cost - best.cost < TOLERANCE:
                break
    m, k, *delta = best.weights
    return {
        "k": k,
        "m": m,
        "sigma": np.sqrt(best.variance),
        "delta": delta,
        "beta": best.beta,
    }


def slope_change_standard_errors(weeks, change_times, sigma, seasonality_scale):
    """Return the standard error of each slope change, treating seasonality as unknown too.

    The fitted noise level is corrected for the degrees of freedom used by the fit.
    """
    t = np.linspace(0, 1, weeks)
    hinge_terms = np.maximum(t[:, None] - change_times, 0.0)
    design_matrix = np.column_stack(
        [hinge_terms, np.ones_like(t), t, yearly_terms(7 * np.arange(weeks))]
    )
    prior_scales = np.r_[
        np.full(len(change_times) + 2, TREND_SCALE),
        np.full(YEARLY_TERMS, seasonality_scale),
    ]
    gram_matrix = design_matrix.T @ design_matrix
    covariance = np.linalg.inv(gram_matrix + np.diag((sigma / prior_scales) ** 2))
    residual_dof = weeks - np.trace(covariance @ gram_matrix) - len(change_times)
    if residual_dof <= 2:
        return np.full(len(change_times), np.inf)
    return sigma * np.sqrt(
        covariance.diagonal()[: len(change_times)] * weeks / (residual_dof - 2)
    )


def _lasso_minimum(hessian, neg_gradient, start, penalty):
    """Minimise the quadratic around ``start`` plus ``penalty @ abs(w)`` by an active-set method."""
    hessian = hessian + np.diag(DAMPING * (1 + hessian.diagonal()))
    weights = start.copy()
    signs = np.sign(start) * (penalty > 0)
    for _ in range(10 * len(start)):
        active = np.flatnonzero((penalty == 0) | (signs != 0))
        current_neg_gradient = (
            neg_gradient - hessian @ (weights - start) - penalty * signs
        )
        step = np.linalg.solve(
            hessian[np.ix_(active, active)], current_neg_gradient[active]
        )
        zero_crossings = np.flatnonzero((weights[active] + step) * signs[active] < 0)
        if len(zero_crossings):
            step_fractions = -weights[active[zero_crossings]] / step[zero_crossings]
            weights[active] += step_fractions.min() * step
            leaving_index = active[zero_crossings[step_fractions.argmin()]]
            weights[leaving_index] = signs[leaving_index] = 0.0
            continue
        weights[active] += step
        current_neg_gradient = neg_gradient - hessian @ (weights - start)
        kkt_violation = abs(current_neg_gradient) - penalty * (1 + TOLERANCE)
        kkt_violation[active] = 0.0
        entering_index = kkt_violation.argmax()
        if kkt_violation[entering_index] <= 0:
            break
        signs[entering_index] = np.sign(current_neg_gradient[entering_index])
    return weights
