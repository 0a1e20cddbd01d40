import numpy as np
import pandas as pd
import pytest

from depotmart.forecasting import solver
from tests import model_math
from tests.builders import from_a_sunday, planted, weeks

COLUMNS = ["series", "ds", "y", "is_libur", "is_buka", "is_weekend", "lag_1"]
SERIES = {
    "smooth": planted(),
    "kinked": planted(lambda t: 5 - 2 * abs(t - 0.5)),
    "noisy": planted(noise=0.5, length=80),
    "counts": list(np.random.default_rng(3).poisson(1.5, 150)),
}


def without_day_counts(rows):
    return [(*row[:3], 0, 0, 0, row[6]) for row in rows]


def solve(demand, scale=0.01, start=list):
    t, target, x = model_math.build_model_inputs(
        pd.DataFrame(start(weeks("a", demand)), columns=COLUMNS)
    )
    inputs = t, target / target.max(), x, model_math.compute_changepoints(t)
    return solver.find_posterior_mode(*inputs, scale, model_math.BETA_SCALES), inputs


@pytest.mark.parametrize("scale", [0.001, 0.01, 0.5])
@pytest.mark.parametrize("name", SERIES)
@pytest.mark.parametrize("start", [list, from_a_sunday])
def test_perturbing_any_coefficient_does_not_improve_posterior(name, scale, start):
    model, inputs = solve(SERIES[name], scale, start)
    best_loss = model_math.negative_log_posterior(model, *inputs, scale)
    for field, value in model.items():
        for direction in np.eye(np.size(value)).reshape(-1, *np.shape(value)):
            for step in (1e-3, -1e-3, 1e-5, -1e-5):
                perturbed = {**model, field: value + step * direction}
                assert (
                    model_math.negative_log_posterior(perturbed, *inputs, scale)
                    > best_loss - 1e-4
                )


@pytest.mark.parametrize("name", SERIES)
def test_rescaling_trend_against_constant_regressor_does_not_improve_posterior(name):
    model, inputs = solve(SERIES[name])
    best_loss = model_math.negative_log_posterior(model, *inputs)
    for factor in (0.5, 0.9, 1.1, 2.0):
        beta = model["beta"] * factor
        beta[21] += (factor - 1) / 7
        rescaled = {
            field: np.divide(model[field], factor) for field in ("k", "m", "delta")
        }
        rescaled |= {"beta": beta, "sigma": model["sigma"]}
        assert model_math.negative_log_posterior(rescaled, *inputs) > best_loss - 1e-3


def test_linear_series_yields_nearly_linear_trend():
    model, (t, _, x, changepoints) = solve(SERIES["smooth"], start=without_day_counts)
    trend = model_math.predict_mean(model, t, np.zeros_like(x), changepoints)
    assert model_math.least_squares_rmse(t, trend, t) < model["sigma"] / 4


def test_slope_change_is_detected_with_few_changepoints():
    model, (*_, changepoints) = solve(SERIES["kinked"], start=without_day_counts)
    assert changepoints[np.argmin(model["delta"])] == pytest.approx(0.5, abs=0.04)
    assert np.count_nonzero(model["delta"]) <= 5


@pytest.mark.parametrize(
    "demand", [[0, 1], [5, 0, 9], [0] * 99 + [1], [1e18, 0, 1e18, 3]]
)
def test_degenerate_series_get_finite_coefficients(demand):
    model, _ = solve(demand)
    assert np.isfinite(np.hstack(list(model.values()))).all() and model["sigma"] > 0


def test_solver_returns_best_solution_at_iteration_limit(monkeypatch):
    losses = []
    for max_passes in (0, 1, 2, 200):
        monkeypatch.setattr(solver, "MAX_PASSES", max_passes)
        model, inputs = solve(SERIES["kinked"])
        losses.append(model_math.negative_log_posterior(model, *inputs))
    assert losses == sorted(losses, reverse=True)


def test_singular_matrix_stops_solver_without_raising(monkeypatch):
    monkeypatch.setattr(
        solver, "_lasso_minimum", lambda *_: np.linalg.inv(np.zeros((2, 2)))
    )
    model, _ = solve(SERIES["smooth"])
    assert np.isfinite(np.hstack(list(model.values()))).all()
