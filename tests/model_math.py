"""Single-series NumPy reference implementation of the demand model, to validate Spark results."""

import numpy as np
import pandas as pd

from depotmart.forecasting.settings import REGRESSORS

BETA_SCALES = np.r_[np.full(20, 5.0), np.full(4, 10.0)]


def build_model_inputs(weekly_pdf: pd.DataFrame):
    """Return scaled time, log demand and the 24 features for weekly rows sorted by date."""
    days = (
        pd.to_datetime(weekly_pdf["ds"]) - pd.Timestamp("1970-01-01")
    ).dt.days.to_numpy()
    x = [
        trig_fn(2 * np.pi * i * days / 365.25)
        for i in range(1, 11)
        for trig_fn in (np.sin, np.cos)
    ]
    for values in (weekly_pdf[name].to_numpy(float) for name in REGRESSORS):
        is_constant_or_binary = len(set(values)) == 1 or set(values) == {0, 1}
        x.append(
            values
            if is_constant_or_binary
            else (values - values.mean()) / values.std(ddof=1)
        )
    t = (days - days[0]) / (days[-1] - days[0])
    return t, np.log1p(weekly_pdf["y"].to_numpy()), np.column_stack(x)


def compute_changepoints(t):
    max_index = int(0.8 * len(t)) - 1
    num_changepoints = min(25, max_index)
    return np.array(
        [
            t[round(j * max_index / num_changepoints)]
            for j in range(1, num_changepoints + 1)
        ]
    )


def predict_mean(model, t, x, changepoints):
    trend_adjustment = np.maximum(
        t[:, None] - np.asarray(changepoints), 0
    ) @ np.asarray(model["delta"])
    return (model["m"] + model["k"] * t + trend_adjustment) * (1 + x @ model["beta"])


def negative_log_posterior(model, t, z, x, changepoints, changepoint_scale=0.01):
    sigma = model["sigma"]
    residual = z - predict_mean(model, t, x, changepoints)
    normal_prior_terms = [
        model["m"] / 5,
        model["k"] / 5,
        sigma / 0.5,
        *(model["beta"] / BETA_SCALES),
    ]
    sum_of_squares = np.sum(np.square([*normal_prior_terms, *(residual / sigma)]))
    return (
        len(z) * np.log(sigma)
        + sum_of_squares / 2
        + np.abs(model["delta"]).sum() / changepoint_scale
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def least_squares_rmse(t, target, x) -> float:
    design_matrix = np.column_stack([np.ones_like(t), t, x])
    return rms(
        design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=None)[0] - target
    )


def compute_rmse_threshold(weekly_pdf: pd.DataFrame) -> float:
    """Return the maximum RMSE for a long series: least squares on all features, plus a margin."""
    return 0.01 + 1.1 * least_squares_rmse(*build_model_inputs(weekly_pdf))
