"""DuckDB reference SQL for the queries that score saved models."""

from depotmart.queries.demand_sql import WEEKLY_FEATURES_BY_CUSTOMER
from depotmart.queries.forecasts_sql import FUTURE_FRAME, YEARLY_TERMS

_USABLE_MODELS = """
FROM saved_models
WHERE len(beta) = 24 AND len(reg_mean) = 4 AND len(reg_std) = 4 AND len(delta) = len(changepoints)
    AND span_days > 0 AND y_scale > 0 AND list_min(reg_std) > 0
    AND len(list_filter(
        flatten([[y_scale, k, m, sigma], changepoints, delta, beta, reg_mean, reg_std]),
        lambda number: number IS NULL OR NOT isfinite(number))) = 0"""

_LATEST_MODELS = f"{_USABLE_MODELS} QUALIFY model_id = max(model_id) OVER (PARTITION BY id_pelanggan)"


def _log_to_gallons_sql(log_expr: str) -> str:
    return f"greatest(0, exp({log_expr}) - 1)"


def _finite_or_null_sql(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def _round_sql(expr: str) -> str:
    return f"round_even({_finite_or_null_sql(f'({expr}) * 100')}, 0) / 100"


def _predict_sql(models_sql: str, features_sql: str) -> str:
    return f"""
    SELECT *,
        trend * (1 + yearly + regressors) AS prediction,
        1.28155 * y_scale * sqrt(sigma ^ 2 + (1 + yearly + regressors) ^ 2 * 2 * len(delta)
            * coalesce(list_avg(list_transform(delta, lambda d: abs(d))), 0) ^ 2
            * greatest(t - 1, 0) ^ 3 / 3) AS margin,
        prediction - margin AS lower_bound, prediction + margin AS upper_bound
    FROM (
        SELECT *,
            y_scale * (m + k * t + coalesce(list_sum(list_transform(
                delta, lambda d, j: d * greatest(t - changepoints[j], 0))), 0)) AS trend,
            list_sum(list_transform({YEARLY_TERMS}, lambda x, j: beta[j] * x)) AS yearly,
            list_sum(list_transform([is_libur, is_buka, is_weekend, lag_1],
                lambda x, j: beta[20 + j] * ((x - reg_mean[j]) / reg_std[j]))) AS regressors
        FROM (
            SELECT *, (ds - first_week) / span_days AS t
            FROM ({models_sql}) JOIN ({features_sql}) USING (id_pelanggan)
        )
    )"""


def _predict_out_of_sample_sql(models_sql: str) -> str:
    return f"""
    SELECT *, {_log_to_gallons_sql("prediction")} AS yhat, {_log_to_gallons_sql("lower_bound")} AS forecast_lower,
        {_log_to_gallons_sql("upper_bound")} AS forecast_upper
    FROM ({_predict_sql(models_sql, WEEKLY_FEATURES_BY_CUSTOMER)}) WHERE ds - first_week > span_days"""


SAVED_MODEL_PREDICT = f"""
SELECT model_id, ds, id_pelanggan, trend, yearly, regressors, prediction
FROM ({_predict_sql(_USABLE_MODELS, WEEKLY_FEATURES_BY_CUSTOMER)})"""

SAVED_MODEL_INTERVALS = f"""
SELECT model_id, ds, prediction, lower_bound, upper_bound FROM ({_predict_sql(_USABLE_MODELS, FUTURE_FRAME)})"""

SAVED_MODEL_FORECAST_TABLE = f"""
SELECT id_pelanggan, ds AS minggu, {_round_sql(_log_to_gallons_sql("prediction"))} AS forecast,
    {_round_sql(_log_to_gallons_sql("lower_bound"))} AS forecast_lower,
    {_round_sql(_log_to_gallons_sql("upper_bound"))} AS forecast_upper,
    {_round_sql("trend")} AS trend, {_round_sql("y")} AS actual
FROM ({_predict_sql(_LATEST_MODELS, FUTURE_FRAME)})
LEFT JOIN ({WEEKLY_FEATURES_BY_CUSTOMER}) USING (id_pelanggan, ds)"""

SAVED_MODEL_ACCURACY = f"""
SELECT model_id, id_pelanggan, count(*) AS n_weeks, {_round_sql("avg(abs(y - yhat))")} AS mae,
    if(bool_or(y = -1), NULL, {_round_sql("100 * avg(abs((y - yhat) / nullif(y + 1, 0)))")}) AS mape,
    count(*) FILTER (y BETWEEN forecast_lower AND forecast_upper) AS covered_weeks
FROM ({_predict_out_of_sample_sql(_USABLE_MODELS)}) GROUP BY model_id, id_pelanggan"""

DEMAND_ANOMALIES = f"""
SELECT id_pelanggan, ds, y, forecast_lower, forecast_upper,
    if(y < forecast_lower, 'low', 'high') AS direction
FROM ({_predict_out_of_sample_sql(_LATEST_MODELS)}) WHERE y < forecast_lower OR y > forecast_upper"""

_SCENARIOS = f"""
SELECT id_pelanggan, ds, unnest(range(8)) AS is_libur, unnest(range(7, -1, -1)) AS is_buka,
    is_weekend, lag_1
FROM ({FUTURE_FRAME}) WHERE horizon > 0"""

CLOSURE_SCENARIOS = f"""
SELECT id_pelanggan, is_libur AS closed_days, {_finite_or_null_sql(f"sum({_log_to_gallons_sql('prediction')})")} AS gallons
FROM ({_predict_sql(_LATEST_MODELS, _SCENARIOS)}) GROUP BY id_pelanggan, is_libur"""

_NEXT_WEEK = """
SELECT id_pelanggan, horizon + 1 AS horizon, ds + 7 AS ds, 0 AS is_libur, 7 AS is_buka,
    2 AS is_weekend, forecast AS lag_1
FROM path WHERE horizon < 8"""

RECURSIVE_FORECAST = f"""
WITH RECURSIVE path(id_pelanggan, horizon, ds, lag_1, forecast) AS (
    SELECT id_pelanggan, 0::BIGINT, max(ds), NULL::DOUBLE, arg_max(y, ds)
    FROM ({WEEKLY_FEATURES_BY_CUSTOMER}) GROUP BY id_pelanggan
    UNION ALL
    SELECT id_pelanggan, horizon, ds, lag_1,
        if(lag_1 IS NULL, NULL, {_finite_or_null_sql(_log_to_gallons_sql("prediction"))})
    FROM ({_predict_sql(_LATEST_MODELS, _NEXT_WEEK)})
)
FROM path WHERE horizon > 0"""
