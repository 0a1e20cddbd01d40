"""Reference DuckDB SQL for the model input and baseline queries. Fitting cannot be expressed in SQL."""

from depotmart.queries.demand_sql import (
    DAILY_DEMAND_FILLED,
    WEEKLY_FEATURES_BY_CUSTOMER,
)

YEARLY_TERMS = """flatten(list_transform(range(1, 11), lambda i: [
    sin(2 * pi() * i * (ds - DATE '1970-01-01') / 365.25),
    cos(2 * pi() * i * (ds - DATE '1970-01-01') / 365.25)]))"""

_REGRESSORS = "is_libur, is_buka, is_weekend, lag_1"


def _regressor_values_sql(weekly_query: str) -> str:
    return f"""
    SELECT id_pelanggan, ds, unnest([1, 2, 3, 4]) AS place,
        unnest(string_split('{_REGRESSORS}', ', ')) AS regressor, unnest([{_REGRESSORS}]) AS value
    FROM ({weekly_query})"""


def _regressor_scaling_sql(weekly_query: str) -> str:
    return f"""
    SELECT id_pelanggan, regressor,
        count(DISTINCT value) > 1 AND list_sort(list(DISTINCT value)) <> [0, 1] AS standardised,
        if(standardised, avg(value), 0) AS centre, if(standardised, stddev_samp(value), 1) AS spread
    FROM ({_regressor_values_sql(weekly_query)}) GROUP BY id_pelanggan, regressor"""


SERIES_PROFILE = f"""
FROM (
    SELECT id_pelanggan, min(ds) AS first_date, max(ds) AS last_date, count(*) AS n_days
    FROM ({DAILY_DEMAND_FILLED}) GROUP BY ALL
) JOIN (
    SELECT id_pelanggan, count(*) AS n_weeks, count(*) FILTER (y = 0) AS zero_weeks,
        arg_max(y, ds) AS last_y,
        CASE WHEN count(*) < 2 THEN 'too_short' WHEN bool_or(y < 0) THEN 'invalid_target'
            WHEN count(DISTINCT y) = 1 THEN 'constant' ELSE 'ok' END AS status
    FROM ({WEEKLY_FEATURES_BY_CUSTOMER}) GROUP BY id_pelanggan
) USING (id_pelanggan)"""

_SPLIT_WEEKS = f"""
SELECT *, row_number() OVER (PARTITION BY id_pelanggan ORDER BY ds) AS week_no,
    if(5 * week_no <= 4 * count(*) OVER (PARTITION BY id_pelanggan), 'train', 'test') AS split
FROM ({WEEKLY_FEATURES_BY_CUSTOMER})"""

TRAIN_TEST_SPLIT = f"""
SELECT id_pelanggan, ds, week_no, split, y,
    ln(1 + if(split = 'train' AND y >= 0, y, NULL)) AS target
FROM ({_SPLIT_WEEKS})"""

FUTURE_FRAME = f"""
WITH weeks AS ({WEEKLY_FEATURES_BY_CUSTOMER}), ahead AS (
    SELECT id_pelanggan, max(ds) AS last_week, arg_max(y, ds) AS last_y, unnest(range(1, 9)) AS step
    FROM weeks GROUP BY id_pelanggan
)
SELECT id_pelanggan, ds, 0 AS horizon, {_REGRESSORS} FROM weeks
UNION ALL SELECT id_pelanggan, last_week + 7 * step::INT, step, 0, 7, 2, last_y FROM ahead"""

REGRESSOR_SCALING = _regressor_scaling_sql(
    f"FROM ({_SPLIT_WEEKS}) WHERE split = 'train'"
)

MODEL_DESIGN_ROWS = f"""
WITH weeks AS (
    FROM ({WEEKLY_FEATURES_BY_CUSTOMER})
    WHERE id_pelanggan IN (SELECT id_pelanggan FROM ({SERIES_PROFILE}) WHERE status = 'ok')
), scaled AS (
    SELECT id_pelanggan, ds, list((value - centre) / spread ORDER BY place) AS regressors
    FROM ({_regressor_values_sql("FROM weeks")})
    JOIN ({_regressor_scaling_sql("FROM weeks")}) USING (id_pelanggan, regressor) GROUP BY ALL
)
SELECT id_pelanggan, ds,
    (ds - min(ds) OVER customer) / (max(ds) OVER customer - min(ds) OVER customer) AS t,
    max(ln(1 + y)) OVER customer AS y_scale, ln(1 + y) / y_scale AS z,
    list_concat({YEARLY_TERMS}, regressors) AS x
FROM weeks JOIN scaled USING (id_pelanggan, ds)
WINDOW customer AS (PARTITION BY id_pelanggan)"""

NAIVE_BASELINE_BACKTEST = f"""
WITH guesses AS (
    SELECT id_pelanggan, split, y, lag(y, 1) OVER ordered AS last_week,
        lag(y, 52) OVER ordered AS last_year,
        avg(y) FILTER (split = 'train') OVER (PARTITION BY id_pelanggan) AS train_mean
    FROM ({_SPLIT_WEEKS}) WINDOW ordered AS (PARTITION BY id_pelanggan ORDER BY ds)
)
SELECT id_pelanggan, baseline, count(*) AS n_weeks, avg(abs(y - greatest(guess, 0))) AS mae,
    if(bool_or(y = -1), NULL, 100 * avg(abs((y - greatest(guess, 0)) / nullif(y + 1, 0)))) AS mape
FROM guesses UNPIVOT (guess FOR baseline IN (last_week, last_year, train_mean))
WHERE split = 'test' GROUP BY id_pelanggan, baseline"""
