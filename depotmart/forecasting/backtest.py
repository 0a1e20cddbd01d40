"""Backtests that measure out-of-sample forecast accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotmart.forecasting import metrics
from depotmart.forecasting.fitting import fit_and_score
from depotmart.forecasting.forecast import forecast
from depotmart.forecasting.settings import DEFAULTS, ForecastSettings
from depotmart.forecasting.timeline import expand_by_cutoff, train_test_split
from depotmart.functions.numeric import round_measure
from depotmart.operators.series import series_window

CHANGEPOINT_GRID = (0.001, 0.01, 0.1)
SEASONALITY_GRID = (0.05, 0.5, 5.0)


def run_holdout(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Fit each series on its ``train`` weeks and score all its weeks.

    Test weeks are predicted from their actual lag and day counts, so this measures one-step-ahead
    accuracy. Use ``run_rolling_origin_backtest`` to measure multi-step accuracy.
    """
    split_df = train_test_split(weekly_df, keys, settings).select(
        *weekly_df.columns, "split"
    )
    return fit_and_score(split_df, keys, F.col("split") == "train", settings)


def compute_holdout_metrics(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``run_holdout`` output into ordered test values and error metrics per series."""
    y = F.col("y")
    yhat = F.col("yhat")
    is_test = F.col("split") == "test"
    test_weeks = F.sort_array(F.collect_list(F.when(is_test, F.struct("ds", y, yhat))))
    return scored_df.groupBy(*keys, "status").agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        test_weeks["y"].alias("test_y"),
        F.when(F.col("status").isin("ok", "constant"), test_weeks["yhat"]).alias(
            "test_yhat"
        ),
        round_measure(metrics.mae(y, yhat, is_test)).alias("mae"),
        round_measure(metrics.mape_plus_one(y, yhat, is_test)).alias("mape"),
        metrics.log_rmse(y, F.log1p(yhat), ~is_test).alias("train_rmse"),
    )


def evaluate_naive_baselines(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Evaluate three naive baselines, each on the test weeks where its prediction is not null."""
    y = F.col("y")
    yhat = F.greatest("guess", F.lit(0.0))
    baselines = {
        "last_week": F.lag(y, 1).over(series_window(keys)),
        "last_year": F.lag(y, 52).over(series_window(keys)),
        "train_mean": F.avg(F.when(F.col("split") == "train", y)).over(
            Window.partitionBy(*keys)
        ),
    }
    baseline_map = F.create_map(
        *(item for name in baselines for item in (F.lit(name), name))
    )
    return (
        train_test_split(weekly_df, keys, settings)
        .withColumns(baselines)
        .filter("split = 'test'")
        .select(*keys, y, F.explode(baseline_map).alias("baseline", "guess"))
        .filter("guess IS NOT NULL")
        .groupBy(*keys, "baseline")
        .agg(
            F.count("*").alias("n_weeks"),
            metrics.mae(y, yhat).alias("mae"),
            metrics.mape_plus_one(y, yhat).alias("mape"),
        )
    )


def run_rolling_origin_backtest(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULTS,
    min_weeks: int = 104,
) -> DataFrame:
    """Forecast from historical cutoffs spaced one horizon apart and join the actual values.

    Each fold is forecast as a separate series ending at its cutoff, which prevents data leakage.
    """
    fold_keys = [*keys, "cutoff"]
    scored_df = forecast(
        expand_by_cutoff(weekly_df, keys, settings.horizon, min_weeks),
        fold_keys,
        settings,
    )
    is_future = F.col("horizon") > 0
    forecast_struct = F.struct("horizon", "ds", F.col("yhat").alias("forecast"))
    return (
        scored_df.groupBy(*fold_keys, "status")
        .agg(
            metrics.log_rmse(F.col("y"), F.log1p("yhat"), ~is_future).alias("fit_rmse"),
            F.collect_list(F.when(is_future, forecast_struct)).alias("ahead"),
        )
        .select("*", F.inline("ahead"))
        .join(weekly_df.select(*keys, "ds", F.col("y").alias("actual")), [*keys, "ds"])
        .select(*fold_keys, "horizon", "ds", "status", "actual", "forecast", "fit_rmse")
    )


def accuracy_by_horizon(
    backtest_df: DataFrame, weekly_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``run_rolling_origin_backtest`` errors per horizon, with a last-value baseline.

    ``bias`` is positive when the model over-forecasts. Cutoffs without a model are excluded.
    """
    baseline_df = weekly_df.select(
        *keys, F.col("ds").alias("cutoff"), F.col("y").alias("last_week")
    )
    actual = F.col("actual")
    predicted = F.col("forecast")
    return (
        backtest_df.filter(F.col("status").isin("ok", "constant"))
        .join(baseline_df, [*keys, "cutoff"])
        .groupBy(*keys, "horizon")
        .agg(
            F.count("*").alias("cutoffs"),
            metrics.mae(actual, predicted).alias("mae"),
            metrics.bias(actual, predicted).alias("bias"),
            metrics.mae(actual, F.col("last_week")).alias("naive_mae"),
        )
    )


def prior_scale_search(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    changepoint_scales: Sequence[float] = CHANGEPOINT_GRID,
    seasonality_scales: Sequence[float] = SEASONALITY_GRID,
) -> DataFrame:
    """Grid search the prior scales in parallel, returning holdout errors per fittable series."""
    param_grid = {
        "changepoint_scale": changepoint_scales,
        "seasonality_scale": seasonality_scales,
    }
    trials_df = train_test_split(weekly_df, keys).select(*weekly_df.columns, "split")
    for name, scales in param_grid.items():
        trials_df = trials_df.withColumn(
            name, F.explode(F.lit([float(scale) for scale in scales]))
        )
    trial_keys = [*keys, *param_grid]
    metrics_df = compute_holdout_metrics(
        fit_and_score(trials_df, trial_keys, F.col("split") == "train"), trial_keys
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("mae"), *param_grid
    )
    is_best = (F.row_number().over(rank_window) == 1).alias("is_best")
    return metrics_df.filter("status = 'ok'").select(
        *trial_keys, "mae", "mape", "train_rmse", is_best
    )
