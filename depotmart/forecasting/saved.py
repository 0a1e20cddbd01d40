"""Scoring, monitoring and scenario analysis with stored customer models, without refitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.forecasting import metrics
from depotmart.forecasting.design import series_status
from depotmart.forecasting.scoring import prepare_models, score, to_demand
from depotmart.forecasting.settings import (
    DEFAULTS,
    REGRESSORS,
    YEARLY_TERMS,
    ForecastSettings,
)
from depotmart.forecasting.timeline import future_frame
from depotmart.functions.numeric import (
    finite_or_null,
    inverse_log_clip,
    is_finite,
    round_measure,
)
from depotmart.operators.frames import spread
from depotmart.tables import CUSTOMER_SERIES_KEYS as KEYS

_LAG_INDEX = REGRESSORS.index("lag_1")


def is_usable() -> Column:
    """Check that a stored model is complete and finite. Null (a failed fit) counts as false."""
    scalars = F.array("y_scale", "k", "m", "sigma")
    model_params = F.concat(
        scalars, "changepoints", "delta", "beta", "reg_mean", "reg_std"
    )
    return (
        F.forall(model_params, is_finite)
        & (F.size("beta") == YEARLY_TERMS + len(REGRESSORS))
        & (F.size("reg_mean") == len(REGRESSORS))
        & (F.size("reg_std") == len(REGRESSORS))
        & (F.size("delta") == F.size("changepoints"))
        & F.expr("array_min(reg_std) > 0 AND span_days > 0 AND y_scale > 0")
    )


def get_latest_models(models_df: DataFrame) -> DataFrame:
    """Return the usable model with the highest ``model_id`` for each customer."""
    model_struct = F.struct(*(name for name in models_df.columns if name not in KEYS))
    latest_df = (
        models_df.filter(is_usable())
        .groupBy(KEYS)
        .agg(F.max_by(model_struct, "model_id").alias("model"))
    )
    return latest_df.select(*KEYS, "model.*")


def score_all_models(
    models_df: DataFrame, features_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Score every usable model on its customer's rows in ``features_df``.

    Partitions by model rather than customer to avoid skew, since one customer may have many models.
    """
    week_struct = F.struct(*(name for name in features_df.columns if name not in KEYS))
    history_df = features_df.groupBy(KEYS).agg(
        F.collect_list(week_struct).alias("weeks")
    )
    joined_df = spread(
        prepare_models(models_df.filter(is_usable())).join(history_df, KEYS),
        ["model_id"],
    )
    return score(joined_df.select("*", F.inline("weeks")).drop("weeks"), settings)


def score_latest_models(
    models_df: DataFrame, features_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Score each customer's rows with their latest usable model, dropping customers without one."""
    return score(
        features_df.join(prepare_models(get_latest_models(models_df)), KEYS), settings
    )


def evaluate_models(models_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Compute each model's error metrics and interval coverage after its training period."""
    y = F.col("y")
    yhat = to_demand(F.col("prediction"))
    return (
        _get_out_of_sample_weeks(score_all_models(models_df, weekly_df))
        .groupBy("model_id", *KEYS)
        .agg(
            F.count("*").alias("n_weeks"),
            round_measure(metrics.mae(y, yhat)).alias("mae"),
            round_measure(metrics.mape_plus_one(y, yhat)).alias("mape"),
            F.count_if(F.isnull("direction")).alias("covered_weeks"),
        )
    )


def detect_anomalies(models_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Return out-of-sample weeks with demand outside the latest model's prediction interval."""
    anomalies_df = _get_out_of_sample_weeks(
        score_latest_models(models_df, weekly_df)
    ).filter("direction IS NOT NULL")
    return anomalies_df.select(
        *KEYS, "ds", "y", "forecast_lower", "forecast_upper", "direction"
    )


def closure_scenarios(
    models_df: DataFrame, weekly_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast each customer's total gallons over the horizon for 0 to 7 closed days per week."""
    scenarios_df = (
        _build_future_weeks(weekly_df, settings)
        .withColumn("closed_days", F.expr("explode(sequence(0L, 7L))"))
        .withColumns(
            {"is_libur": F.col("closed_days"), "is_buka": 7 - F.col("closed_days")}
        )
    )
    gallons = finite_or_null(F.sum(inverse_log_clip(F.col("prediction"))))
    scored_df = score_latest_models(models_df, scenarios_df, settings)
    return scored_df.groupBy(*KEYS, "closed_days").agg(gallons.alias("gallons"))


def recursive_forecast(
    models_df: DataFrame, weekly_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast recursively, using each forecast as the next week's lag; null after an overflow.

    Predictions are linear in the lag, so all weeks are scored at once with the last observed lag.
    A fold over each customer's horizon then adjusts every prediction for its recursive lag.
    """
    lag_slope = (
        F.col("trend")
        * F.col("beta")[YEARLY_TERMS + _LAG_INDEX]
        / F.col("reg_std")[_LAG_INDEX]
    )
    step_struct = F.struct("horizon", "ds", "prediction", lag_slope.alias("slope"))
    steps_df = (
        score_latest_models(
            models_df, _build_future_weeks(weekly_df, settings), settings
        )
        .groupBy(KEYS)
        .agg(
            F.max("lag_1").alias("observed"),
            F.sort_array(F.collect_list(step_struct)).alias("steps"),
        )
    )

    def append_forecast(acc: Column, step: Column) -> Column:
        lag_adjustment = step["slope"] * (F.element_at(acc, -1) - F.col("observed"))
        return F.array_append(acc, to_demand(step["prediction"] + lag_adjustment))

    horizon_index = F.col("horizon").cast("int")
    return (
        steps_df.withColumn(
            "path", F.aggregate("steps", F.array("observed"), append_forecast)
        )
        .select(*KEYS, "path", F.inline("steps"))
        .select(
            *KEYS,
            "horizon",
            "ds",
            F.get("path", horizon_index - 1).alias("lag_1"),
            F.get("path", horizon_index).alias("forecast"),
        )
    )


def plan_refresh(models_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Decide whether each customer's model is kept, refitted, added or skipped.

    ``range_end`` is the end of the training period of the customer's model after the refresh.
    """
    model_end = F.date_add("first_week", F.col("span_days").try_cast("int"))
    latest_model_end = F.max_by(model_end, F.when(is_usable(), F.col("model_id")))
    stored_df = models_df.groupBy(KEYS).agg(latest_model_end.alias("model_end"))
    observed_df = weekly_df.groupBy(KEYS).agg(
        F.max("ds").alias("last_week"), series_status(F.col("y")).alias("status")
    )
    outcome = (
        F.when(F.expr("model_end >= coalesce(last_week, model_end)"), "kept")
        .when(F.expr("status IS DISTINCT FROM 'ok'"), "skipped")
        .when(F.col("model_end").isNotNull(), "refitted")
        .otherwise("added")
    )
    range_end = F.when(needs_new_model(), F.col("last_week")).otherwise(
        F.col("model_end")
    )
    plan_df = stored_df.join(observed_df, KEYS, "full").withColumn("outcome", outcome)
    return plan_df.select(*KEYS, "outcome", range_end.alias("range_end"))


def needs_new_model() -> Column:
    """Check whether a ``plan_refresh`` row requires fitting a new model."""
    return F.col("outcome").isin("refitted", "added")


def _build_future_weeks(weekly_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    return future_frame(weekly_df, KEYS, settings).filter("horizon > 0")


def _get_out_of_sample_weeks(scored_df: DataFrame) -> DataFrame:
    lower, upper = (
        inverse_log_clip(F.col(name)) for name in ("lower_bound", "upper_bound")
    )
    direction = F.when(F.col("y") < lower, "low").when(F.col("y") > upper, "high")
    return scored_df.filter("datediff(ds, first_week) > span_days").withColumns(
        {"forecast_lower": lower, "forecast_upper": upper, "direction": direction}
    )
