"""Queries that fit, score and refresh the saved per-customer models."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.forecasting import saved
from depotmart.forecasting.timeline import future_frame
from depotmart.plans.forecast import publish_saved_forecast
from depotmart.plans.models import fit_customer_models, refresh_models
from depotmart.queries.inputs import read_weekly_demand
from depotmart.sources.dataset import Dataset
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import (
    CUSTOMER_SERIES_KEYS,
    FITTED_MODELS,
    MODEL_REFRESH,
    SAVED_MODEL_FORECAST,
    SAVED_MODELS,
)


def forecast_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one model per customer."""
    target = Warehouse.fresh(spark, "models")
    fit_customer_models(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), target
    )
    return target.read(FITTED_MODELS)


def saved_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid model's weekly predictions and their components, on the log scale."""
    scored = saved.score_all_models(*_read_models_and_weeks(spark, data_dir))
    output_cols = ["trend", "yearly", "regressors", "prediction"]
    return scored.select("model_id", "ds", *CUSTOMER_SERIES_KEYS, *output_cols)


def saved_model_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid model's log-scale 80% prediction intervals for past and future weeks."""
    models, weekly_demand = _read_models_and_weeks(spark, data_dir)
    scored = saved.score_all_models(
        models, future_frame(weekly_demand, CUSTOMER_SERIES_KEYS)
    )
    return scored.select("model_id", "ds", "prediction", "lower_bound", "upper_bound")


def saved_model_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's forecast from their latest model, without refitting."""
    target = Warehouse.fresh(spark, "forecast")
    publish_saved_forecast(*_read_models_and_weeks(spark, data_dir), target)
    return target.read(SAVED_MODEL_FORECAST)


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's out-of-sample error metrics and prediction interval coverage."""
    return saved.evaluate_models(*_read_models_and_weeks(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weeks with demand outside the prediction interval of the customer's latest model."""
    return saved.detect_anomalies(*_read_models_and_weeks(spark, data_dir))


def closure_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's gallons over the next eight weeks, by closed days per week."""
    return saved.closure_scenarios(*_read_models_and_weeks(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast eight weeks recursively, using each prediction as the next week's lag feature."""
    return saved.recursive_forecast(*_read_models_and_weeks(spark, data_dir))


def saved_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit missing, invalid or stale customer models in a copy of the model store."""
    models, weekly_demand = _read_models_and_weeks(spark, data_dir)
    target = Warehouse.fresh(spark, "models")
    target.overwrite(SAVED_MODELS, models)
    refresh_models(weekly_demand, target)
    return target.read(MODEL_REFRESH)


def _read_models_and_weeks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Dataset(spark, data_dir).models, read_weekly_demand(
        CUSTOMER_SERIES_KEYS, spark, data_dir
    )
