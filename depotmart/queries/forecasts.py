"""Model inputs, backtests and forecasts from the stored mart."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.forecasting import backtest, design, planning, pooled, timeline, trends
from depotmart.forecasting.forecast import forecast, format_forecast
from depotmart.forecasting.settings import REGRESSORS, ForecastSettings
from depotmart.operators import series
from depotmart.plans import forecast as jobs
from depotmart.queries.inputs import (
    read_dated_facts,
    read_daily_demand,
    read_weekly_demand,
)
from depotmart.sources.dataset import Dataset
from depotmart.sources.scratch import truncate_lineage
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import (
    CUSTOMER_SERIES_KEYS,
    SERVICE_SERIES_KEYS,
    CUSTOMER_FORECAST,
    FORECAST,
)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer series' date range and length, and whether a model can be fitted to it."""
    return design.series_profile(
        read_daily_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's weekly series chronologically into training and test sets."""
    split_weeks = timeline.train_test_split(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )
    return split_weeks.select(
        *CUSTOMER_SERIES_KEYS, "ds", "week_no", "split", "y", "target"
    )


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each customer's regressor history with eight future weeks of assumed values."""
    extended_weeks = timeline.future_frame(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )
    return extended_weeks.select(*CUSTOMER_SERIES_KEYS, "ds", "horizon", *REGRESSORS)


def regressor_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's regressor standardisation parameters from training weeks only."""
    split_weeks = timeline.train_test_split(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )
    return design.regressor_scaling(
        split_weeks.filter("split = 'train'"), CUSTOMER_SERIES_KEYS
    )


def model_design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's design matrix rows: scaled time, scaled log demand and features."""
    return design.design_rows(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit total demand on the first 80% of weeks, predict all weeks, and evaluate on the holdout."""
    dataset = Dataset(spark, data_dir)
    predictions = truncate_lineage(
        backtest.run_holdout(jobs.require_weekly_demand(dataset.facts, dataset.dates))
    )
    return jobs.with_scores(
        predictions.select("ds", "split", "y", "yhat"), jobs.report_scores(predictions)
    )


def demand_forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fitted values and an eight-week forecast of total demand, with intervals and trend."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.fresh(spark, "forecast")
    jobs.publish_forecast(
        jobs.require_weekly_demand(dataset.facts, dataset.dates), target
    )
    return target.read(FORECAST)


def forecast_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fitted values and an eight-week forecast for each customer."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.fresh(spark, "forecast")
    jobs.publish_customer_forecast(dataset.facts, dataset.dates, target)
    return target.read(CUSTOMER_FORECAST)


def backtest_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for per-customer models, to show which customers are forecast well."""
    predictions = backtest.run_holdout(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )
    return backtest.compute_holdout_metrics(predictions, CUSTOMER_SERIES_KEYS)


def naive_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the naive baselines that each customer's model should outperform."""
    return backtest.evaluate_naive_baselines(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )


def forecast_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each service, decomposed into trend, yearly seasonality and regressor components."""
    predictions = forecast(
        read_weekly_demand(SERVICE_SERIES_KEYS, spark, data_dir), SERVICE_SERIES_KEYS
    )
    return format_forecast(
        predictions, SERVICE_SERIES_KEYS, ["yearly", "regressors", "status"]
    )


def forecast_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-service forecasts so that they sum to the total forecast."""
    daily_demand = truncate_lineage(
        read_daily_demand(SERVICE_SERIES_KEYS, spark, data_dir)
    )
    return planning.reconcile_forecasts(daily_demand, *SERVICE_SERIES_KEYS)


def daily_delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily gallons per service for the next eight weeks, reconciled to the total forecast.

    Each series uses its own average number of open days, so a service with intermittent demand is
    not forecast as if it sold every day.
    """
    daily_demand = truncate_lineage(
        read_daily_demand(SERVICE_SERIES_KEYS, spark, data_dir)
    )
    weekly_forecast = planning.reconcile_forecasts(
        daily_demand, *SERVICE_SERIES_KEYS, ForecastSettings(closed_days=None)
    )
    return planning.disaggregate_to_daily(
        weekly_forecast, daily_demand, *SERVICE_SERIES_KEYS
    )


def backtest_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest per service, using only the data available at each cutoff."""
    return backtest.run_rolling_origin_backtest(
        read_weekly_demand(SERVICE_SERIES_KEYS, spark, data_dir), SERVICE_SERIES_KEYS
    )


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's out-of-sample error and bias with a naive baseline, 1-8 weeks ahead."""
    weekly_demand = truncate_lineage(
        read_weekly_demand(SERVICE_SERIES_KEYS, spark, data_dir)
    )
    predictions = backtest.run_rolling_origin_backtest(
        weekly_demand, SERVICE_SERIES_KEYS
    )
    return backtest.accuracy_by_horizon(predictions, weekly_demand, SERVICE_SERIES_KEYS)


def prior_scale_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search prior scales per service, returning holdout errors with the best setting flagged."""
    return backtest.prior_scale_search(
        read_weekly_demand(SERVICE_SERIES_KEYS, spark, data_dir), SERVICE_SERIES_KEYS
    )


def stock_and_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly litres and revenue for inventory and cash flow planning."""
    return planning.forecast_stock_and_revenue(read_dated_facts(spark, data_dir))


def pooled_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one week ahead on the holdout set with a single model trained on all customers."""
    return pooled.pooled_forecast(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect significant changepoints in each customer's demand trend, with their magnitudes."""
    models = trends.fit_trends(
        read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )
    return trends.trend_breaks(models, CUSTOMER_SERIES_KEYS)


def route_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changepoints for each customer on a delivery route, to help resize routes."""
    dataset = Dataset(spark, data_dir)
    weekly_demand = series.build_weekly_demand(
        dataset.route_sales, dataset.dates, CUSTOMER_SERIES_KEYS
    )
    return trends.trend_breaks(
        trends.fit_trends(weekly_demand, CUSTOMER_SERIES_KEYS), CUSTOMER_SERIES_KEYS
    )
