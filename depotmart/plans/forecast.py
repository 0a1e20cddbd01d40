"""Jobs that backtest and publish forecasts from stored fact and date tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart import tables
from depotmart.forecasting import backtest, saved
from depotmart.forecasting.forecast import forecast, format_forecast
from depotmart.forecasting.settings import CUSTOMER_DEFAULTS, DEFAULTS, ForecastSettings
from depotmart.forecasting.timeline import future_frame
from depotmart.functions.keys import DEFAULT_KEY_DIGITS
from depotmart.operators import quality, series
from depotmart.plans.load import load_star_from_sheets
from depotmart.sources.catalog import Target
from depotmart.sources.scratch import ScratchSpace
from depotmart.tables import CUSTOMER_SERIES_KEYS

Scores = dict[str, float | None]

log = logging.getLogger(__name__)


def require_weekly_demand(
    facts_df: DataFrame, dates_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the weekly demand series, raising an error if no fact matches the date dimension."""
    quality.require_non_empty(
        series.join_sale_dates(facts_df, dates_df), "daily demand"
    )
    return series.build_weekly_demand(facts_df, dates_df, keys)


def report_scores(holdout_df: DataFrame) -> Scores:
    """Log and return the holdout ``mae`` and ``mape`` for the business-wide series."""
    metrics = (
        backtest.compute_holdout_metrics(holdout_df)
        .select("n_train", "n_test", "mae", "mape")
        .first()
    )
    log.info("backtest on %d training and %d test weeks: mae %s, mape %s", *metrics)
    return {"mae": metrics.mae, "mape": metrics.mape}


def with_scores(df: DataFrame, scores: Scores) -> DataFrame:
    """Add the backtest scores as literal columns."""
    return df.withColumns(
        {name: F.lit(value).cast("double") for name, value in scores.items()}
    )


def publish_forecast(
    weekly_df: DataFrame, target: Target, settings: ForecastSettings = DEFAULTS
) -> None:
    """Overwrite ``forecast_result_weekly`` with the business-wide fitted values and forecast."""
    target.overwrite(
        tables.FORECAST, format_forecast(forecast(weekly_df, settings=settings))
    )


def backtest_and_publish(
    facts_df: DataFrame,
    dates_df: DataFrame,
    target: Target,
    settings: ForecastSettings = DEFAULTS,
) -> Scores:
    """Report the holdout scores, then publish the forecast regardless of the scores."""
    with ScratchSpace(target.spark) as scratch:
        weekly_df = scratch.stage(require_weekly_demand(facts_df, dates_df))
        scores = report_scores(backtest.run_holdout(weekly_df, settings=settings))
        publish_forecast(weekly_df, target, settings)
    return scores


def load_and_forecast(
    exports_df: DataFrame,
    target: Target,
    settings: ForecastSettings = DEFAULTS,
    key_digits: int = DEFAULT_KEY_DIGITS,
) -> Scores:
    """Run the scheduled pipeline: load the sheet exports, then forecast from the loaded tables."""
    load_star_from_sheets(exports_df, target, key_digits)
    facts_df = target.read(tables.FACT_SALES)
    dates_df = target.read(tables.DIM_DATE)
    return backtest_and_publish(facts_df, dates_df, target, settings)


def publish_customer_forecast(
    facts_df: DataFrame,
    dates_df: DataFrame,
    target: Target,
    settings: ForecastSettings = CUSTOMER_DEFAULTS,
) -> None:
    """Fit a model per customer and overwrite the customer forecast table.

    A series that cannot be fitted is flagged in ``status`` and does not fail the job.
    """
    forecast_df = forecast(
        require_weekly_demand(facts_df, dates_df, CUSTOMER_SERIES_KEYS),
        CUSTOMER_SERIES_KEYS,
        settings,
    )
    target.overwrite(
        tables.CUSTOMER_FORECAST,
        format_forecast(forecast_df, CUSTOMER_SERIES_KEYS, ["status"]),
    )


def publish_saved_forecast(
    models_df: DataFrame,
    weekly_df: DataFrame,
    target: Target,
    settings: ForecastSettings = DEFAULTS,
) -> None:
    """Overwrite the saved-model forecast using each customer's latest model, without refitting."""
    forecast_df = saved.score_latest_models(
        models_df, future_frame(weekly_df, CUSTOMER_SERIES_KEYS, settings), settings
    )
    target.overwrite(
        tables.SAVED_MODEL_FORECAST, format_forecast(forecast_df, CUSTOMER_SERIES_KEYS)
    )
