"""Fit on the full history, then predict both historical and future weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.forecasting.fitting import fit_and_score
from depotmart.forecasting.settings import DEFAULTS, ForecastSettings
from depotmart.forecasting.timeline import future_frame
from depotmart.functions.numeric import inverse_log_clip, round_measure


def forecast(
    weeks: DataFrame, keys: Sequence[str] = (), settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return unrounded predictions for each series' past and future weeks; see ``fit_and_score``."""
    extended_df = future_frame(weeks, keys, settings)
    return fit_and_score(extended_df, keys, F.col("horizon") == 0, settings)


def format_forecast(
    scored_df: DataFrame, keys: Sequence[str] = (), extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert scored weeks to the published schema, rounded to two decimals.

    The forecast and its bounds are converted back to the original scale, while ``trend`` stays on
    the log scale. ``actual`` is null for future weeks.
    """
    measures = {
        "forecast": inverse_log_clip(F.col("prediction")),
        "forecast_lower": inverse_log_clip(F.col("lower_bound")),
        "forecast_upper": inverse_log_clip(F.col("upper_bound")),
        "trend": F.col("trend"),
        "actual": F.col("y"),
    }
    rounded_cols = (round_measure(F.col(name)).alias(name) for name in measures)
    week_col = F.col("ds").alias("minggu")
    return scored_df.withColumns(measures).select(
        *keys, week_col, *rounded_cols, *extra_cols
    )
