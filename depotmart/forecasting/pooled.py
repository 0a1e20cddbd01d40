"""A pooled model trained on all series, for series too short or sparse to fit individually."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotmart.forecasting.design import feature_sql
from depotmart.forecasting.settings import DEFAULTS, ForecastSettings
from depotmart.functions.numeric import inverse_log_clip
from depotmart.operators.series import series_window
from depotmart.sources.scratch import truncate_lineage

LOOKBACK_WEEKS = (1, 2, 4, 8, 26)

# Minimal regularisation to keep the normal equations solvable when features are collinear.
RIDGE_PENALTY = 1e-4


def pooled_forecast(
    weekly_df: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Predict each week after the global training cutoff from the series' earlier weeks.

    The model is a ridge regression of log demand on ``build_history_features``. Spark ML fits it in
    one pass by aggregating a small matrix per partition. Returns no rows if there are no training weeks.
    """
    features_df = truncate_lineage(build_history_features(weekly_df, keys))
    cutoff = get_training_cutoff(features_df, settings.train_fraction)
    if cutoff is None:
        return features_df.select(*keys, "ds", "y", F.col("y").alias("yhat")).filter(
            F.lit(False)
        )

    train_df = features_df.filter(F.col("ds") <= cutoff).select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df)
    # Round the coefficients because their last digits depend on the partition aggregation order.
    prediction = sum(
        (
            F.col("features")[i] * round(float(w), 6)
            for i, w in enumerate(model.coefficients)
        ),
        F.lit(round(model.intercept, 6)),
    )
    test_df = features_df.filter(F.col("ds") > cutoff)
    return test_df.select(*keys, "ds", "y", inverse_log_clip(prediction).alias("yhat"))


def build_history_features(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return log demand as ``label``, with ``features`` that are known before the week begins.

    The features are rolling and expanding means of log demand, series age terms, and the first two
    yearly Fourier pairs scaled by the expanding mean.
    """
    window = series_window(keys)
    label = F.log1p(F.greatest("y", F.lit(0.0)))
    window_starts = [
        *(-lookback for lookback in LOOKBACK_WEEKS),
        Window.unboundedPreceding,
    ]
    means = [
        F.coalesce(F.avg("label").over(window.rowsBetween(s, -1)), F.lit(0.0))
        for s in window_starts
    ]
    week_number = F.row_number().over(window)
    age_features = [
        (week_number == 1).cast("double"),
        1 / week_number,
        means[-1] / week_number,
    ]
    seasonal_features = [
        means[-1] * F.expr(fourier_term) for fourier_term in feature_sql()[:4]
    ]
    features = F.array(*means, *age_features, *seasonal_features).alias("features")
    return weekly_df.withColumn("label", label).select(
        *keys, "ds", "y", "label", features
    )


def get_training_cutoff(weekly_df: DataFrame, train_fraction: float) -> date | None:
    """Return the last training week across all series, or ``None`` if there are no training weeks."""
    first_week, last_week = weekly_df.agg(F.min("ds"), F.max("ds")).first()
    if first_week is None:
        return None
    n_train_weeks = math.floor(
        train_fraction * ((last_week - first_week).days // 7 + 1)
    )
    return first_week + timedelta(weeks=n_train_weeks - 1) if n_train_weeks else None
