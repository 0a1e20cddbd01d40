"""Trend break detection: the date and magnitude of slope changes in a series."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotmart.forecasting import solver
from depotmart.forecasting.fitting import fit_models
from depotmart.forecasting.settings import REGRESSORS, YEAR_DAYS, ForecastSettings
from depotmart.functions.dates import add_weeks

# The default priors suppress all but the largest slope changes and let seasonality absorb the rest.
TREND_SETTINGS = ForecastSettings(changepoint_scale=0.25, seasonality_scale=0.025)

MIN_STRENGTH = 3.0

_MODEL_COLUMNS = ("first_week", "span_days", "n_weeks", "y_scale", "sigma")


def fit_trends(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = TREND_SETTINGS,
) -> DataFrame:
    """Fit a model with only trend and yearly seasonality to every series, regardless of length.

    The regressors are set to zero. Otherwise the open-day count would explain a drop in a
    customer's purchase frequency, and the trend would stay flat.
    """
    return fit_models(
        weekly_df.withColumns(dict.fromkeys(REGRESSORS, F.lit(0))), keys, settings
    )


def trend_breaks(
    models_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = TREND_SETTINGS,
    min_strength: float = MIN_STRENGTH,
) -> DataFrame:
    """Return one row per significant slope change in a fitted trend.

    Slopes are in log demand per year, which approximates relative growth. ``strength`` is the slope
    change in standard errors. These account for the other turning points and for uncertainty in the
    seasonality, so shorter series need a larger change to be significant.
    """
    slope_change = F.col("turns.change")
    slope_after = F.col("turns.after")
    slope_before = slope_after - slope_change
    annual_scale = F.col("y_scale") * YEAR_DAYS / F.col("span_days")
    break_type = (
        F.when((slope_before > 0) & (slope_after < 0), "peak")
        .when((slope_before < 0) & (slope_after > 0), "trough")
        .when(slope_change > 0, "upturn")
        .otherwise("downturn")
    )
    week_offset = F.rint(F.col("turns.at") * F.col("span_days") / 7)
    breaks_df = _add_standard_errors(
        _find_turning_points(models_df, keys), [*keys, *_MODEL_COLUMNS], settings
    ).select(
        *keys,
        add_weeks(F.col("first_week"), week_offset).alias("break_week"),
        break_type.alias("kind"),
        (slope_before * annual_scale).alias("slope_before"),
        (slope_after * annual_scale).alias("slope_after"),
        (slope_change * annual_scale).alias("slope_change"),
        (F.abs(slope_change) / F.col("error")).alias("strength"),
    )
    return breaks_df.filter(F.col("strength") >= min_strength)


def _add_standard_errors(
    turning_points_df: DataFrame, model_cols: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    """Return each turning point as a ``turns`` struct with its slope change's standard ``error``."""
    seasonality_scale = settings.seasonality_scale

    def compute_standard_errors(
        week_counts: pa.Array, change_times: pa.Array, sigmas: pa.Array
    ) -> pa.Array:
        series_args = zip(
            week_counts.to_pylist(),
            change_times.to_pylist(),
            sigmas.to_pylist(),
            strict=True,
        )
        std_errors = (
            solver.slope_change_standard_errors(*args, seasonality_scale)
            for args in series_args
        )
        return pa.array(std_errors, pa.list_(pa.float64()))

    error_col = F.arrow_udf(compute_standard_errors, "array<double>")(
        "n_weeks", "turns.at", "sigma"
    ).alias("error")
    point_struct = F.struct("at", "change", "after")
    grouped_df = turning_points_df.groupBy(*model_cols).agg(
        F.sort_array(F.collect_list(point_struct)).alias("turns")
    )
    return grouped_df.select(*model_cols, F.inline(F.arrays_zip("turns", error_col)))


def _find_turning_points(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each turning point's time ``at``, its slope ``change`` and the slope ``after`` it.

    A fit spreads one slope change over neighbouring changepoints, so consecutive non-zero deltas
    with the same sign are merged into one turning point at their delta-weighted mean time.
    """
    window = Window.partitionBy(*keys).orderBy("changepoints")
    delta = F.col("delta")
    is_sign_change = F.signum(delta) != F.signum(F.lag(delta).over(window))
    model_cols = [*keys, *_MODEL_COLUMNS]
    return (
        models_df.select(
            *model_cols, "k", F.inline(F.arrays_zip("changepoints", "delta"))
        )
        .filter(delta != 0)
        .withColumns(
            {
                "reverses": is_sign_change,
                "slope": F.col("k") + F.sum(delta).over(window),
            }
        )
        .withColumn("turn", F.count_if("reverses").over(window))
        .groupBy(*model_cols, "turn")
        .agg(
            F.sum(delta).alias("change"),
            (F.sum(delta * F.col("changepoints")) / F.sum(delta)).alias("at"),
            F.max_by("slope", "changepoints").alias("after"),
        )
    )
