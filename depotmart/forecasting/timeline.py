"""Train/test splits, future weeks and backtest cutoffs for weekly series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotmart.forecasting.settings import DEFAULTS, ForecastSettings
from depotmart.functions.dates import add_weeks
from depotmart.functions.numeric import log_target
from depotmart.operators.series import series_window


def add_week_numbers(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the 1-based ``week_no`` and the series length ``series_weeks``."""
    return weekly_df.withColumns(
        {
            "week_no": F.row_number().over(series_window(keys)).cast("bigint"),
            "series_weeks": F.count("*").over(_full_series_window(keys)),
        }
    )


def train_test_split(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Split each series chronologically into ``train`` and ``test``, and add the log ``target``."""
    is_train = F.col("week_no") <= F.floor(
        F.col("series_weeks") * settings.train_fraction
    )
    return (
        add_week_numbers(weekly_df, keys)
        .withColumns(
            {
                "split": F.when(is_train, "train").otherwise("test"),
                "target": F.when(is_train, log_target(F.col("y"))),
            }
        )
        .drop("series_weeks")
    )


def future_frame(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return each series' history at ``horizon`` 0, plus future weeks with a null ``y``.

    Future rows are exploded from the last observed week and all use its demand as their lag.
    """
    window = _full_series_window(keys)
    is_future = F.col("horizon") > 0
    if settings.closed_days is None:
        closed_days = F.avg("is_libur").over(window)
        open_days = F.avg("is_buka").over(window)
    else:
        closed_days = F.lit(settings.closed_days)
        open_days = F.lit(7 - settings.closed_days)
    weeks_ahead = F.when(
        F.col("ds") == F.max("ds").over(window), settings.horizon
    ).otherwise(0)
    future_values = {
        "ds": add_weeks(F.col("ds"), F.col("horizon")),
        "y": None,
        "is_libur": F.col("_closed"),
        "is_buka": F.col("_opened"),
        "is_weekend": 2,
        "lag_1": F.col("y"),
    }
    return (
        weekly_df.withColumns(
            {
                "_closed": closed_days,
                "_opened": open_days,
                "_ahead": weeks_ahead.cast("bigint"),
            }
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(0), "_ahead")))
        .withColumns(
            {
                c: F.when(is_future, value).otherwise(F.col(c))
                for c, value in future_values.items()
            }
        )
        .drop("_closed", "_opened", "_ahead")
    )


def expand_by_cutoff(
    weekly_df: DataFrame, keys: Sequence[str], step: int, min_weeks: int
) -> DataFrame:
    """Replicate each series once per ``cutoff``, keeping only the weeks up to and including it.

    Cutoffs are placed every ``step`` weeks back from the end, while ``min_weeks`` weeks remain.
    """
    num_cutoffs = F.floor(
        (F.col("series_weeks") - F.greatest("week_no", F.lit(min_weeks))) / step
    )
    weeks_to_cutoff = (
        F.col("series_weeks") - step * F.col("steps_back") - F.col("week_no")
    )
    return (
        add_week_numbers(weekly_df, keys)
        .filter(num_cutoffs >= 1)
        .withColumn("steps_back", F.explode(F.sequence(F.lit(1), num_cutoffs)))
        .select(
            *weekly_df.columns, add_weeks(F.col("ds"), weeks_to_cutoff).alias("cutoff")
        )
    )


def _full_series_window(keys: Sequence[str]) -> WindowSpec:
    return series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
