"""Planning forecasts: top-down reconciliation, daily disaggregation, and volume and revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotmart.forecasting.forecast import forecast, format_forecast
from depotmart.forecasting.settings import DEFAULTS, ForecastSettings
from depotmart.functions.numeric import zero_non_finite
from depotmart.operators import series
from depotmart.operators.frames import union_all
from depotmart.sources.scratch import truncate_lineage


def reconcile_forecasts(
    daily_df: DataFrame, key: str, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Allocate the total forecast to the ``key`` series in proportion to their base forecasts.

    Each series is zero-padded to the latest date in the data so that all forecast the same weeks.
    The total is fitted alongside them as a series with a null key. Scans ``daily_df`` several times.
    """
    max_date = daily_df.agg(F.max("ds")).scalar()
    padding_df = (
        daily_df.groupBy(key)
        .agg(F.max("ds").alias("own_last"))
        .select(key, "own_last", max_date.alias("ds"), F.lit(0.0).alias("y"))
        .filter("own_last < ds")
        .drop("own_last")
    )
    daily_totals_df = daily_df.groupBy("ds").agg(
        F.sum("y").alias("y"), F.lit(None).alias(key)
    )
    weekly_df = series.weekly_features(
        union_all([daily_df, padding_df, daily_totals_df]), [key]
    )
    future_df = forecast(weekly_df, [key], settings).filter("horizon > 0")
    future_df = truncate_lineage(
        future_df.select(key, F.col("ds").alias("minggu"), "yhat")
    )

    is_bottom_level = F.col(key).isNotNull()
    base_forecast = F.coalesce("yhat", F.lit(0.0))
    forecast_totals_df = future_df.groupBy("minggu").agg(
        F.max(F.when(~is_bottom_level, F.col("yhat"))).alias("total_forecast"),
        F.sum(F.when(is_bottom_level, base_forecast)).alias("base_sum"),
        F.count(key).alias("parts"),
    )
    share = F.coalesce(F.try_divide(base_forecast, "base_sum"), 1 / F.col("parts"))
    return (
        future_df.filter(is_bottom_level)
        .join(forecast_totals_df, "minggu")
        .select(
            key,
            "minggu",
            base_forecast.alias("base_forecast"),
            "total_forecast",
            (F.col("total_forecast") * share).alias("forecast"),
        )
    )


def disaggregate_to_daily(
    forecast_df: DataFrame, daily_df: DataFrame, key: str
) -> DataFrame:
    """Split each weekly ``forecast`` into seven days, weighted by the series' past sales per weekday.

    Days with negative net sales are ignored, and a series with no sales is split evenly. The daily
    values sum to the weekly forecast.
    """
    by_weekday = daily_df.groupBy(key, F.weekday("ds").alias("weekday"))
    weights_df = by_weekday.agg(F.sum(F.greatest("y", F.lit(0.0))).alias("weight"))
    weight = F.coalesce("weight", F.lit(0.0))
    share = F.try_divide(weight, F.sum(weight).over(Window.partitionBy(key, "minggu")))
    return (
        forecast_df.withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .join(weights_df, [key, "weekday"], "left")
        .select(
            key,
            "minggu",
            F.date_add("minggu", F.col("weekday") - 6).alias("ds"),
            (F.col("forecast") * F.coalesce(share, F.lit(1 / 7))).alias("gallons"),
        )
    )


def forecast_stock_and_revenue(
    dated_sales_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast weekly litres and revenue. Open and closed day counts are still based on gallons."""
    measures = {
        "litres": zero_non_finite(F.col("liter_terpakai")),
        "revenue": F.col("total_pendapatan"),
    }
    weekly_df = series.resample_weekly(
        series.daily_demand(dated_sales_df, measures=measures)
    )
    weekly_df = weekly_df.unpivot(
        ["ds", *series.DAY_COUNT_COLUMNS], list(measures), "measure", "y"
    )
    keys = ["measure"]
    return format_forecast(
        forecast(series.add_lag_feature(weekly_df, keys), keys, settings), keys
    )
