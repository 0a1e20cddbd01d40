"""Build gap-free daily and weekly demand series from the fact table.

A series is the set of rows ``(*keys, ds, ...)`` that share the same ``keys``; empty keys give one
series for the whole business. Facts are aggregated by day before any sorting, so window functions
process at most one row per series and calendar day, regardless of sales volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotmart.functions.dates import week_end, weekend_flag
from depotmart.functions.numeric import activity_flags, sum_or_zero, zero_non_finite
from depotmart.operators.frames import alias_columns, spread

DAY_COUNT_COLUMNS = ("is_libur", "is_buka", "is_weekend")


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date."""
    return Window.partitionBy(*keys).orderBy("ds")


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the series keys so later windows and aggregations reuse the partitioning."""
    return spread(df, keys) if keys else df


def join_sale_dates(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Add the sale date to each fact as ``ds``. Facts with an unmatched date key are dropped."""
    return facts_df.join(
        dates_df.select("id_waktu", F.col("tanggal").alias("ds")), "id_waktu"
    )


def daily_demand(
    dated_facts_df: DataFrame,
    keys: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum gallons as ``y``, plus any ``measures``, per day with facts. All-null days stay null."""
    all_measures = {"y": F.col("jumlah_galon"), **(measures or {})}
    return dated_facts_df.groupBy(*keys, "ds").agg(
        *(
            F.sum(value.cast("double")).alias(name)
            for name, value in all_measures.items()
        )
    )


def series_summary_aggregates() -> dict[str, Column]:
    """Return aggregates for a weekly series' date range, length, zero weeks and latest value."""
    first_date = F.min("first_day")
    last_date = F.max("last_day")
    return {
        "first_date": first_date,
        "last_date": last_date,
        "n_days": F.datediff(last_date, first_date).cast("bigint") + 1,
        "n_weeks": F.count("*"),
        "zero_weeks": F.count_if(F.col("y") == 0),
        "last_y": F.max_by("y", "ds"),
    }


def build_date_spine(
    series_df: DataFrame, keys: Sequence[str], step_days: int = 1
) -> DataFrame:
    """Add the missing dates within each series' date range, forward-filling the other columns.

    Each row is exploded into the dates up to the next row, which avoids a calendar join. The
    ``observed`` column flags the original rows.
    """
    gap_days = F.datediff(F.lead("ds").over(series_window(keys)), "ds")
    offsets = F.sequence(
        F.lit(0), F.coalesce(F.col("_gap") - 1, F.lit(0)), F.lit(step_days)
    )
    return (
        series_df.withColumn("_gap", gap_days)
        .withColumn("_offset", F.explode(offsets))
        .withColumns(
            {"ds": F.date_add("ds", "_offset"), "observed": F.col("_offset") == 0}
        )
        .drop("_gap", "_offset")
    )


def fill_gaps(
    series_df: DataFrame,
    keys: Sequence[str],
    fill_values: Mapping[str, float],
    step_days: int = 1,
) -> DataFrame:
    """Add missing dates to each series, using ``fill_values`` for new rows and existing nulls."""
    filled_columns = {
        name: F.coalesce(F.when(F.col("observed"), F.col(name)), F.lit(value))
        for name, value in fill_values.items()
    }
    return (
        build_date_spine(series_df, keys, step_days)
        .withColumns(filled_columns)
        .drop("observed")
    )


def fill_daily_series(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill missing days with zero demand and add the closed, open and weekend flags."""
    flags = {**activity_flags(F.col("y")), "is_weekend": weekend_flag(F.col("ds"))}
    return fill_gaps(repartition_by_series(daily_df, keys), keys, {"y": 0}).withColumns(
        flags
    )


def resample_weekly(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum daily measures into gap-free weeks and count each week's closed, open and weekend days.

    Only days within the series' date range are counted (``first_day`` to ``last_day`` of each
    week), so the first and last weeks can be partial. Days without sales are counted by
    subtraction rather than materialized as rows.
    """
    measures = [name for name in daily_df.columns if name not in (*keys, "ds")]
    weekly_df = (
        repartition_by_series(daily_df, keys)
        .withColumnRenamed("ds", "day")
        .groupBy(*keys, week_end(F.col("day")).alias("ds"))
        .agg(
            *alias_columns({name: sum_or_zero(name) for name in measures}),
            F.count_if(F.col("y") != 0).alias("active_days"),
            F.count_if(F.col("y") > 0).alias("is_buka"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    window, sunday = series_window(keys), F.col("ds")
    fill_values = dict.fromkeys([*measures, "active_days", "is_buka"], 0)
    is_first_week = F.isnull(F.lag("ds").over(window))
    is_last_week = F.isnull(F.lead("ds").over(window))
    weekly_df = fill_gaps(weekly_df, keys, fill_values, step_days=7).withColumns(
        {
            "first_day": F.when(is_first_week, F.col("first_day")).otherwise(
                sunday - 6
            ),
            "last_day": F.when(is_last_week, F.col("last_day")).otherwise(sunday),
        }
    )
    total_days = F.datediff("last_day", "first_day") + 1
    weekend_days = F.datediff("last_day", F.greatest("first_day", sunday - 1)) + 1
    day_counts = {
        "is_libur": total_days - F.col("active_days"),
        "is_weekend": F.greatest(weekend_days, F.lit(0)).cast("bigint"),
    }
    columns = [*keys, "ds", *measures, *DAY_COUNT_COLUMNS, "first_day", "last_day"]
    return weekly_df.withColumns(day_counts).select(columns)


def add_lag_feature(
    weekly_df: DataFrame, keys: Sequence[str], periods: int = 1
) -> DataFrame:
    """Add ``lag_<periods>``: the demand that many weeks earlier, 0 before the series starts."""
    lagged_demand = F.lag("y", periods).over(series_window(keys))
    return weekly_df.withColumn(f"lag_{periods}", zero_non_finite(lagged_demand))


def weekly_features(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the model input: weekly demand ``y``, the three day counts and a one-week lag."""
    weekly_df = resample_weekly(daily_df, keys).select(
        *keys, "ds", "y", *DAY_COUNT_COLUMNS
    )
    return add_lag_feature(weekly_df, keys)


def build_weekly_demand(
    facts_df: DataFrame, dates_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build ``weekly_features`` directly from the fact table and date dimension."""
    return weekly_features(
        daily_demand(join_sale_dates(facts_df, dates_df), keys), keys
    )
