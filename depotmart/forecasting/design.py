"""Model input preparation: series validation, scaling and the design matrix.

Formulas with dozens of terms are written as SQL strings, which are easier to read and need one JVM
call rather than one per operator.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.forecasting.settings import (
    CHANGEPOINT_RANGE,
    MAX_CHANGEPOINTS,
    REGRESSORS,
    YEAR_DAYS,
    YEARLY_ORDER,
    YEARLY_TERMS,
)
from depotmart.functions.numeric import log_target
from depotmart.operators import series
from depotmart.operators.frames import alias_columns


def series_status(demand: Column) -> Column:
    """Aggregate weekly demand to ``ok``, or the first reason the series cannot be fitted."""
    return (
        F.when(F.count(demand) < 2, "too_short")
        .when(F.min(demand) < 0, "invalid_target")
        .when(F.min(demand) == F.max(demand), "constant")
        .otherwise("ok")
    )


def series_profile(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the bounds, length, last observation and status of each series."""
    weekly_df = series.resample_weekly(daily_df, keys)
    status = series_status(F.col("y")).alias("status")
    return weekly_df.groupBy(*keys).agg(
        *alias_columns(series.series_summary_aggregates()), status
    )


def time_sql(prefix: str = "") -> str:
    """Return SQL for scaled time: 0 at the model's first training week, 1 at its last.

    Like ``feature_sql``, this qualifies the week's columns with ``prefix`` and reads the scaling
    parameters from the same row, so fitting and scoring share one definition.
    """
    return f"datediff({prefix}ds, first_week) / span_days"


def feature_sql(prefix: str = "") -> list[str]:
    """Return feature SQL in ``beta`` order: yearly Fourier (sin, cos) pairs, then regressors."""
    fourier_terms = [
        f"{trig_fn}({2 * math.pi * order}D * unix_date({prefix}ds) / {YEAR_DAYS}D)"
        for order in range(1, YEARLY_ORDER + 1)
        for trig_fn in ("sin", "cos")
    ]
    regressor_terms = [
        f"({prefix}{name} - reg_mean[{index}]) / reg_std[{index}]"
        for index, name in enumerate(REGRESSORS)
    ]
    return fourier_terms + regressor_terms


def collect_series(
    weekly_df: DataFrame, keys: Sequence[str], is_train: Column | None = None
) -> DataFrame:
    """Collect each series into one row with its sorted ``weeks``, status and scaling parameters.

    Status and scaling use only the weeks where ``is_train`` is true (all weeks by default). A
    regressor that is constant or binary (0/1) in those weeks is not standardised.
    """
    weekly_df = weekly_df.withColumn(
        "fitted", F.lit(True) if is_train is None else is_train
    )
    week_struct = F.struct(
        "ds", *(name for name in weekly_df.columns if name not in (*keys, "ds"))
    )
    week_date, demand, *regressors = (
        F.expr(f"if(fitted, {c}, NULL)") for c in ("ds", "y", *REGRESSORS)
    )
    needs_scaling = [
        (F.min(value) < F.max(value)) & F.bool_or(~value.isin(0, 1))
        for value in regressors
    ]
    series_df = (
        series.repartition_by_series(weekly_df, keys)
        .groupBy(*keys)
        .agg(
            series_status(demand).alias("status"),
            F.count(demand).alias("n_weeks"),
            F.min(week_date).alias("first_week"),
            F.datediff(F.max(week_date), F.min(week_date))
            .cast("bigint")
            .alias("span_days"),
            F.max(demand).alias("peak"),
            log_target(F.max(demand)).alias("y_scale"),
            F.array(*needs_scaling).alias("standardised"),
            F.array(*map(F.avg, regressors)).alias("means"),
            F.sort_array(F.collect_list(week_struct)).alias("weeks"),
        )
    )
    # Sum squared deviations in week order so floating-point rounding is independent of partitioning.
    means, stddevs = [], []
    for index, name in enumerate(REGRESSORS):
        squared_dev_sql = f"if(w.fitted, pow(w.{name} - means[{index}], 2), 0)"
        stddev_sql = f"sqrt(aggregate(weeks, 0D, (sum, w) -> sum + {squared_dev_sql}) / (n_weeks - 1))"
        means.append(F.expr(f"if(standardised[{index}], means[{index}], 0)"))
        stddevs.append(F.expr(f"if(standardised[{index}], {stddev_sql}, 1)"))
    scaling_cols = {"reg_mean": F.array(*means), "reg_std": F.array(*stddevs)}
    return series_df.withColumns(scaling_cols).drop("means")


def design() -> Column:
    """Build a collected series' training rows: scaled time ``t``, target ``z``, features ``x``."""
    return _fitted_weeks_array(f"array({', '.join(feature_sql('w.'))}) AS x")


def compact_design() -> Column:
    """Like ``design``, but with ``day`` instead of the Fourier terms, followed by the regressors."""
    named_regressors = zip(feature_sql("w.")[YEARLY_TERMS:], REGRESSORS, strict=True)
    return _fitted_weeks_array(
        "unix_date(w.ds) AS day", *map(" AS ".join, named_regressors)
    )


def changepoints() -> Column:
    """Return the candidate trend changepoints of a collected, gap-free series in scaled time ``t``."""
    last_index = F.floor(F.col("n_weeks") * CHANGEPOINT_RANGE) - 1
    n_changepoints = F.least(last_index, F.lit(MAX_CHANGEPOINTS))
    indices = F.when(
        n_changepoints > 0, F.sequence(F.lit(1), n_changepoints)
    ).otherwise(F.array())
    return F.transform(
        indices,
        lambda j: F.rint(j * last_index / n_changepoints) / (F.col("n_weeks") - 1),
    )


def regressor_scaling(weekly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the standardisation parameters used in fitting, one row per series and regressor."""
    regressor_stats = F.arrays_zip(
        F.lit(list(REGRESSORS)), "standardised", "reg_mean", "reg_std"
    )
    scaling_cols = F.inline(regressor_stats).alias(
        "regressor", "standardised", "centre", "spread"
    )
    return collect_series(weekly_df, keys).select(*keys, scaling_cols)


def design_rows(weekly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the design matrix rows of every fittable series."""
    rows = F.arrays_zip(F.col("weeks.ds").alias("ds"), design().alias("row"))
    return (
        collect_series(weekly_df, keys)
        .filter("status = 'ok'")
        .select(*keys, "y_scale", F.inline(rows))
        .select(*keys, "ds", "row.t", "y_scale", "row.z", "row.x")
    )


def _fitted_weeks_array(*features: str) -> Column:
    fields_sql = ", ".join(
        [f"{time_sql('w.')} AS t", "log1p(w.y) / y_scale AS z", *features]
    )
    return F.expr(f"transform(filter(weeks, w -> w.fitted), w -> struct({fields_sql}))")
