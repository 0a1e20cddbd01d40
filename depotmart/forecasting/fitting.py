"""Fit one model per series.

Spark groups, scales and scores each series; only the coefficient optimisation runs in NumPy. Each
series' weeks stay in an array column during fitting, so scoring them needs no join or shuffle.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from depotmart.forecasting import design, scoring, solver
from depotmart.forecasting.settings import (
    DEFAULTS,
    REGRESSOR_SCALE,
    REGRESSORS,
    YEARLY_TERMS,
    ForecastSettings,
)
from depotmart.functions.numeric import log_target
from depotmart.tables import MODEL_COLUMNS

# Pickle the solver by value so executors need only NumPy and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(solver)

_SCALING_COLUMNS = ("first_week", "span_days", "y_scale", "reg_mean", "reg_std")


def fit_models(
    weekly_df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return one row per series with its status and, if ``ok``, a model fitted on all its weeks."""
    models_df = _fit_series(design.collect_series(weekly_df, keys), settings)
    return models_df.select(*keys, "status", "n_weeks", *MODEL_COLUMNS)


def fit_and_score(
    weekly_df: DataFrame,
    keys: Sequence[str],
    is_train: Column,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Fit each series on the weeks where ``is_train`` is true, then score all of its weeks.

    Adds ``status``, the columns of ``scoring.score`` and ``yhat``, the prediction on the original
    scale. A constant series predicts its constant value; other unfittable series predict null.
    A key column named ``changepoint_scale`` or ``seasonality_scale`` overrides that setting per series.
    """
    models_df = scoring.prepare_models(
        _fit_series(design.collect_series(weekly_df, keys, is_train), settings)
    )
    scored_df = scoring.score(
        models_df.select("*", F.inline("weeks")).drop("weeks"), settings
    )

    log_level = log_target(F.col("peak"))
    constant_overrides = {
        **dict.fromkeys(
            ("trend", "prediction", "lower_bound", "upper_bound"), log_level
        ),
        **dict.fromkeys(("yearly", "regressors"), 0.0),
        "yhat": F.col("peak"),
    }
    is_constant = F.col("status") == "constant"
    return scored_df.withColumn("yhat", scoring.to_demand(F.col("prediction"))).select(
        *weekly_df.columns,
        "status",
        *(
            F.when(is_constant, value).otherwise(F.col(c)).alias(c)
            for c, value in constant_overrides.items()
        ),
    )


def _fit_series(series_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    def get_prior_scale(name: str) -> Column:
        scale = (
            F.col(name) if name in series_df.columns else F.lit(getattr(settings, name))
        )
        return scale.cast("double").alias(name)

    is_fittable = F.col("status") == "ok"
    fixed_params = {
        "changepoints": design.changepoints(),
        **{name: F.col(name) for name in _SCALING_COLUMNS},
    }
    beta_scales = F.concat(
        F.array_repeat(get_prior_scale("seasonality_scale"), YEARLY_TERMS),
        F.array_repeat(F.lit(REGRESSOR_SCALE), len(REGRESSORS)),
    )
    solver_input = F.struct(
        design.compact_design().alias("design"),
        "changepoints",
        get_prior_scale("changepoint_scale"),
        beta_scales.alias("beta_scales"),
    )
    fit_udf = F.arrow_udf(solver.fit_batch, from_arrow_type(solver.COEFFICIENTS))
    # Unpack with a generator (inline) so filter pushdown cannot make Catalyst run the UDF twice.
    return series_df.withColumns(
        {c: F.when(is_fittable, value) for c, value in fixed_params.items()}
    ).select("*", F.inline(F.array(fit_udf(F.when(is_fittable, solver_input)))))
