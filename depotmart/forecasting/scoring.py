"""Predictions from coefficients, as native expressions: a stored model needs no Python to score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.forecasting.design import feature_sql, time_sql
from depotmart.forecasting.settings import DEFAULTS, YEARLY_TERMS, ForecastSettings
from depotmart.functions.numeric import finite_or_null, inverse_log_clip


def prepare_models(models: DataFrame) -> DataFrame:
    """Add what ``score`` needs and is the same for all of a model's weeks.

    ``bends`` are the changepoints that are in use. ``drift`` is the variance the trend gains over
    one further range if it goes on bending as often and as much as it did.
    """
    bends = "filter(arrays_zip(changepoints, delta), bend -> bend.delta != 0)"
    mean_bend = (
        "aggregate(delta, 0D, (sum, d) -> sum + abs(d)) / greatest(size(delta), 1)"
    )
    drift = f"2 * size(delta) * pow({mean_bend}, 2) / 3"
    prepared = models.withColumns({"bends": F.expr(bends), "drift": F.expr(drift)})
    return prepared.drop("changepoints", "delta")


def score(rows: DataFrame, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Score rows that each hold a week's date and regressors beside a prepared model.

    Adds ``prediction = trend * (1 + yearly + regressors)`` with its parts and its ``lower_bound``
    and ``upper_bound``, all in log units. The bounds are closed-form, so reruns agree.
    """
    effects = [
        f"beta[{index}] * ({feature})" for index, feature in enumerate(feature_sql())
    ]
    bent = "aggregate(bends, 0D, (sum, b) -> sum + b.delta * greatest(t - b.changepoints, 0))"
    parts = {
        "trend": f"y_scale * (m + k * t + {bent})",
        "yearly": " + ".join(effects[:YEARLY_TERMS]),
        "regressors": " + ".join(effects[YEARLY_TERMS:]),
    }
    factor = "(1 + yearly + regressors)"
    variance = f"sigma * sigma + pow({factor}, 2) * drift * pow(greatest(t - 1, 0), 3)"
    margin = f"{settings.interval_sigmas}D * y_scale * sqrt({variance})"
    results = {
        "prediction": f"trend * {factor}",
        "lower_bound": f"trend * {factor} - {margin}",
        "upper_bound": f"trend * {factor} + {margin}",
    }
    for step in ({"t": time_sql()}, parts, results):
        rows = rows.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return rows


def to_demand(log_value: Column) -> Column:
    """A prediction or bound in the series' own unit: never negative, null on overflow."""
    return finite_or_null(inverse_log_clip(log_value))
