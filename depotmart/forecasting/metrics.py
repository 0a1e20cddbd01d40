"""Forecast error metrics, aggregated over the weeks where the optional ``condition`` is true.

If the error of any included week is undefined, the whole metric is null, so a model cannot improve
its score by failing to predict the hardest weeks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotmart.functions.numeric import finite_or_null, log_target


def mae(actual: Column, predicted: Column, condition: Column | None = None) -> Column:
    """Mean absolute error."""
    return _finite_mean(F.abs(actual - predicted), condition)


def bias(actual: Column, predicted: Column, condition: Column | None = None) -> Column:
    """Mean signed error (predicted minus actual)."""
    return _finite_mean(predicted - actual, condition)


def mape_plus_one(
    actual: Column, predicted: Column, condition: Column | None = None
) -> Column:
    """Mean absolute percentage error relative to ``actual + 1``, to include zero-sales weeks."""
    return 100 * _finite_mean(
        F.abs(F.try_divide(actual - predicted, actual + 1)), condition
    )


def log_rmse(
    actual: Column, log_predicted: Column, condition: Column | None = None
) -> Column:
    """Root mean square error on the log scale used for fitting."""
    return F.sqrt(_finite_mean(F.pow(log_target(actual) - log_predicted, 2), condition))


def _finite_mean(error: Column, condition: Column | None) -> Column:
    error = F.coalesce(error, F.lit(float("nan")))
    return finite_or_null(
        F.avg(error if condition is None else F.when(condition, error))
    )
