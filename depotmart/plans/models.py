"""Jobs that fit per-customer models and persist them for later scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.forecasting import metrics, saved
from depotmart.forecasting.fitting import fit_models
from depotmart.forecasting.settings import DEFAULTS, ForecastSettings
from depotmart.operators.skew import add_occurrence_number
from depotmart.sources.scratch import ScratchSpace
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import (
    CUSTOMER_SERIES_KEYS,
    FITTED_MODELS,
    MODEL_REFRESH,
    SAVED_MODELS,
)

_NUMBERING_BLOCKS = 4096


def fit_customer_models(
    weekly_demand: DataFrame, target: Warehouse, settings: ForecastSettings = DEFAULTS
) -> None:
    """Overwrite ``customer_models`` with one row per customer: a fit status and, if ``ok``, a model."""
    target.overwrite(
        FITTED_MODELS, fit_models(weekly_demand, CUSTOMER_SERIES_KEYS, settings)
    )


def refresh_models(
    weekly_demand: DataFrame, target: Warehouse, settings: ForecastSettings = DEFAULTS
) -> None:
    """Append a model to ``saved_models`` for each customer whose model is missing, unusable or stale.

    Stored models are immutable; a new model supersedes earlier ones by having a higher id. The
    refresh plan is derived from the stored models, so a rerun or restart adds no duplicates. The
    ``model_refresh`` table records the outcome for each customer.
    """
    stored_models = target.read(SAVED_MODELS, missing_ok=True)
    max_model_id = stored_models.agg(F.max("model_id")).first()[0] or 0
    with ScratchSpace(target.spark) as scratch:
        weekly_demand = scratch.stage(weekly_demand)
        refresh_plan = scratch.stage(saved.plan_refresh(stored_models, weekly_demand))
        training_data = weekly_demand.join(
            refresh_plan.filter(saved.needs_new_model()),
            CUSTOMER_SERIES_KEYS,
            "left_semi",
        )
        new_models = _with_ids(
            scratch.stage(fit_models(training_data, CUSTOMER_SERIES_KEYS, settings)),
            max_model_id + 1,
        )
        target.append(SAVED_MODELS, new_models)

        rmse_col = metrics.log_rmse(F.col("y"), F.col("prediction")).alias("fit_rmse")
        fit_errors = (
            saved.score_all_models(new_models, weekly_demand)
            .groupBy(CUSTOMER_SERIES_KEYS)
            .agg(rmse_col)
        )
        target.overwrite(
            MODEL_REFRESH, refresh_plan.join(fit_errors, CUSTOMER_SERIES_KEYS, "left")
        )


def _with_ids(models: DataFrame, first_id: int) -> DataFrame:
    hash_bucket = F.pmod(F.hash(*CUSTOMER_SERIES_KEYS), F.lit(_NUMBERING_BLOCKS))
    numbered = add_occurrence_number(
        models, [], CUSTOMER_SERIES_KEYS, hash_bucket, "model_id"
    )
    return numbered.withColumn("model_id", F.col("model_id") + first_id)
