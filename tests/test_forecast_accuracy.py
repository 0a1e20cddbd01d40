"""Compare models fitted on the sample tables with least-squares and naive baselines."""

import numpy as np
import pandas as pd
import pytest

from depotmart.plans.models import refresh_models
from depotmart.queries import demand_sql, forecasts, forecasts_sql, models
from depotmart.queries.inputs import read_weekly_demand
from depotmart.sources.dataset import Dataset
from depotmart.tables import (
    CUSTOMER_SERIES_KEYS,
    MODEL_COLUMNS,
    MODEL_REFRESH,
    SAVED_MODELS,
)
from tests import model_math
from tests.model_math import compute_rmse_threshold, rms
from tests.support import assert_same_table, data_dir, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def load_weekly_series(key, folder) -> dict[str, pd.DataFrame]:
    weekly_pdf = (
        run_sql(demand_sql.weekly_series_sql(key), folder).to_pandas().sort_values("ds")
    )
    return {
        name: group.reset_index(drop=True) for name, group in weekly_pdf.groupby(key)
    }


def assert_good_forecast(forecast_pdf: pd.DataFrame, weekly_pdf: pd.DataFrame) -> None:
    forecast_pdf = forecast_pdf.sort_values("minggu")
    history = forecast_pdf[: len(weekly_pdf)]
    assert list(history.minggu) == list(weekly_pdf.ds) and list(history.actual) == list(
        weekly_pdf.y.round(2)
    )
    assert (
        len(forecast_pdf) == len(weekly_pdf) + 8
        and forecast_pdf.actual[-8:].isna().all()
    )
    assert (
        forecast_pdf.dropna()
        .eval("0 <= forecast_lower <= forecast <= forecast_upper")
        .all()
    )
    if len(weekly_pdf) >= 104 and weekly_pdf.y.min() >= 0:
        assert rms(
            np.log1p(history.forecast) - np.log1p(history.actual)
        ) <= compute_rmse_threshold(weekly_pdf)
        assert (
            history.actual.between(
                history.forecast_lower, history.forecast_upper
            ).mean()
            >= 0.7
        )


def test_business_forecast(spark, folder):
    forecast_pdf = forecasts.demand_forecast_publish(spark, folder).toPandas()
    assert_good_forecast(forecast_pdf, load_weekly_series("business", folder)["all"])


@pytest.mark.parametrize(
    "query, key",
    [
        (forecasts.forecast_by_customer, "id_pelanggan"),
        (forecasts.forecast_by_service, "id_layanan"),
    ],
)
def test_customer_and_service_forecasts(spark, folder, query, key):
    forecasts_by_key = dict(list(query(spark, folder).toPandas().groupby(key)))
    series_by_key = load_weekly_series(key, folder)
    assert forecasts_by_key.keys() == series_by_key.keys()
    for name, forecast_pdf in forecasts_by_key.items():
        assert_good_forecast(forecast_pdf, series_by_key[name])


def test_litre_and_revenue_forecasts(spark, folder):
    forecast_pdf = forecasts.stock_and_revenue_forecast(spark, folder).toPandas()
    segments_pdf = run_sql(demand_sql.WEEKLY_DEMAND_BY_SEGMENT, folder).to_pandas()
    weekly_pdf = load_weekly_series("business", folder)["all"]
    for measure in ("litres", "revenue"):
        y = weekly_pdf.ds.map(segments_pdf.groupby("ds")[measure].sum()).astype(float)
        measure_pdf = weekly_pdf.assign(y=y, lag_1=y.shift(fill_value=0))
        assert_good_forecast(forecast_pdf[forecast_pdf.measure == measure], measure_pdf)


def test_business_backtest(spark, folder):
    backtest_pdf = forecasts.demand_backtest(spark, folder).toPandas().sort_values("ds")
    train = backtest_pdf[backtest_pdf.split == "train"]
    test = backtest_pdf[backtest_pdf.split == "test"]
    assert len(train) == int(0.8 * len(backtest_pdf)) and train.ds.max() < test.ds.min()
    rmse_threshold = compute_rmse_threshold(
        load_weekly_series("business", folder)["all"][: len(train)]
    )
    assert rms(np.log1p(train.yhat) - np.log1p(train.y)) <= rmse_threshold
    assert set(backtest_pdf.mae) == {round((test.y - test.yhat).abs().mean(), 2)}
    assert set(backtest_pdf.mape) == {
        round(100 * ((test.y - test.yhat) / (test.y + 1)).abs().mean(), 2)
    }


def test_customer_and_rolling_origin_backtests_meet_rmse_threshold(spark, folder):
    customer_series = load_weekly_series("id_pelanggan", folder)
    service_series = load_weekly_series("id_layanan", folder)
    for row in forecasts.backtest_by_customer(spark, folder).collect():
        weekly_pdf = customer_series[row.id_pelanggan]
        assert row.test_y == list(weekly_pdf.y[row.n_train :])
        if row.status == "ok" and row.n_train >= 104:
            assert row.train_rmse <= compute_rmse_threshold(weekly_pdf[: row.n_train])
    rolling_origin_df = forecasts.backtest_rolling_origin(spark, folder)
    for row in rolling_origin_df.where("status = 'ok' AND horizon = 1").collect():
        weekly_pdf = service_series[row.id_layanan]
        assert row.fit_rmse <= compute_rmse_threshold(
            weekly_pdf[weekly_pdf.ds <= row.cutoff]
        )


def test_fitted_models_match_or_beat_non_seasonal_regression(spark, folder):
    models_df = models.forecast_model_fit(spark, folder)
    customer_series = load_weekly_series("id_pelanggan", folder)
    summary_columns = ["id_pelanggan", "status", "n_weeks"]
    profile = run_sql(forecasts_sql.SERIES_PROFILE, folder)
    assert_same_table(
        models_df.select(summary_columns), profile.select(summary_columns)
    )
    for model in models_df.collect():
        if model.status != "ok":
            assert all(model[name] is None for name in MODEL_COLUMNS)
            continue
        t, target, x = model_math.build_model_inputs(
            customer_series[model.id_pelanggan]
        )
        assert model.changepoints == pytest.approx(model_math.compute_changepoints(t))
        fitted = model.y_scale * model_math.predict_mean(
            model, t, x, model.changepoints
        )
        assert (
            rms(fitted - target)
            <= model_math.least_squares_rmse(t, target, x[:, 20:]) + 0.01
        )


def test_reconciled_service_forecasts_sum_to_published_total(spark, folder):
    reconciled_pdf = forecasts.forecast_reconciled(spark, folder).toPandas()
    assert (
        len(reconciled_pdf) == 8 * len(load_weekly_series("id_layanan", folder))
        and (reconciled_pdf.forecast >= 0).all()
    )
    weekly_totals = collect_sorted_rows(
        forecasts.demand_forecast_publish(spark, folder), "minggu", "forecast"
    )[-8:]
    assert dict(reconciled_pdf.groupby("minggu").forecast.sum()) == pytest.approx(
        dict(weekly_totals), abs=0.005
    )


def test_daily_plan_weekly_average_does_not_exceed_historical_peak(spark, folder):
    plan_by_service = (
        forecasts.daily_delivery_plan(spark, folder).toPandas().groupby("id_layanan")
    )
    for service, weekly_pdf in load_weekly_series("id_layanan", folder).items():
        daily_pdf = plan_by_service.get_group(service)
        assert (
            daily_pdf.ds.nunique() == len(daily_pdf) == 56
            and (daily_pdf.gallons >= 0).all()
        )
        assert daily_pdf.gallons.sum() / 8 <= max(weekly_pdf.y.max(), 0)


def test_pooled_model_outperforms_naive_last_week_baseline(spark, folder):
    predictions_pdf = forecasts.pooled_demand_model(spark, folder).toPandas()
    business_pdf = load_weekly_series("business", folder)["all"]
    weekly_pdf = pd.concat(load_weekly_series("id_pelanggan", folder).values())
    holdout_pdf = weekly_pdf[
        weekly_pdf.ds > business_pdf.ds[int(0.8 * len(business_pdf)) - 1]
    ]
    joined_pdf = holdout_pdf.merge(predictions_pdf, on=["id_pelanggan", "ds", "y"])
    assert len(joined_pdf) == len(holdout_pdf) == len(predictions_pdf)
    y, yhat, lag = (
        np.log1p(joined_pdf[name].clip(lower=0)) for name in ("y", "yhat", "lag_1")
    )
    assert rms(y - yhat) <= 0.85 * rms(y - lag)


def test_refresh_fits_only_stale_or_missing_models_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    existing_models_df = Dataset(spark, awkward_dir).models.where(
        "id_pelanggan != 'sparse'"
    )
    weekly_df = read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, awkward_dir)
    warehouse.overwrite(SAVED_MODELS, existing_models_df)

    refresh_models(weekly_df, warehouse)
    report = {row.id_pelanggan: row for row in warehouse.read(MODEL_REFRESH).collect()}
    assert {name: row.outcome for name, row in report.items()} == {
        "regular": "refitted",
        "sparse": "added",
        **dict.fromkeys(["constant", "no facts"], "kept"),
        **dict.fromkeys(["returns", "one day", "only nulls"], "skipped"),
    }
    saved_models_df = warehouse.read(SAVED_MODELS)
    assert_same_table(saved_models_df.where("model_id <= 12"), existing_models_df)
    new_models = saved_models_df.where("model_id > 12").collect()
    assert sorted(model.model_id for model in new_models) == [13, 14]
    for model in new_models:
        customer_pdf = load_weekly_series("id_pelanggan", awkward_dir)[
            model.id_pelanggan
        ]
        t, target, x = model_math.build_model_inputs(customer_pdf)
        rmse = rms(
            model.y_scale * model_math.predict_mean(model, t, x, model.changepoints)
            - target
        )
        assert report[model.id_pelanggan][2:] == (
            customer_pdf.ds.max(),
            pytest.approx(rmse),
        )

    first_run_snapshot = saved_models_df.toArrow()
    refresh_models(weekly_df, warehouse)
    assert_same_table(warehouse.read(SAVED_MODELS), first_run_snapshot)
    assert set(collect_sorted_rows(warehouse.read(MODEL_REFRESH), "outcome")) == {
        ("kept",),
        ("skipped",),
    }
