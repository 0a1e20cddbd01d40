"""Tests for forecasts and backtests on synthetic series with known patterns."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from depotmart.errors import EmptyInputError
from depotmart.forecasting import backtest, metrics, planning, trends
from depotmart.forecasting.forecast import forecast, format_forecast
from depotmart.forecasting.pooled import pooled_forecast
from depotmart.forecasting.settings import CUSTOMER_DEFAULTS, ForecastSettings
from depotmart.forecasting.timeline import future_frame
from depotmart.operators import series
from depotmart.plans.forecast import backtest_and_publish
from depotmart.sources.dataset import Dataset
from depotmart.tables import FORECAST
from tests.builders import FIRST_SUNDAY, WEEK_SCHEMA, from_a_sunday, planted, weeks
from tests.support import collect_sorted_rows

KEYS = ["series"]
PREDICTION_COLUMNS = ["forecast", "forecast_lower", "forecast_upper", "trend"]
CLOSED_DAYS_PER_WEEK = [3 * (week % 7 == 3) for week in range(260)]
SERIES_CASES = {
    "planted": from_a_sunday(weeks("planted", planted())),
    "whole weeks": weeks("whole weeks", planted()),
    "kink": from_a_sunday(weeks("kink", planted(lambda t: 5 - 2 * abs(t - 0.5)))),
    "closures": weeks(
        "closures",
        [y / (1 + closed) for y, closed in zip(planted(), CLOSED_DAYS_PER_WEEK)],
        CLOSED_DAYS_PER_WEEK,
    ),
    "flat": weeks("flat", [50] * 9),
    "zero": weeks("zero", [0] * 9),
    "short": weeks("short", [3]),
    "negative": weeks("negative", [4, -5, 6, 7, 8]),
    "returns late": weeks("returns late", [4, 5, 6, 7, -1]),
    "unnamed": weeks(None, [2, 2, 2]),
}


def make_weekly_df(spark, *row_lists):
    return spark.createDataFrame(
        [row for rows in row_lists for row in rows], WEEK_SCHEMA
    )


def collect_by_series(df, order) -> dict[str, pd.DataFrame]:
    pdf = df.fillna({"series": "unnamed"}).toPandas().sort_values(order)
    return {name: group.reset_index(drop=True) for name, group in pdf.groupby("series")}


def published(weekly_df) -> dict[str, pd.DataFrame]:
    extra_columns = ["status", "yearly", "regressors"]
    return collect_by_series(
        format_forecast(forecast(weekly_df, KEYS), KEYS, extra_columns), "minggu"
    )


@pytest.fixture(scope="module")
def shapes(spark):
    return make_weekly_df(spark, *SERIES_CASES.values()).checkpoint()


@pytest.fixture(scope="module")
def tables(shapes):
    return published(shapes)


def test_weekly_features_from_sparse_daily_demand(spark):
    daily_rows = [
        (date(2025, 1, day), y) for day, y in ((3, 5.0), (5, 3.0), (6, 4.0), (21, 5.0))
    ]
    assert collect_sorted_rows(
        series.weekly_features(spark.createDataFrame(daily_rows, "ds date, y double"))
    ) == [
        (date(2025, 1, 5), 8, 1, 2, 2, 0),
        (date(2025, 1, 12), 4, 6, 1, 2, 8),
        (date(2025, 1, 19), 0, 7, 0, 2, 4),
        (date(2025, 1, 26), 5, 1, 1, 0, 0),
    ]


def test_forecast_recovers_and_extrapolates_synthetic_signal(tables):
    history = tables["planted"][:260]
    future = tables["planted"][260:]
    assert (
        0.7 <= history.eval("forecast_lower <= actual <= forecast_upper").mean() <= 0.9
    )
    expected = planted(lambda t: 4 + 0.5 * t * 267 / 259, length=268, noise=0)[260:]
    assert list(future.forecast) == pytest.approx(expected, rel=0.03)
    assert future.actual.isna().all()
    assert list(history.trend[[0, 259]]) == pytest.approx([4, 4.5], abs=0.1)


def test_constant_regressor_rescales_trend_but_not_forecast(tables):
    full_weeks = tables["whole weeks"]
    baseline = tables["planted"]
    assert list(full_weeks.forecast[1:]) == pytest.approx(
        list(baseline.forecast[1:]), rel=0.03
    )
    assert full_weeks.trend.max() < 0.1 * baseline.trend.min()


def test_trend_follows_changepoint_and_closures_lower_forecast(tables):
    assert tables["kink"].trend.idxmax() == pytest.approx(130, abs=10)
    fitted = tables["closures"].forecast[:260]
    has_closure = np.array(CLOSED_DAYS_PER_WEEK) > 0
    assert fitted[has_closure].mean() < 0.3 * fitted[~has_closure].mean()


def test_every_series_has_ordered_bounds_and_eight_week_horizon(tables):
    for name, rows in tables.items():
        assert len(rows) == len(SERIES_CASES[name]) + 8
        assert (
            rows.dropna()
            .eval("0 <= forecast_lower <= forecast <= forecast_upper")
            .all()
        )


@pytest.mark.parametrize("name, level", [("flat", 50), ("zero", 0), ("unnamed", 2)])
def test_constant_series_gets_constant_forecast(tables, name, level):
    distinct = tables[name][
        [*PREDICTION_COLUMNS, "yearly", "regressors", "status"]
    ].drop_duplicates()
    expected = [level, level, level, round(math.log1p(level), 2), 0, 0, "constant"]
    assert distinct.values.tolist() == [expected]


@pytest.mark.parametrize(
    "name, status", [("short", "too_short"), ("negative", "invalid_target")]
)
def test_unfittable_series_keeps_rows_with_null_predictions(tables, name, status):
    assert set(tables[name].status) == {status}
    assert (
        tables[name][[*PREDICTION_COLUMNS, "yearly", "regressors"]]
        .isna()
        .all(axis=None)
    )


def test_forecast_is_independent_of_other_series_and_row_order(spark, tables):
    isolated = published(
        make_weekly_df(spark, SERIES_CASES["closures"][::-1]).repartition(5)
    )
    pd.testing.assert_frame_equal(
        isolated["closures"], tables["closures"], check_exact=True
    )


def test_future_frame_can_use_per_series_day_counts(spark):
    timeline_df = future_frame(
        make_weekly_df(spark, weeks("a", [1, 4], [5, 6])), KEYS, CUSTOMER_DEFAULTS
    )
    future_rows = collect_sorted_rows(
        timeline_df.where("horizon > 0"),
        "y",
        "is_libur",
        "is_buka",
        "is_weekend",
        "lag_1",
    )
    assert future_rows == [(None, 5.5, 1.5, 2, 4)] * 8


def test_settings_control_horizon_and_interval_width(spark, tables):
    settings = ForecastSettings(horizon=3, interval_width=0.95)
    result = format_forecast(
        forecast(make_weekly_df(spark, SERIES_CASES["planted"]), KEYS, settings), KEYS
    )
    result = collect_by_series(result, "minggu")["planted"]
    assert (
        len(result) == 263
        and (result.forecast_upper > tables["planted"].forecast_upper[:263]).all()
    )
    with pytest.raises(ValueError):
        ForecastSettings(horizon=0)


def test_error_metrics(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (9D, 12D), (0D, 1D), (19D, 14D) AS pairs(y, yhat)"
    )
    metrics_df = df.agg(
        metrics.mae(df.y, df.yhat), metrics.mape_plus_one(df.y, df.yhat)
    )
    assert tuple(metrics_df.first()) == pytest.approx((3.0, 51.67), abs=0.005)


def test_holdout_metrics(shapes):
    rows = backtest.compute_holdout_metrics(
        backtest.run_holdout(shapes, KEYS), KEYS
    ).collect()
    scores = {row.series: row for row in rows}
    synthetic = scores["planted"]
    assert (synthetic.n_train, synthetic.n_test, synthetic.test_y) == (
        208,
        52,
        planted()[208:],
    )
    errors = np.abs(np.subtract(synthetic.test_y, synthetic.test_yhat))
    assert synthetic.mae == round(errors.mean(), 2) and synthetic.mape < 5
    assert (scores["flat"].test_yhat, scores["flat"].mae) == ([50, 50], 0)
    assert scores["returns late"].mape is None and scores["returns late"].mae > 0
    for unfittable in (scores["short"], scores["negative"]):
        assert unfittable[-4:] == (None, None, None, None)


def test_holdout_weeks_do_not_leak_into_fit(spark):
    modified_rows = from_a_sunday(weeks("changed", planted()[:208] + [1.0] * 52))
    predictions = collect_by_series(
        backtest.run_holdout(
            make_weekly_df(spark, SERIES_CASES["planted"], modified_rows), KEYS
        ),
        "ds",
    )
    assert list(predictions["planted"].yhat[:208]) == list(
        predictions["changed"].yhat[:208]
    )


def test_rolling_origin_backtest_matches_forecast_made_at_cutoff(spark):
    history = weeks("a", planted(length=125))
    result = backtest.run_rolling_origin_backtest(
        make_weekly_df(spark, history, SERIES_CASES["flat"]), KEYS
    )
    result = result.toPandas().sort_values(["cutoff", "horizon"])
    assert list(result.cutoff) == [history[108][1]] * 8 + [history[116][1]] * 8
    assert list(zip(result.ds, result.actual)) == [row[1:3] for row in history[109:]]
    forecast_at_cutoff = collect_by_series(
        forecast(make_weekly_df(spark, history[:109]), KEYS), "ds"
    )["a"]
    assert list(result.forecast[:8]) == list(forecast_at_cutoff.yhat[109:])


def test_accuracy_by_horizon_aggregates_backtest_errors(spark):
    rows_with_returns = weeks("returns", [5] * 110 + [-2] + [5] * 19)
    weekly_df = make_weekly_df(
        spark, weeks("a", planted(length=130)), rows_with_returns
    )
    backtest_df = backtest.run_rolling_origin_backtest(weekly_df, KEYS).checkpoint()
    accuracy = collect_by_series(
        backtest.accuracy_by_horizon(backtest_df, weekly_df, KEYS), "horizon"
    )
    for name, rows in collect_by_series(backtest_df.dropna(), "cutoff").items():
        naive_forecast = rows.cutoff.map(
            collect_by_series(weekly_df, "ds")[name].set_index("ds").y
        )
        error = rows.forecast - rows.actual
        naive_error = naive_forecast - rows.actual
        errors = pd.DataFrame(
            {"mae": error.abs(), "bias": error, "naive_mae": naive_error.abs()}
        )
        expected = errors.groupby(rows.horizon).mean()
        assert accuracy[name][expected.columns].values == pytest.approx(expected.values)
    assert [set(accuracy[name].cutoffs) for name in ("a", "returns")] == [{3}, {1}]


def test_daily_plan_follows_weekday_shares_and_sums_to_weekly_forecast(spark):
    monday, friday, saturday = (date(2025, 1, day) for day in (6, 10, 11))
    daily_rows = [
        ("a", monday, 1.0),
        ("a", friday, 3.0),
        ("a", saturday, -2.0),
        ("idle", monday, None),
    ]
    daily_df = spark.createDataFrame(daily_rows, "series string, ds date, y double")
    forecast_rows = [(name, date(2025, 1, 19), 28.0) for name in ("a", "idle")]
    forecast_df = spark.createDataFrame(
        forecast_rows, "series string, minggu date, forecast double"
    )
    plan = collect_by_series(
        planning.disaggregate_to_daily(forecast_df, daily_df, "series"), "ds"
    )
    assert list(plan["a"].ds) == [date(2025, 1, day) for day in range(13, 20)]
    assert list(plan["a"].gallons) == [7, 0, 0, 0, 21, 0, 0]
    assert list(plan["idle"].gallons) == pytest.approx([4] * 7)


def test_prior_scale_search_flags_one_best_candidate_and_includes_defaults(shapes):
    order = ["mae", "changepoint_scale", "seasonality_scale"]
    search_results = collect_by_series(backtest.prior_scale_search(shapes, KEYS), order)
    default_metrics = collect_by_series(
        backtest.compute_holdout_metrics(backtest.run_holdout(shapes, KEYS), KEYS),
        "mae",
    )
    assert set(search_results) == {
        "planted",
        "whole weeks",
        "kink",
        "closures",
        "returns late",
    }
    for name, grid in search_results.items():
        assert (
            list(grid.is_best) == [True] + [False] * 8 and grid.train_rmse.nunique() > 1
        )
        default_candidate = grid.query(
            "changepoint_scale == 0.01 and seasonality_scale == 5"
        )
        assert default_candidate[["mae", "mape"]].fillna(-1).values.tolist() == (
            default_metrics[name][["mae", "mape"]].fillna(-1).values.tolist()
        )


def test_reconciliation_splits_total_equally_when_no_child_series_can_be_forecast(
    spark,
):
    weekly_df = make_weekly_df(spark, weeks("a", [-1, 7, 3]), weeks("b", [7, -1, 3]))
    reconciled_df = planning.reconcile_forecasts(
        weekly_df.select("series", "ds", "y"), "series"
    )
    assert (
        collect_sorted_rows(
            reconciled_df, "base_forecast", "total_forecast", "forecast"
        )
        == [(0, 6, 3)] * 16
    )


def test_detects_trend_break_with_few_false_positives(spark):
    noise_series = [
        weeks(f"noise {seed}", planted(noise=0.4, seed=seed)) for seed in range(200)
    ]
    peak_series = weeks("peak", planted(lambda t: 5 - 3 * abs(t - 0.5), noise=0.2))
    models_df = trends.fit_trends(
        make_weekly_df(spark, peak_series, SERIES_CASES["short"], *noise_series), KEYS
    )
    breaks = trends.trend_breaks(models_df, KEYS).collect()
    (peak_break,) = [row for row in breaks if row.series == "peak"]
    assert peak_break.kind == "peak" and len(breaks) - 1 <= 0.05 * len(noise_series)
    assert (peak_break.break_week - FIRST_SUNDAY).days / 7 == pytest.approx(130, abs=10)
    assert (peak_break.slope_before, peak_break.slope_after) == pytest.approx(
        (0.6, -0.6), abs=0.1
    )


def test_detects_trend_break_in_short_series(spark):
    lengths = [2, 3, 5, 8, 13, 20, 30, 45, 55, 70, 85, 100] * 20
    noise_series = [
        weeks(f"noise {seed}", planted(length=length, noise=0.4, seed=seed))
        for seed, length in enumerate(lengths)
    ]
    peak_series = weeks(
        "peak", planted(lambda t: 5 - 4 * abs(t - 0.5), length=70, noise=0.1)
    )
    models_df = trends.fit_trends(
        make_weekly_df(spark, peak_series, *noise_series), KEYS
    ).checkpoint()
    assert models_df.where("sigma > 0").count() == len(noise_series) + 1
    breaks = trends.trend_breaks(models_df, KEYS).collect()
    (peak_break,) = [row for row in breaks if row.series == "peak"]
    assert peak_break.kind == "peak" and len(breaks) - 1 <= 0.03 * len(noise_series)
    assert (peak_break.break_week - FIRST_SUNDAY).days / 7 == pytest.approx(35, abs=5)


def test_pooled_model_has_no_lookahead_leakage(spark):
    def predict(last_two_values):
        known_rows = weeks("known", planted(length=38, noise=0.3) + last_two_values)
        new_rows = [("new", *row[1:]) for row in known_rows[-2:]]
        weekly_df = make_weekly_df(
            spark, known_rows, new_rows, SERIES_CASES["negative"]
        )
        return collect_by_series(pooled_forecast(weekly_df, KEYS), "ds")

    baseline = predict([60, 60])
    modified = predict([-5, 900])
    assert len(baseline["known"]) == 8 and len(baseline["new"]) == 2
    for name in baseline:
        assert list(baseline[name].yhat[:-1]) == list(modified[name].yhat[:-1])
        assert (
            np.isfinite(modified[name].yhat).all() and (modified[name].yhat >= 0).all()
        )
    assert pooled_forecast(make_weekly_df(spark, SERIES_CASES["short"]), KEYS).isEmpty()
    assert collect_sorted_rows(
        pooled_forecast(make_weekly_df(spark, SERIES_CASES["zero"]), KEYS), "yhat"
    ) == [(0,), (0,)]


def test_publish_rejects_empty_demand_but_allows_null_metrics(
    spark, warehouse, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    with pytest.raises(EmptyInputError):
        backtest_and_publish(
            dataset.facts.where("id_pelanggan = 'undated'"), dataset.dates, warehouse
        )
    assert not warehouse.exists(FORECAST)
    single_day_df = dataset.facts.where("id_pelanggan = 'one day'")
    scores = backtest_and_publish(single_day_df, dataset.dates, warehouse)
    assert (
        scores == {"mae": None, "mape": None} and warehouse.read(FORECAST).count() == 9
    )
