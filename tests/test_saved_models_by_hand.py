"""Check the saved-model queries using hand-scored synthetic models and four weeks of demand."""

import math
from datetime import date, timedelta

import pytest

from depotmart import tables
from depotmart.queries.index import QUERIES
from tests.builders import write_data_folder, make_date_rows, make_fact
from tests.support import collect_sorted_rows

SUNDAYS = [date(2025, 1, 5) + timedelta(weeks=week) for week in range(12)]
DEMAND = [3, 5, 9, 40]
LIBUR, LAG = 20, 23


def model(
    model_id: int,
    customer_id: str,
    coefficients: dict[int, float] | None = None,
    **overrides,
) -> dict:
    """Build a model with log-scale level 2, fitted on the first two weeks so t is the week index."""
    return {
        **{"model_id": model_id, "id_pelanggan": customer_id},
        **{"first_week": SUNDAYS[0], "span_days": 7},
        **{
            "y_scale": 2.0,
            "k": 0.0,
            "m": 1.0,
            "sigma": 0.1,
            "changepoints": [],
            "delta": [],
        },
        "beta": [(coefficients or {}).get(term, 0.0) for term in range(24)],
        **{"reg_mean": [0.0] * 4, "reg_std": [1.0, 1.0, 1.0, 10.0], **overrides},
    }


MODELS = [
    model(1, "bent"),
    model(2, "bent", changepoints=[0.5], delta=[0.1]),
    model(3, "bent", sigma=math.nan),
    model(4, "bent", reg_std=[1.0, 0.0, 1.0, 1.0]),
    model(5, "bent", delta=[0.1]),
    model(6, "bent", y_scale=None, beta=None),
    model(7, "lagged", {LIBUR: -0.1, LAG: 0.05}),
    model(8, "runaway", {LAG: 1.0}),
    model(9, "huge", m=1000.0),
]


def expected_piecewise_forecast(week: int) -> tuple[float, float, float]:
    prediction = 2 * (1 + 0.1 * max(week - 0.5, 0))
    margin = 1.28155 * 2 * math.sqrt(0.1**2 + 2 * 0.1**2 * max(week - 1, 0) ** 3 / 3)
    return prediction, prediction - margin, prediction + margin


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    date_keys = [int(f"{day:%Y%m%d}") for day in SUNDAYS[:4]]
    customers = ("bent", "lagged", "runaway", "huge", "no model")
    sales = list(zip(date_keys, DEMAND))
    facts = [
        make_fact("id", *sale, id_pelanggan=name)
        for name in customers
        for sale in sales
    ]
    folder = write_data_folder(
        spark,
        tmp_path_factory.mktemp("models"),
        mart_penjualan=(tables.FACT_SALES, facts),
        mart_waktu=(tables.DIM_DATE, make_date_rows(*date_keys)),
        saved_models=(tables.SAVED_MODELS, MODELS),
    )

    def collect_by_first_column(query_name: str) -> dict:
        rows = collect_sorted_rows(QUERIES[query_name](spark, folder))
        return {key: [row[1:] for row in rows if row[0] == key] for key, *_ in rows}

    return collect_by_first_column


def test_intervals_widen_after_training_range_and_invalid_models_are_skipped(query):
    intervals = query("saved_model_intervals")
    assert (
        list(intervals) == [1, 2, 7, 8, 9]
        and [row[0] for row in intervals[2]] == SUNDAYS
    )
    assert [row[1:] for row in intervals[2]] == [
        pytest.approx(expected_piecewise_forecast(week)) for week in range(12)
    ]
    assert [row[1:] for row in intervals[1]] == [
        pytest.approx((2, 1.74369, 2.25631))
    ] * 12


def test_forecast_table_uses_latest_valid_model(query):
    forecasts = query("saved_model_forecast_table")
    assert list(forecasts) == ["bent", "huge", "lagged", "runaway"]
    assert forecasts["bent"][0] == (SUNDAYS[0], 6.39, 4.72, 8.55, 2.0, 3.0)
    expected_gallons = (
        round(max(math.expm1(value), 0), 2) for value in expected_piecewise_forecast(11)
    )
    assert (
        forecasts["bent"][11] == (SUNDAYS[11], *expected_gallons, 4.1, None)
        and forecasts["bent"][11][2] == 0
    )
    assert forecasts["huge"][0] == (SUNDAYS[0], None, None, None, 2000.0, 3.0)


def test_accuracy_uses_only_out_of_sample_weeks(query):
    # The model predicts 8.974 and 11.182 gallons against actuals of 9 and 40.
    scores = query("saved_model_accuracy")
    assert scores[2] == [("bent", 2, 14.42, 35.27, 1)] and scores[9] == [
        ("huge", 2, None, None, 0)
    ]


def test_demand_anomalies(query):
    anomalies = query("demand_anomalies")
    lower, upper = (
        pytest.approx(math.expm1(bound)) for bound in expected_piecewise_forecast(3)[1:]
    )
    assert anomalies["bent"] == [(SUNDAYS[3], 40, lower, upper, "high")]
    assert anomalies["huge"] == [
        (SUNDAYS[w], DEMAND[w], math.inf, math.inf, "low") for w in (2, 3)
    ]


def test_closure_scenarios(query):
    scenarios = query("closure_scenarios")
    expected_weekly = (
        math.expm1(2 * (1 - 0.1 * closed_days + 0.05 * 40 / 10))
        for closed_days in range(8)
    )
    assert scenarios["lagged"] == [
        (closed_days, pytest.approx(8 * y))
        for closed_days, y in enumerate(expected_weekly)
    ]
    assert scenarios["huge"] == [(closed_days, None) for closed_days in range(8)]


def test_recursive_forecast_uses_previous_prediction_as_lag_until_overflow(query):
    forecasts = query("recursive_forecast")
    expected = [40.0]
    for _ in range(8):
        expected.append(math.expm1(2 * (1 + 0.05 * expected[-1] / 10)))
    assert forecasts["lagged"] == [
        (
            step,
            SUNDAYS[3 + step],
            pytest.approx(expected[step - 1]),
            pytest.approx(expected[step]),
        )
        for step in range(1, 9)
    ]
    first_prediction = pytest.approx(math.expm1(10))
    assert [row[2:] for row in forecasts["runaway"][:2]] == [
        (40, first_prediction),
        (first_prediction, None),
    ]
    assert [row[2:] for row in forecasts["runaway"][2:]] == [(None, None)] * 6
