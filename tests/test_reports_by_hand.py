"""Check the mart's audits and reports against hand-computed results for a few synthetic facts."""

import math
from datetime import date

import pytest

from depotmart import tables
from depotmart.errors import EmptyInputError
from depotmart.operators import retention
from depotmart.queries.index import QUERIES
from tests.builders import write_data_folder, make_date_rows, make_fact
from tests.support import collect_sorted_rows

DUPLICATE_KEY_CUSTOMERS = [("customer", "budi", "kos"), ("customer", "ani", "toko")]

# 3 January 2025 is a Friday. Facts default to 19 litres, revenue 5,000, cost 2,000 and profit 3,000.
UNMATCHED_KEYS = {"id_pelanggan": "stranger", "id_layanan": "other"}
FACTS = [
    *[make_fact("a", 20250103, 2)] * 2,
    make_fact("b", 20250105, -1, liter_terpakai=math.nan),
    make_fact("b", 20250106, None),
    make_fact("c", 20250120, 9),
    make_fact("d", 20241231, 5, **UNMATCHED_KEYS),
    make_fact("e", 20250103, 4, **UNMATCHED_KEYS),
    make_fact("f", 19990101, 7),
]


def january(day: int) -> date:
    return date(2025, 1, day)


def expected_totals(fact_count: int, gallons: int, valid_litres_count: int) -> tuple:
    return (
        fact_count,
        gallons,
        19.0 * valid_litres_count,
        5000 * fact_count,
        2000 * fact_count,
        3000 * fact_count,
    )


EXPECTED = {
    "mart_duplicate_keys": [
        ("mart_pelanggan", "customer", 1, 2),
        ("mart_penjualan", "a", 1, 1),
        ("mart_penjualan", "b", 1, 2),
    ],
    "mart_orphan_keys": [
        ("id_layanan", "other", 2, 9),
        ("id_pelanggan", "stranger", 2, 9),
        ("id_waktu", "19990101", 1, 7),
    ],
    "weekly_demand_by_segment": [
        ("(missing)", "(missing)", january(5), 9, 38, 10000),
        ("kos", "antar", january(5), 3, 38, 15000),
        ("kos", "antar", january(12), 0, 19, 5000),
        ("kos", "antar", january(19), 0, 0, 0),
        ("kos", "antar", january(26), 9, 19, 5000),
    ],
    "monthly_sales_rollup": [
        *(
            (period, *row)
            for period in ("2024", "2024-12")
            for row in [
                (False, "(missing)", *expected_totals(1, 5, 1)),
                (True, "(all)", *expected_totals(1, 5, 1)),
            ]
        ),
        *(
            (period, *row)
            for period in ("2025", "2025-01")
            for row in [
                (False, "(missing)", *expected_totals(1, 4, 1)),
                (False, "antar", *expected_totals(5, 12, 4)),
                (True, "(all)", *expected_totals(6, 16, 5)),
            ]
        ),
        ("all", False, "(missing)", *expected_totals(2, 9, 2)),
        ("all", False, "antar", *expected_totals(5, 12, 4)),
        ("all", True, "(all)", *expected_totals(7, 21, 6)),
    ],
    "top_customers": [
        (2024, 1, "stranger", None, 5, 5000, 1.0),
        (2025, 1, "customer", "ani", 12, 25000, 0.75),
        (2025, 2, "stranger", None, 4, 5000, 0.25),
    ],
    "weekday_demand_profile": [
        ("other", "Friday", 1, 0, 4, 4 / 9),
        ("other", "Thursday", 1, 1, 0, 0),
        ("other", "Tuesday", 1, 0, 5, 5 / 9),
        ("other", "Wednesday", 1, 1, 0, 0),
        ("service", "Friday", 3, 2, 4 / 3, 4 / 12),
        ("service", "Monday", 3, 2, 3, 9 / 12),
        ("service", "Saturday", 3, 3, 0, 0),
        ("service", "Sunday", 3, 2, -1 / 3, -1 / 12),
        *(("service", day, 2, 2, 0, 0) for day in ("Thursday", "Tuesday", "Wednesday")),
    ],
    "closure_runs": [
        ("other", january(1), january(2), 2),
        ("service", january(4), january(4), 1),
        ("service", january(6), january(19), 14),
    ],
    "series_profile": [
        ("customer", january(3), january(20), 18, 4, 2, 9, "ok"),
        ("stranger", date(2024, 12, 31), january(3), 4, 1, 0, 9, "too_short"),
    ],
    # Weekly demand is 3, 0, 0 and 9; the last week is the holdout.
    "naive_baseline_backtest": [
        ("customer", "last_week", 1, 9, 90),
        ("customer", "train_mean", 1, 8, 80),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("mart"),
        mart_penjualan=(tables.FACT_SALES, FACTS),
        mart_waktu=(
            tables.DIM_DATE,
            make_date_rows(20250120, 20250103, 20250106, 20250105, 20241231),
        ),
        mart_pelanggan=(tables.DIM_CUSTOMER, DUPLICATE_KEY_CUSTOMERS),
        mart_layanan=(tables.DIM_SERVICE, [("service", "antar")]),
    )


def make_dated_facts_df(spark, rows):
    schema = "id_pelanggan string, ds date, jumlah_galon long, total_laba long"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert collect_sorted_rows(QUERIES[name](spark, folder)) == EXPECTED[name]


def test_daily_demand_is_sorted_by_date(spark, folder):
    expected_dates = [date(2024, 12, 31), *map(january, (3, 5, 6, 20))]
    rows = QUERIES["daily_demand"](spark, folder).collect()
    assert list(map(tuple, rows)) == list(zip(expected_dates, (5, 8, -1, None, 9)))


def test_daily_demand_raises_when_no_facts_match_date_dimension(spark, tmp_path):
    input_tables = {
        "mart_penjualan": (tables.FACT_SALES, FACTS),
        "mart_waktu": (tables.DIM_DATE, []),
    }
    with pytest.raises(EmptyInputError):
        QUERIES["daily_demand"](
            spark, write_data_folder(spark, tmp_path, **input_tables)
        )


def test_gap_filled_days_are_flagged_closed_open_or_neither(spark, folder):
    rows = collect_sorted_rows(QUERIES["daily_demand_filled"](spark, folder))
    assert len(rows) == 18 + 4 and [row[1:] for row in rows[:4]] == [
        (january(3), 4, 0, 1, 0),
        (january(4), 0, 1, 0, 1),
        (january(5), -1, 0, 0, 1),
        (january(6), 0, 1, 0, 0),
    ]


def test_refills_due(spark):
    purchases_by_customer = {
        "due": [(11, 1), (11, 4), (15, 2), (23, 3), (26, 9)],
        "lapsed": [(20, 1), (23, 1), (29, 2), (29, -2)],
        "on the edge": [(21, 1), (24, 7)],
        "returns only": [(30, -1), (2, None)],
        "single": [(1, 6)],
        "stocked": [(9, 1), (20, 1)],
    }
    rows = [
        (name, january(day), gallons, 0)
        for name, purchases in purchases_by_customer.items()
        for day, gallons in purchases
    ]
    assert collect_sorted_rows(
        retention.find_refills_due(make_dated_facts_df(spark, rows))
    ) == [
        ("due", 4, january(26), 3, 4, january(30), "due"),
        ("lapsed", 2, january(23), 1, 3, january(26), "lapsed"),
        ("on the edge", 2, january(24), 1, 3, january(27), "due"),
        ("single", 1, january(1), 6, None, None, "single"),
        ("stocked", 2, january(20), 1, 11, january(31), "stocked"),
    ]


def test_cohort_retention(spark):
    sales = [("a", 1, 2, 10), ("b", 1, 1, 30), ("a", 3, 4, 20), ("b", 3, -1, -8)]
    sales += [("c", 2, 0, 99), ("c", 3, 5, 7), ("never active", 4, None, 1)]
    rows = [
        (name, date(2025, month, 28), *measures) for name, month, *measures in sales
    ]
    assert collect_sorted_rows(
        retention.compute_cohort_retention(make_dated_facts_df(spark, rows))
    ) == [
        ("2025-01", 0, 2, 2, 1.0, 3, 40, 20.0),
        ("2025-01", 1, 2, 0, 0.0, 0, 0, 20.0),
        ("2025-01", 2, 2, 1, 0.5, 3, 12, 26.0),
        ("2025-01", 3, 2, 0, 0.0, 0, 0, 26.0),
        ("2025-03", 0, 1, 1, 1.0, 5, 7, 7.0),
        ("2025-03", 1, 1, 0, 0.0, 0, 0, 7.0),
    ]
