"""Compare sketch estimates with exact counts, on inputs large enough to force approximation."""

import pandas as pd
import pytest

from depotmart.operators import sketches
from depotmart.sources.dataset import Dataset
from tests.builders import make_ledger_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def dated(spark):
    facts_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 56)) AS ds",
        "string(pmod(hash(id), 150000)) AS id_pelanggan",
        "string(id % 3) AS id_layanan",
        "nullif(pmod(hash(id, 1), 5000) - 50, 7) AS jumlah_galon",
    )
    return facts_df.where("weekofyear(ds) != 3")


def with_week_column(facts_df) -> pd.DataFrame:
    facts_pdf = facts_df.toArrow().to_pandas(date_as_object=False)
    return facts_pdf.assign(
        week=facts_pdf.ds + pd.to_timedelta(6 - facts_pdf.ds.dt.weekday, "D")
    )


def test_active_customers(dated):
    facts_pdf = with_week_column(dated)
    estimates = collect_sorted_rows(sketches.active_customers(dated))
    assert len(estimates) == 7
    for ds, fact_rows, customers, customers_4w in estimates:
        age_days = (pd.Timestamp(ds) - facts_pdf.week).dt.days
        assert fact_rows == (age_days == 0).sum()
        assert customers == pytest.approx(
            facts_pdf.id_pelanggan[age_days == 0].nunique(), rel=0.05
        )
        assert customers_4w == pytest.approx(
            facts_pdf.id_pelanggan[age_days.between(0, 21)].nunique(), 0.05
        )
    with_duplicates_df = sketches.active_customers(dated.union(dated).repartition(3))
    assert [row[2:] for row in collect_sorted_rows(with_duplicates_df)] == [
        row[2:] for row in estimates
    ]


def test_weekly_demand_quantiles(dated):
    weekly_totals = (
        with_week_column(dated)
        .groupby(["id_layanan", "id_pelanggan", "week"])
        .jumlah_galon.sum()
    )
    for row in sketches.estimate_weekly_demand_quantiles(dated).collect():
        positive_totals = weekly_totals[weekly_totals > 0][row.id_layanan]
        assert row.customer_weeks == len(positive_totals)
        for name, q in sketches.QUANTILES.items():
            assert (positive_totals < row[name]).mean() <= q + 0.005
            assert (positive_totals <= row[name]).mean() >= q - 0.005


def test_find_frequent_customers(spark):
    long_tail = "string(bigint(pow(1000000, pmod(hash(id), 100000) / 100000)))"
    name = (
        f"CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN ' ' ELSE 'Name ' || {long_tail} END"
    )
    raw_df = spark.range(300_000).selectExpr(f"{name} AS nama_pelanggan")
    counts = (
        raw_df.toArrow()
        .to_pandas()
        .nama_pelanggan.str.strip()
        .str.lower()
        .value_counts()
    )
    heavy_hitters = collect_sorted_rows(sketches.find_frequent_customers(raw_df))
    total = counts.sum()
    assert set(counts[counts >= 0.002 * total].index) <= {
        row[0] for row in heavy_hitters
    }
    for name, estimate, total_rows in heavy_hitters:
        assert total_rows == total and counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total
    assert sketches.find_frequent_customers(make_ledger_df(spark)).isEmpty()


def test_ledger_profile(spark, awkward_dir):
    high_cardinality_df = spark.range(200_000).selectExpr("string(id) AS no_nota")
    raw_df = Dataset(spark, awkward_dir).ledger.unionByName(
        high_cardinality_df, allowMissingColumns=True
    )
    raw_pdf = raw_df.toArrow().to_pandas()
    profile = collect_sorted_rows(sketches.profile_ledger(raw_df))
    assert len(profile) == 12
    for column, *exact_stats, approx_distinct in profile:
        values = raw_pdf[column].dropna()
        blank_count = (values.str.strip() == "").sum()
        assert exact_stats == [
            len(raw_pdf) - len(values),
            blank_count,
            values.str.len().max(),
        ]
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.05)
    empty_profile = collect_sorted_rows(sketches.profile_ledger(make_ledger_df(spark)))
    assert [row[1:] for row in empty_profile] == [(0, 0, 0, 0)] * 12
