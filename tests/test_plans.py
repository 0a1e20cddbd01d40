"""Check the physical plan properties that determine query performance on a large cluster."""

import re

import pytest

from depotmart.operators import ledger
from depotmart.queries.index import QUERIES
from depotmart.session import configured
from depotmart.sources.dataset import Dataset
from tests.support import get_query_plan

# Query name -> (maximum shuffles, exact number of Python UDF nodes). Spark loses the partitioning
# after a Python UDF, so aggregating a fit adds one more shuffle, of one row per series.
PLAN_BUDGETS = {
    "ledger_clean": (1, 0),
    "ledger_parse_amounts": (1, 0),
    "dim_customer_build": (1, 0),
    "late_entry_restatement": (2, 0),
    "sheet_header_map": (0, 0),
    "daily_demand_filled": (2, 0),
    "weekly_features_by_customer": (2, 0),
    "future_frame": (2, 0),
    "model_design_rows": (2, 0),
    "naive_baseline_backtest": (2, 0),
    "demand_anomalies": (3, 0),
    "saved_model_accuracy": (3, 0),
    "forecast_by_service": (2, 1),
    "backtest_by_customer": (3, 1),
    "trend_breaks": (3, 2),
    "customer_refill_due": (3, 0),
    "prior_scale_search": (5, 1),
}

NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# The JVM does not JIT-compile larger methods; interpreting them makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_meets_shuffle_udf_and_codegen_budgets(spark, awkward_dir, name):
    max_shuffles, expected_udf_nodes = PLAN_BUDGETS[name]
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = QUERIES[name](spark, awkward_dir)
        plan = get_query_plan(result_df)
        generated_code = get_query_plan(result_df, "codegen")
    assert len(re.findall(r"\bExchange ", plan)) <= max_shuffles
    assert (
        plan.count("EvalPython") == plan.count("ArrowEvalPython") == expected_udf_nodes
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)
    ]
    assert all(0 < size < MAX_COMPILED_METHOD_BYTES for size in method_sizes)


def test_weekly_features_prunes_unused_columns(spark, awkward_dir):
    plan = get_query_plan(QUERIES["weekly_features"](spark, awkward_dir), "formatted")
    assert "ReadSchema: struct<id_waktu:bigint,jumlah_galon:bigint>" in plan


def test_ledger_clean_parses_once_and_pushes_down_null_key_filters(spark, awkward_dir):
    plan = get_query_plan(QUERIES["ledger_clean"](spark, awkward_dir), "formatted")
    assert plan.count("RLIKE(tanggal") == 1
    assert "PushedFilters: [IsNotNull(tanggal), IsNotNull(nama_pelanggan)]" in plan


def test_top_customers_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(QUERIES["top_customers"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name, shuffles, fact_scans",
    [
        ("weekly_demand_by_segment", 12, 1),
        ("mart_orphan_keys", 2, 1),
        ("ledger_hidden_duplicates", 4, 0),
    ],
)
def test_shuffle_and_scan_counts_with_auto_broadcast_disabled(
    spark, awkward_dir, name, shuffles, fact_scans
):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(QUERIES[name](spark, awkward_dir))
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles
    assert (
        len(re.findall(r"FileScan parquet \[id_waktu[^]]*jumlah_galon", plan))
        == fact_scans
    )


def test_facts_are_aggregated_before_shuffle_by_customer(spark, awkward_dir):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(QUERIES["weekly_demand_by_segment"](spark, awkward_dir))
    customer_exchange_pattern = (
        r"Exchange hashpartitioning\((?:coalesce\()?id_pelanggan.*\n"
    )
    child_nodes = re.findall(customer_exchange_pattern + r"\W*(?:\d+\) )?(\w+)", plan)
    assert child_nodes and all(node.endswith("Aggregate") for node in child_nodes)


def test_rejects_plan_meets_shuffle_budget_without_explode(spark, awkward_dir):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(ledger.rejects(Dataset(spark, awkward_dir).ledger))
    assert len(re.findall(r"\bExchange ", plan)) <= 3 and "explode" not in plan
