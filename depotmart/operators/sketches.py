"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.functions.dates import add_weeks, week_end
from depotmart.functions.numeric import sum_or_zero
from depotmart.functions.text import is_blank, normalize_text
from depotmart.operators.ledger import get_data_columns

# Distinct-count sketches hold 2**14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_customers(dated_facts_df: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Estimate distinct customers for each week with sales and its trailing ``window_weeks``.

    One sketch is built per week, and each rolling window is the union of its weekly sketches. A
    theta sketch depends only on the set of customers, so row order and duplicates have no effect.
    """
    weekly_df = dated_facts_df.groupBy(week_end(F.col("ds")).alias("week")).agg(
        F.count("*").alias("facts"),
        F.theta_sketch_agg(F.xxhash64("id_pelanggan"), SKETCH_BITS).alias("sketch"),
    )
    is_current_week = F.col("age") == 0
    rolling_estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return (
        weekly_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_weeks - 1)))
        )
        .groupBy(add_weeks(F.col("week"), F.col("age")).alias("ds"))
        .agg(
            F.max(F.when(is_current_week, F.col("facts"))).alias("fact_rows"),
            F.max(F.when(is_current_week, F.theta_sketch_estimate("sketch"))).alias(
                "customers"
            ),
            rolling_estimate.alias(f"customers_{window_weeks}w"),
        )
        .filter("fact_rows IS NOT NULL")
    )


def estimate_weekly_demand_quantiles(dated_facts_df: DataFrame) -> DataFrame:
    """Estimate quantiles of weekly gallons per customer by service, over weeks with purchases."""
    customer_weeks_df = (
        dated_facts_df.groupBy("id_layanan", "id_pelanggan", week_end(F.col("ds")))
        .agg(sum_or_zero("jumlah_galon").alias("gallons"))
        .filter("gallons > 0")
    )
    estimates = F.percentile_approx(
        "gallons", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return customer_weeks_df.groupBy("id_layanan").agg(
        F.count("*").alias("customer_weeks"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_customers(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all normalised names in at least ``min_share`` of rows, and none below half that.

    The error of a frequent-items sketch is at most 3.5 / (items tracked) of all rows. The sketch is
    sized to keep this under a quarter of ``min_share``, and the cutoff is 75% of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    names_df = raw_df.filter("nama_pelanggan IS NOT NULL").select(
        normalize_text(F.col("nama_pelanggan")).alias("name")
    )
    summary_df = names_df.agg(
        F.expr(f"approx_top_k(name, {top_k}, {max_items_tracked})").alias("frequent"),
        F.count("*").alias("total_rows"),
    )
    return summary_df.select(
        F.inline("frequent").alias("nama_pelanggan", "row_estimate"), "total_rows"
    ).filter(F.col("row_estimate") >= 0.75 * min_share * F.col("total_rows"))


def profile_ledger(raw_df: DataFrame) -> DataFrame:
    """Return null and blank counts, max length and approximate distinct count per data column."""
    cell = F.col("cell")
    # Hash values first, because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.when(cell.isNotNull(), F.xxhash64(cell)), SKETCH_BITS)
    columns = get_data_columns(raw_df)
    profiles_df = (
        raw_df.unpivot([], columns, "column_name", "cell")
        .groupBy("column_name")
        .agg(
            F.count_if(cell.isNull()).alias("null_count"),
            F.count_if(is_blank(cell)).alias("blank_count"),
            F.max(F.length(cell)).cast("bigint").alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    column_names_df = raw_df.sparkSession.tvf.explode(F.lit(columns)).toDF(
        "column_name"
    )
    return column_names_df.join(profiles_df, "column_name", "left").fillna(0)
