"""Test that splitting a skewed key changes how its rows are partitioned, but not the result."""

import pytest
from pyspark.sql import functions as F

from depotmart.operators import skew
from depotmart.session import configured
from tests.support import assert_same_table, get_query_plan

NUM_ROWS = 90_000
GROUP_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY row_id)"
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    columns = (
        "id * 1000 - 5000 AS row_id",
        "if(id % 2 = 0, 0, id % 997) AS key",
        "id % 7 AS value",
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(*columns)


def get_max_partition_fraction(df, column) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    return max(size for _, size, _ in partition_stats) / NUM_ROWS


def test_occurrence_number_matches_row_number_window(spark, rows):
    numbered_df = skew.add_occurrence_number(
        rows, ["key"], ["row_id"], skew.row_block(), "n"
    )
    assert_same_table(
        numbered_df, rows.selectExpr("*", f"row_number() {GROUP_WINDOW_SQL} - 1 AS n")
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert get_max_partition_fraction(numbered_df, "n") < 0.25


def test_previous_value_matches_lag_window(spark, rows):
    lagged_df = skew.add_previous_value(
        rows, ["key"], ["row_id"], skew.row_block(), "value", "before"
    )
    assert_same_table(
        lagged_df, rows.selectExpr("*", f"lag(value) {GROUP_WINDOW_SQL} AS before")
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert get_max_partition_fraction(lagged_df, "before") < 0.25


def test_occurrence_number_without_partition_keys(rows):
    numbered_df = skew.add_occurrence_number(
        rows, [], ["row_id"], skew.row_block(), "n"
    )
    assert numbered_df.filter("n * 1000 - 5000 != row_id").isEmpty()


def test_hot_customer_name_is_split_across_partitions_for_every_day(spark):
    """One name has 10% of the rows, but none of its 1,096 daily groups is a large share on its own."""
    columns = (
        "id * 1000 AS row_id",
        "id DIV 10 % 1096 AS day",
        "if(id % 10 = 0, -1, id) AS name",
    )
    sales_df = spark.range(2 * NUM_ROWS).selectExpr(*columns)
    numbered_df = skew.add_occurrence_number(
        sales_df, ["day", "name"], ["row_id"], skew.row_block(), "n"
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).filter(
            "name = -1"
        )
        daily_stats = hot_key_df.groupBy("day").agg(
            F.count_distinct("task"), F.max("n") + 1 - F.count("*")
        )
        daily_stats = daily_stats.collect()
    assert len(daily_stats) == 1096 and all(
        num_tasks > 1 and not gaps for _, num_tasks, gaps in daily_stats
    )


def test_small_lookup_is_broadcast_and_large_lookup_is_neither_broadcast_nor_replicated(
    spark, rows
):
    def get_join_plan(lookup_size):
        return get_query_plan(
            skew.join_null_safe(rows, spark.range(lookup_size).toDF("key"), ["key"])
        )

    assert "Broadcast" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(
        10**7
    ) and "Generate" not in get_join_plan(10**7)


def test_join_null_safe_matches_left_join_and_splits_hot_key(spark, rows):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    lookup_df = (
        rows.filter("key < 500").groupBy("key").agg(F.max("row_id").alias("label"))
    )
    with configured(spark, {**SHUFFLE_JOIN_CONF, **skew_join_conf}):
        joined_df = skew.join_null_safe(rows, lookup_df, ["key"])
        assert_same_table(
            joined_df, rows.join(lookup_df, "key", "left").select(joined_df.columns)
        )
        assert (
            "skew=true" in get_query_plan(joined_df)
            and get_max_partition_fraction(joined_df, "label") < 0.3
        )
