"""Test that Bloom filtering affects only which rows are shuffled, never the result."""

from pyspark.sql import functions as F

from depotmart.operators import ledger, sieve
from tests.support import assert_same_table


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    id_hash = F.xxhash64("id")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, id_hash, df.filter("id % 10 = 0").select(id_hash)
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_100


def test_dedup_keeps_distinct_rows_with_colliding_hashes(spark):
    """Spark's hash skips nulls, so the first two rows collide."""
    rows = [(1, "x", None), (2, None, "x"), (4, "y", ""), (3, "y", ""), (5, None, None)]
    df = spark.createDataFrame(rows, "row_id bigint, a string, b string")
    assert_same_table(ledger.dedup_rows(df, rescan=True), ledger.dedup_rows(df))
