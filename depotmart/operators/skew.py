"""Skew-resistant row numbering, lag and join operations.

The walk-in customer is a hot key that accounts for a large share of the ledger, so no step may send
all rows for a customer, or a customer-day, to a single task. Each group is therefore split into
blocks of bounded size, regardless of group or table size. Row numbering and lag scan the key
columns more than once, so their input should be staged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.operators.sieve import key_hash, split_by_bloom_filter

ROW_BLOCK_BITS = 20


def row_block() -> Column:
    """Return a block ID for a ``row_id`` range. IDs are unique, so blocks hold up to ~1M rows."""
    return F.shiftright("row_id", ROW_BLOCK_BITS)


def add_occurrence_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``, ordered by ``block`` then ``order``.

    Each block is numbered independently and offset by the row count of the group's earlier blocks,
    so the group-level window only processes one count per block. Offsets are skipped for groups
    known to fit in a single block. ``group_keys`` and ``block`` must not be null.
    """
    blocked_df = df.withColumn("_block", block)
    block_keys = [*group_keys, "_block"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_hash = key_hash(df, group_keys)
    spans_blocks = F.min("_block") < F.max("_block")
    multi_block_df = (
        blocked_df.groupBy(group_hash.alias("hash"))
        .agg(spans_blocks.alias("spans"))
        .filter("spans")
    )
    offsets_df = (
        split_by_bloom_filter(blocked_df, group_hash, multi_block_df)
        .suspects.groupBy(block_keys)
        .count()
    )
    offsets_df = offsets_df.select(
        *block_keys, F.sum("count").over(preceding_window).alias("_offset")
    )
    return (
        blocked_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(block_keys).orderBy(*order)) - 1,
        )
        .join(offsets_df.filter("_offset IS NOT NULL"), block_keys, "left")
        .select(
            *df.columns,
            (F.col(output_col) + F.coalesce("_offset", F.lit(0))).alias(output_col),
        )
    )


def add_previous_value(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the lag of ``input_col`` per group as ``output_col``, ordered by ``block`` then ``order``.

    The lag is computed within each block, and a block's first row takes the last value of the
    previous block. ``group_keys``, ``block`` and ``input_col`` must not be null.
    """
    blocked_df = df.withColumn("_block", block)
    block_keys = [*group_keys, "_block"]
    group_window = Window.partitionBy(*group_keys).orderBy("_block")
    boundary_df = blocked_df.groupBy(block_keys).agg(
        F.max_by(input_col, F.struct(*order)).alias("_last")
    )
    boundary_df = boundary_df.select(
        *block_keys, F.lag("_last").over(group_window).alias("_carried")
    )
    return (
        blocked_df.withColumn(
            output_col,
            F.lag(input_col).over(Window.partitionBy(block_keys).orderBy(*order)),
        )
        .join(boundary_df.filter("_carried IS NOT NULL"), block_keys, "left")
        .select(*df.columns, F.coalesce(output_col, "_carried").alias(output_col))
    )


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with null-safe equality. Lookup keys must be unique.

    Spark broadcasts the lookup table if it is small enough. Otherwise the null-safe keys force a
    separate shuffle on each side, even right after an aggregation, which lets adaptive query
    execution split a hot key across tasks. Lookup rows for other keys are not replicated.
    """
    key_aliases = {key: f"_member_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a match in ``keys_df``, whose keys must be unique.

    As in ``join_null_safe``, null keys match. Only rows that pass a Bloom filter of the keys are
    joined, so the rest avoid a shuffle even if ``keys_df`` is too large to broadcast.
    """
    common_types_df = df.select(*join_keys).union(keys_df.select(*join_keys))
    hash_expr = key_hash(common_types_df, join_keys)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, hash_expr, keys_df.select(hash_expr.alias("hash"))
    )
    # Catalyst would push a semi or anti join below the Bloom filter and shuffle every row anyway.
    joined_df = join_null_safe(
        candidates_df,
        keys_df.select(*join_keys, F.lit(True).alias("_found")),
        join_keys,
    )
    false_positives_df = joined_df.filter("_found IS NULL").drop("_found")
    return joined_df.filter("_found").drop("_found"), unmatched_df.unionByName(
        false_positives_df
    )
