"""Pre-filter rows with a Bloom filter so only possible matches are shuffled for exact comparison.

The filter has a fixed maximum size, so it can be broadcast regardless of input size. It has no
false negatives. The false positive rate grows with the number of hashes, and at tens of millions
nearly all rows are shuffled anyway. Both outputs scan the input, so pass a materialized DataFrame.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The top 19 bits of a hash select a 64-bit word; its low bits select three bits within that word.
_WORD_INDEX_SQL = "shiftrightunsigned(_hash, 45)"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {bit}) & 63))" for bit in (0, 6, 12)
)

# Types that cannot be hashed, or whose equal values may hash differently.
_UNHASHABLE_TYPES = ("map<", "variant", "collate")


class BloomSplit(NamedTuple):
    """Possible matches (``suspects``) and non-matches (``cleared``). Each row is in exactly one."""

    suspects: DataFrame
    cleared: DataFrame


def key_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Equal keys hash equally, but collisions are possible.

    Values are cast to their types in ``df``, so hashes match in DataFrames with narrower types.
    """
    hashable_columns = (
        F.col(field.name).cast(field.dataType)
        for field in df.select(*columns).schema
        if not any(
            type_name in field.dataType.simpleString()
            for type_name in _UNHASHABLE_TYPES
        )
    )
    return F.xxhash64(F.lit(0), *hashable_columns)


def split_by_bloom_filter(
    df: DataFrame, hash_expr: Column, hashes_df: DataFrame
) -> BloomSplit:
    """Split ``df`` by whether ``hash_expr`` may appear in the first column of ``hashes_df``."""
    bloom_df = hashes_df.select(F.col(hashes_df.columns[0]).alias("_hash"))
    bloom_df = bloom_df.groupBy(F.expr(_WORD_INDEX_SQL).alias("_word")).agg(
        F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
    )
    probe_df = df.withColumn("_hash", hash_expr)
    probe_df = probe_df.join(
        F.broadcast(bloom_df), F.expr(f"{_WORD_INDEX_SQL} = _word"), "left"
    )
    might_match = F.expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
    splits = (
        probe_df.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (might_match, ~might_match)
    )
    return BloomSplit(*splits)


def split_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> BloomSplit:
    """Split ``df`` into possible duplicates on ``columns`` and unique rows, shuffling only hashes."""
    hash_expr = key_hash(df, columns)
    return split_by_bloom_filter(
        df, hash_expr, df.groupBy(hash_expr.alias("hash")).count().filter("count > 1")
    )
