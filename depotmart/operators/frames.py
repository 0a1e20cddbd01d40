"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.session import parallelism


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across the cluster before compute-heavy work on small data.

    The partition count is explicit so adaptive query execution cannot coalesce it to a few tasks.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It cannot
    push a filter on a generator's output, so the columns pass through a single-row generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    )
