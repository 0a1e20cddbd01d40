"""Audit and repair a stored star schema accumulated over multiple loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.operators import quality
from depotmart.operators.frames import union_all
from depotmart.operators.skew import join_null_safe
from depotmart.tables import FACT_SALES, StarSchema


def get_foreign_keys(star: StarSchema) -> dict[str, DataFrame]:
    """Map each foreign key of the fact table to the dimension it references."""
    return {
        "id_waktu": star.dates,
        "id_pelanggan": star.customers,
        "id_layanan": star.services,
    }


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in each table, using its first column as the key.

    ``versions`` counts the distinct rows per key: 1 means the same row was loaded more than once,
    and a higher count means the rows conflict.
    """

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(df.columns)
            .count()
            .groupBy(F.col(df.columns[0]).cast("string").alias("key_value"))
            .agg(
                (F.sum("count") - 1).alias("extra_rows"), F.count("*").alias("versions")
            )
            .filter("extra_rows > 0")
            .select(F.lit(name).alias("table_name"), "*")
        )

    return union_all(find_table_duplicates(name, df) for name, df in tables.items())


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Find foreign key values missing from their dimension, with the affected rows and gallons."""
    return quality.orphan_keys(star.facts, get_foreign_keys(star))


def find_conflicting_ids(distinct_facts: DataFrame) -> DataFrame:
    """Find transaction ids shared by more than one distinct fact row."""
    return (
        distinct_facts.groupBy(*FACT_SALES.key)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def add_quarantine_reason(
    distinct_star: StarSchema, conflicts: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Add the first matching quarantine ``reason`` to each distinct fact, or null if it is valid.

    Facts are joined only to the invalid keys from ``find_conflicting_ids`` and
    ``find_orphan_keys``. If those are staged, Spark knows they are small and avoids shuffling the
    facts.
    """
    has_missing_value = F.greatest(
        *quality.missing_values(distinct_star.facts).values()
    )
    facts = join_null_safe(
        distinct_star.facts,
        conflicts.withColumn("conflicting", F.lit(True)),
        FACT_SALES.key,
    )
    for key in get_foreign_keys(distinct_star):
        key_value = F.col("key_value").cast(FACT_SALES.types[key]).alias(key)
        key_orphans = orphans.filter(F.col("key_column") == key)
        facts = join_null_safe(
            facts,
            key_orphans.select(key_value, F.lit(True).alias(f"unknown_{key}")),
            [key],
        )
    reason = (
        F.when(F.col("conflicting"), "conflicting_id")
        .when(has_missing_value, "missing_value")
        .when(
            F.coalesce(*(f"unknown_{key}" for key in get_foreign_keys(distinct_star))),
            "unknown_key",
        )
    )
    return facts.select(*FACT_SALES.columns, reason.alias("reason"))
