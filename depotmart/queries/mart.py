"""Queries that audit and repair the stored mart and upsert ledger sales into it."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.operators import mart, quality
from depotmart.plans.load import publish_star
from depotmart.plans.mart import look_up_stored_keys, merge_ledger, repair_facts
from depotmart.sources.dataset import MART_TABLE_NAMES, Dataset
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import FACT_SALES


def mart_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the stored fact table."""
    return quality.profile_nulls(Dataset(spark, data_dir).facts)


def mart_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each table, distinguishing exact duplicates from conflicting rows."""
    return mart.find_duplicate_keys(
        dict(zip(MART_TABLE_NAMES, Dataset(spark, data_dir).mart, strict=True))
    )


def mart_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, and the sales that reports miss as a result."""
    return mart.find_orphan_keys(Dataset(spark, data_dir).mart)


def mart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored facts that pass all data quality checks and quarantine the rest."""
    target = Warehouse.fresh(spark, "repair")
    repair_facts(Dataset(spark, data_dir).mart, target)
    return target.read(FACT_SALES)


def stored_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger sales with the mart's existing customer and service keys."""
    dataset = Dataset(spark, data_dir)
    return look_up_stored_keys(dataset.ledger, dataset.customers, dataset.services)


def mart_merge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger into a copy of the mart, and return the resulting fact table."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.fresh(spark, "merged")
    publish_star(dataset.mart, target)
    merge_ledger(dataset.ledger, target)
    return target.read(FACT_SALES)
