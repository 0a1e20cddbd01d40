"""Customer entity resolution, key audit and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.operators import aliases, customers, ledger, retention, sketches
from depotmart.queries.inputs import read_dated_facts
from depotmart.sources.dataset import Dataset
from depotmart.sources.scratch import truncate_lineage
from depotmart.tables import SALE_KEYS


def customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings of each normalised name and pick the most frequent for display."""
    return customers.spellings(Dataset(spark, data_dir).ledger)


def customer_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct customers whose short keys collide, with wider keys to use instead."""
    return customers.find_key_collisions(ledger.clean(Dataset(spark, data_dir).ledger))


def customer_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change of customer type per name, with the old and new customer keys."""
    sales = ledger.clean(Dataset(spark, data_dir).ledger)
    sales = truncate_lineage(sales.select("row_id", *SALE_KEYS, "jenis_pelanggan"))
    return customers.find_type_changes(sales)


def customer_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer to a canonical key after merging misspelled names."""
    return aliases.resolve_aliases(ledger.clean(Dataset(spark, data_dir).ledger))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that account for at least 0.2% of the ledger, such as generic walk-in entries."""
    return sketches.find_frequent_customers(Dataset(spark, data_dir).ledger)


def customer_refill_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's refill due date and flag lapsed customers, for delivery calls."""
    return retention.find_refills_due(read_dated_facts(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative profit per customer for each monthly cohort."""
    return retention.compute_cohort_retention(read_dated_facts(spark, data_dir))
