"""Queries that build, load and correct the star schema derived from the ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession

from depotmart.errors import ChecksFailedError
from depotmart.operators import edits, ledger, quality, star
from depotmart.plans import corrections, load
from depotmart.sources.dataset import Dataset
from depotmart.sources.scratch import truncate_lineage
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import FACT_CHANGES, FACT_SALES, LOAD_CHECKS, SALE_KEYS

log = logging.getLogger(__name__)


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger into a validated star schema and return the stored fact table."""
    target = Warehouse.fresh(spark, "star")
    load.load_star(Dataset(spark, data_dir).ledger, target)
    return target.read(FACT_SALES)


def star_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing load and return its quality check results and publish status."""
    target = Warehouse.fresh(spark, "strict")
    try:
        load.load_star_strictly(Dataset(spark, data_dir).ledger, target)
    except ChecksFailedError as error:
        log.error("%s", error)
    return target.read(LOAD_CHECKS)


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per distinct sale date."""
    return star.build_dim_date(ledger.parse_valid_rows(Dataset(spark, data_dir).ledger))


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with hashed surrogate keys."""
    return star.build_dim_customer(
        ledger.parse_valid_rows(Dataset(spark, data_dir).ledger)
    )


def dim_service_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service dimension with hashed surrogate keys."""
    return star.build_dim_service(
        ledger.parse_valid_rows(Dataset(spark, data_dir).ledger)
    )


def transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fact's transaction ID to its source row in the sheet."""
    sales = ledger.clean(Dataset(spark, data_dir).ledger)
    sales = truncate_lineage(sales.select("row_id", *SALE_KEYS, "jenis_layanan"))
    return star.number_sales(sales).select(
        "row_id", *SALE_KEYS, "urutan", "id_transaksi"
    )


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five fact rows of a load, ordered by date and customer."""
    return star.fact_preview(ledger.clean(Dataset(spark, data_dir).ledger))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each load stage and output table."""
    return quality.stage_row_counts(Dataset(spark, data_dir).ledger)


def fact_changes_from_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, apply the ledger edits and return the fact table changes."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.fresh(spark, "corrected")
    load.load_star(dataset.ledger, target)
    corrections.apply_edits_to_star(dataset.ledger, dataset.edits, target)
    return edits.summarize_changes(target.read(FACT_CHANGES))
