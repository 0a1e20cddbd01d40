"""Queries that clean, audit and correct the raw ledger."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.operators import audits, ledger, sketches
from depotmart.plans import corrections
from depotmart.sources.dataset import Dataset
from depotmart.sources.scratch import truncate_lineage
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import LEDGER_REJECTS


def ledger_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated raw rows with a non-null date and customer, and their occurrence counts."""
    return ledger.validate_ledger(Dataset(spark, data_dir).ledger)


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated, normalised and typed sales used to build the star schema."""
    return ledger.clean(Dataset(spark, data_dir).ledger)


def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every row excluded from the fact table, with its rejection reason."""
    target = Warehouse.fresh(spark, "rejects")
    target.overwrite(LEDGER_REJECTS, ledger.rejects(Dataset(spark, data_dir).ledger))
    return target.read(LEDGER_REJECTS).select(
        "row_id", "reason", "first_row_id", "bad_columns"
    )


def ledger_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each date string parses, to catch invalid dates and mistyped years before a load."""
    return audits.profile_date_values(Dataset(spark, data_dir).ledger)


def ledger_parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each amount string parses, to catch blank and malformed values before a load."""
    return audits.profile_money_values(Dataset(spark, data_dir).ledger)


def ledger_hidden_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales with different spellings, which pass deduplication and inflate demand."""
    return audits.find_hidden_duplicates(Dataset(spark, data_dir).ledger)


def ledger_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose manually calculated revenue or profit differs from the recomputed value."""
    return audits.find_amount_mismatches(ledger_clean(spark, data_dir))


def ledger_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is far from the most common price for that service and month."""
    sales = ledger_clean(spark, data_dir)
    unit_prices = sales.select("row_id", "tanggal", "jenis_layanan", "harga_satuan")
    return audits.find_price_outliers(truncate_lineage(unit_prices))


def ledger_suspect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with a parseable but implausible date, and suggest the likely intended date."""
    return audits.find_suspect_dates(Dataset(spark, data_dir).ledger)


def late_entry_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each week's demand was restated by rows entered after the week ended."""
    return audits.summarize_late_entries(Dataset(spark, data_dir).ledger)


def ledger_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates, inserts and deletes into a stored copy of the raw ledger."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.fresh(spark, "edits")
    corrections.store_ledger(dataset.ledger, target)
    corrections.merge_edits(dataset.edits, target)
    return corrections.read_edited_ledger(target)


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ledger column: nulls, blanks, maximum length and approximate distinct count."""
    return sketches.profile_ledger(Dataset(spark, data_dir).ledger)
