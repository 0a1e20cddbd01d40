"""Queries over sheet exports stored as raw CSV text in a table."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.operators import sheets
from depotmart.sources.dataset import Dataset
from depotmart.sources.scratch import truncate_lineage


def sheet_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's headers to ledger columns, flagging duplicate and extra headers."""
    return sheets.build_header_map(Dataset(spark, data_dir).exports)


def sheet_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validation status: whether it would be loaded and, if not, why."""
    parsed = sheets.parse_records(Dataset(spark, data_dir).exports, keep_repeats=True)
    return sheets.mark_superseded(truncate_lineage(sheets.validate_exports(parsed)))
