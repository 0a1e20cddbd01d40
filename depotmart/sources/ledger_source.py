"""Read the raw ledger from CSV exports, data files or a catalog table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from depotmart.operators import sheets
from depotmart.operators.headers import require_columns, resolve_headers
from depotmart.sources.csv_records import read_records
from depotmart.sources.scratch import ScratchSpace
from depotmart.tables import MONEY_COLUMNS, REQUIRED_COLUMNS

FORMATS = ("parquet", "orc", "json", "csv", "table")


def read_ledger(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    *,
    blank_as_null: bool = False,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Read the ledger at ``source`` with canonical column names and required columns as strings.

    Source columns may use sheet headers, their aliases or the canonical names. CSV files are read
    in path order as consecutive parts of one sheet, each with its own header, and ``row_id`` is
    assigned in that order. Other formats are unordered and must include a ``row_id``. Numbered CSV
    records are staged in the session's checkpoint directory or, if provided, in ``scratch`` until
    it is discarded.

    By default, a blank date or name is not treated as null. With ``blank_as_null`` it is, so such
    rows are dropped instead of quarantined or loaded.
    """
    if fmt == "csv":
        with ScratchSpace(spark) as temp_scratch:
            parsed_df = sheets.records_to_ledger(
                read_records(spark, source, temp_scratch)
            )
            ledger = (scratch or ScratchSpace(spark)).stage(parsed_df)
    else:
        raw_df = (
            spark.read.table(source) if fmt == "table" else spark.read.load(source, fmt)
        )
        ledger = resolve_headers(raw_df)
        require_columns(ledger, ["row_id", *REQUIRED_COLUMNS])
        for name, dtype in ledger.dtypes:
            if name in REQUIRED_COLUMNS and dtype != "string":
                ledger = ledger.withColumn(name, _cast_to_string(ledger.schema[name]))
    if blank_as_null:
        ledger = ledger.withColumns(
            {name: F.nullif(name, F.lit("")) for name in REQUIRED_COLUMNS}
        )
    return ledger


def _cast_to_string(field: StructField) -> Column:
    """Format a typed column as a string that parses back to the same value."""
    value = F.col(field.name)
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        fits_two_digit_year = F.year(value).between(1969, 2068)
        short_date = F.when(fits_two_digit_year, F.date_format(value, "dd/MM/yy"))
        return short_date.otherwise(value.cast("string"))
    if isinstance(field.dataType, FractionalType):
        as_decimal = value.try_cast(
            "decimal(38,0)" if field.name in MONEY_COLUMNS else "decimal(38,12)"
        )
        formatted = F.regexp_replace(as_decimal.cast("string"), r"\.0*$", "")
        return F.coalesce(formatted, value.cast("string"))
    return value.cast("string")
