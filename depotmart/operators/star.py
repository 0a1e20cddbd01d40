"""Build the star schema's three dimensions and fact table from cleaned sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.functions.dates import calendar_parts
from depotmart.functions.keys import (
    DEFAULT_KEY_DIGITS,
    customer_key,
    date_key,
    service_key,
    transaction_key,
)
from depotmart.operators.skew import join_null_safe, add_occurrence_number, row_block
from depotmart.tables import DIM_CUSTOMER, DIM_DATE, FACT_SALES, SALE_KEYS, DIM_SERVICE


def build_dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension with one row per sale date, rather than a full calendar."""
    sale_date = F.col("tanggal")
    dates_df = sales.select(*DIM_DATE.key).distinct()
    return DIM_DATE.conform(
        dates_df.withColumns(
            {"id_waktu": date_key(sale_date), **calendar_parts(sale_date)}
        )
    )


def build_dim_customer(
    sales: DataFrame, key_digits: int = DEFAULT_KEY_DIGITS
) -> DataFrame:
    """Build the customer dimension, keyed by name and type. A type change creates a new customer."""
    customers_df = sales.select(*DIM_CUSTOMER.key).distinct()
    return DIM_CUSTOMER.conform(
        customers_df.withColumn("id_pelanggan", _customer_id(key_digits))
    )


def build_dim_service(
    sales: DataFrame, key_digits: int = DEFAULT_KEY_DIGITS
) -> DataFrame:
    """Build the service dimension with one row per service, including the blank service."""
    services_df = sales.select(*DIM_SERVICE.key).distinct()
    return DIM_SERVICE.conform(
        services_df.withColumn("id_layanan", _service_id(key_digits))
    )


def build_dimensions(
    sales: DataFrame, key_digits: int = DEFAULT_KEY_DIGITS
) -> list[DataFrame]:
    """Return the date, customer and service dimensions, in that order."""
    return [
        build_dim_date(sales),
        build_dim_customer(sales, key_digits),
        build_dim_service(sales, key_digits),
    ]


def number_sales(
    sales: DataFrame, order: Sequence[str] = ("row_id",), block: Column | None = None
) -> DataFrame:
    """Add ``urutan``, the sequence number per customer and day, and the derived ``id_transaksi``.

    ``order`` defines the sheet's row order; ``block`` splits it into bounded, consecutive ranges.
    """
    block = row_block() if block is None else block
    return _with_transaction_id(
        add_occurrence_number(sales, SALE_KEYS, order, block, "urutan")
    )


def build_fact_sales(
    numbered_df: DataFrame, key_digits: int = DEFAULT_KEY_DIGITS
) -> DataFrame:
    """Build the fact table with one row per numbered sale, keeping its measures as entered.

    Dimension keys are derived from the sale's own columns, avoiding two joins on the largest table.
    """
    return FACT_SALES.conform(_with_dimension_keys(numbered_df, key_digits))


def fact_preview(sales: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first facts by date, customer name and sheet order, with their ``position``.

    The preview includes every earlier sale for the same customer and day, so sequence numbers can
    be computed without the rest of the ledger.
    """
    order = [*SALE_KEYS, "row_id"]
    preview_df = sales.orderBy(*order).limit(num_rows)
    preview_df = preview_df.withColumns(
        {
            "position": F.row_number().over(Window.orderBy(*order)).cast("bigint"),
            "urutan": F.row_number().over(
                Window.partitionBy(*SALE_KEYS).orderBy("row_id")
            )
            - 1,
        }
    )
    facts_df = _with_dimension_keys(
        _with_transaction_id(preview_df), DEFAULT_KEY_DIGITS
    )
    return facts_df.select("position", *FACT_SALES.columns)


def with_stored_keys(
    sales: DataFrame, customers_df: DataFrame, services_df: DataFrame
) -> DataFrame:
    """Look up each sale's surrogate keys in the stored dimensions; unmatched keys are null."""
    sales = join_null_safe(sales, customers_df, DIM_CUSTOMER.key)
    return join_null_safe(sales, services_df, DIM_SERVICE.key)


def _with_transaction_id(numbered_df: DataFrame) -> DataFrame:
    key_columns = map(F.col, ("tanggal", "nama_pelanggan", "jenis_layanan", "urutan"))
    return numbered_df.withColumn("id_transaksi", transaction_key(*key_columns))


def _with_dimension_keys(sales: DataFrame, key_digits: int) -> DataFrame:
    return sales.withColumns(
        {
            "id_waktu": date_key(F.col("tanggal")),
            "id_pelanggan": _customer_id(key_digits),
            "id_layanan": _service_id(key_digits),
        }
    )


def _customer_id(key_digits: int) -> Column:
    return customer_key(F.col("nama_pelanggan"), F.col("jenis_pelanggan"), key_digits)


def _service_id(key_digits: int) -> Column:
    return service_key(F.col("jenis_layanan"), key_digits)
