"""Data quality audits for the ledger, covering errors that fail a load and ones it would miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.functions.dates import week_end
from depotmart.functions.keys import date_key
from depotmart.functions.numeric import sum_or_zero
from depotmart.functions.parsing import parse_currency, parse_day_first_date
from depotmart.functions.text import null_to_blank, strip
from depotmart.operators import ledger
from depotmart.operators.edits import raw_id_scope, filter_by_scopes
from depotmart.operators.frames import alias_columns
from depotmart.operators.skew import join_null_safe
from depotmart.sources.scratch import ScratchSpace
from depotmart.tables import MONEY_COLUMNS, REQUIRED_COLUMNS


def profile_date_values(raw: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date (null if invalid) and row count."""
    value_counts = (
        raw.filter("tanggal IS NOT NULL")
        .groupBy(F.col("tanggal").alias("date_text"))
        .count()
    )
    return value_counts.withColumn(
        "tanggal", parse_day_first_date(F.col("date_text"))
    ).select(
        "date_text",
        "tanggal",
        date_key(F.col("tanggal")).alias("id_waktu"),
        F.col("count").alias("row_count"),
    )


def profile_money_values(raw: DataFrame) -> DataFrame:
    """Return each money column's distinct strings, parsed and labelled ``ok``, ``blank`` or ``bad``."""
    text = F.col("money_text")
    outcome = (
        F.when(F.isnull("amount"), "bad")
        .when(text.rlike("[0-9]"), "ok")
        .otherwise("blank")
    )
    return (
        raw.unpivot([], list(MONEY_COLUMNS), "column_name", "money_text")
        .groupBy("column_name", null_to_blank(text).alias("money_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("amount", parse_currency(text))
        .select(
            "column_name", "money_text", "amount", outcome.alias("outcome"), "row_count"
        )
    )


def find_hidden_duplicates(raw: DataFrame) -> DataFrame:
    """Find groups of sales that share a receipt number and are identical after normalisation.

    ``extra_gallons`` and ``extra_revenue`` are the amounts by which the duplicates inflate totals.
    Each group's ids are collected into one row, which stays small because exact duplicates are
    removed first. A preliminary count limits the full comparison to rows whose receipt number,
    date and name occur more than once.
    """
    receipts = raw.filter(strip(F.col("no_nota")) != "")
    receipt_scope = F.xxhash64(strip(F.col("no_nota")), raw_id_scope())
    duplicate_scopes = (
        receipts.groupBy(receipt_scope.alias("scope"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    candidates = filter_by_scopes(
        receipts, receipt_scope, ScratchSpace(raw.sparkSession).stage(duplicate_scopes)
    )
    sales = ledger.parse_columns(ledger.validate_ledger(candidates))
    duplicate_count = F.count("*") - 1
    return (
        sales.filter(ledger.is_readable())
        .groupBy(strip(F.col("no_nota")).alias("no_nota"), *REQUIRED_COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
            F.try_multiply(duplicate_count, "jumlah_galon").alias("extra_gallons"),
            F.try_multiply(duplicate_count, "total_pendapatan").alias("extra_revenue"),
        )
        .filter(F.size("row_ids") > 1)
        .select("first_row_id", "no_nota", "row_ids", "extra_gallons", "extra_revenue")
    )


def find_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Find sales where revenue is not gallons times price, or profit is not revenue minus cost.

    Differences are computed with 38-digit precision and reported as null if they overflow a bigint.
    """
    gallons, price, revenue, cost, profit = (
        F.col(name).cast("decimal(19,0)") for name in ("jumlah_galon", *MONEY_COLUMNS)
    )
    differences = sales.select(
        "row_id",
        "tanggal",
        (revenue - gallons * price).try_cast("bigint").alias("revenue_gap"),
        (profit - (revenue - cost)).try_cast("bigint").alias("profit_gap"),
    )
    return differences.filter("NOT (revenue_gap <=> 0 AND profit_gap <=> 0)")


def find_price_outliers(sales: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find sales priced over ``factor`` times above or below their service's usual monthly price.

    The usual price is the mode of the positive prices, taking the lowest on a tie. This catches
    blank prices, missing or extra zeros, and decimal separators parsed as thousands separators.
    Scans ``sales`` twice.
    """
    group_keys = ["jenis_layanan", "month"]
    price = F.col("harga_satuan")
    sales = sales.withColumn("month", F.trunc("tanggal", "month"))
    modal_prices = (
        sales.filter(price > 0)
        .groupBy(*group_keys, price)
        .count()
        .groupBy(group_keys)
        .agg(F.min_by(price, F.struct(-F.col("count"), price)).alias("usual_price"))
    )
    return (
        join_null_safe(sales, modal_prices, group_keys, how="inner")
        .filter(~(price / F.col("usual_price")).between(1 / factor, factor))
        .select("row_id", "tanggal", "jenis_layanan", price, "usual_price")
    )


def find_suspect_dates(raw: DataFrame, max_delay_days: int = 365) -> DataFrame:
    """Find sales dated after their entry date, or more than ``max_delay_days`` before it.

    These dates load without error, and one mistyped year can pad a demand series with decades of
    empty weeks. ``likely_date`` is the latest date with the same day and month on or before the
    entry date.
    """
    year_offset = F.year("entry_date") - F.year("tanggal")
    this_year, last_year = (
        F.add_months("tanggal", (year_offset - years_back) * 12)
        for years_back in (0, 1)
    )
    likely_date = F.when(this_year <= F.col("entry_date"), this_year).otherwise(
        last_year
    )
    return (
        _sales_with_entry_date(raw)
        .filter(~F.datediff("entry_date", "tanggal").between(0, max_delay_days))
        .select(
            "row_id",
            "tanggal",
            "entry_date",
            likely_date.alias("likely_date"),
            "jumlah_galon",
        )
    )


def summarize_late_entries(raw: DataFrame) -> DataFrame:
    """Summarise, per sales week, the rows and gallons entered after the week ended."""
    sales = _sales_with_entry_date(raw).withColumn("ds", week_end(F.col("tanggal")))
    delay = F.greatest(F.datediff("entry_date", "ds"), F.lit(0))
    return sales.groupBy("ds").agg(
        sum_or_zero("jumlah_galon").alias("gallons"),
        F.count_if(delay > 0).alias("late_rows"),
        sum_or_zero(F.when(delay > 0, F.col("jumlah_galon"))).alias("late_gallons"),
        F.max(delay).cast("bigint").alias("days_to_settle"),
    )


def entry_quality(raw: DataFrame) -> DataFrame:
    """Count rows per entry date that lack keys or would fail a strict load. Supports streaming."""
    parsed = ledger.parse_columns(raw.withColumn("keyed", ledger.has_required_keys()))
    has_keys = F.col("keyed")
    counts = {
        "row_count": F.count("*"),
        "null_key": F.count_if(~has_keys),
        **{
            error: F.count_if(has_keys & condition)
            for error, condition in ledger.build_error_conditions().items()
        },
        "readable": F.count_if(has_keys & ledger.is_readable()),
    }
    return parsed.groupBy(F.col("entered_at").cast("date").alias("entry_date")).agg(
        *alias_columns(counts)
    )


def _sales_with_entry_date(raw: DataFrame) -> DataFrame:
    """Return the cleaned sales, each with the entry date of its first occurrence."""
    first_entry_date = F.min_by(F.col("entered_at").cast("date"), "row_id")
    deduplicated = (
        ledger.drop_null_keys(raw)
        .groupBy(ledger.get_data_columns(raw))
        .agg(F.min("row_id").alias("row_id"), first_entry_date.alias("entry_date"))
    )
    return ledger.parse_columns(deduplicated).filter(ledger.is_readable())
