"""From the hand-typed ledger to typed sales rows, and an account of what falls out on the way.

A ledger has a unique ``row_id`` giving sheet order, the ten required cells as text, optionally
``entered_at``, and any number of extra cells.
"""

from collections.abc import Iterable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.functions.keys import row_digest
from depotmart.functions.parsing import (
    parse_currency,
    parse_day_first_date,
    parse_decimal,
    parse_integer,
)
from depotmart.functions.text import blank_to_default, normalize_text
from depotmart.operators.frames import with_columns_no_pushdown, alias_columns
from depotmart.operators.sieve import split_duplicate_candidates
from depotmart.operators.skew import join_null_safe
from depotmart.tables import (
    LABEL_COLUMNS,
    MONEY_COLUMNS,
    QUANTITY_COLUMNS,
    REQUIRED_COLUMNS,
    SALE_KEYS,
)

# The kinds of unreadable cell, in the order in which they are reported.
COLUMNS_BY_ERROR = {
    "bad_date": ("tanggal",),
    "bad_money": MONEY_COLUMNS,
    "bad_quantity": QUANTITY_COLUMNS,
}
_PARSED_COLUMNS = [name for name in REQUIRED_COLUMNS if name not in LABEL_COLUMNS]


def get_data_columns(ledger: DataFrame) -> list[str]:
    """Every column that was typed into the sheet, extras included."""
    return [name for name in ledger.columns if name not in ("row_id", "entered_at")]


def has_required_keys() -> Column:
    """Whether a raw row has a date and a customer name. A blank cell is not a missing one."""
    return ~_any_null(SALE_KEYS)


def drop_null_keys(ledger: DataFrame) -> DataFrame:
    """Drop raw rows without a date or a customer name."""
    return ledger.filter(has_required_keys())


def dedup_rows(
    rows: DataFrame, order: str = "row_id", *, rescan: bool = False
) -> DataFrame:
    """Collapse rows equal in all but ``order`` into the first one, counting them in ``copies``.

    With ``rescan``, the rows are read three times, and only likely repeats are shuffled whole.
    """
    cells = [name for name in rows.columns if name != order]
    if rescan:
        suspects, single = split_duplicate_candidates(rows, cells)
        return dedup_rows(suspects, order).unionByName(
            single.withColumn("copies", F.lit(1))
        )
    distinct = rows.groupBy(*cells).agg(
        F.min(order).alias(order), F.count("*").alias("copies")
    )
    return distinct.select(order, *cells, "copies")


def validate_ledger(ledger: DataFrame, *, rescan: bool = False) -> DataFrame:
    """Raw rows that have their keys, without exact repeats.

    Repeats are found before any cleaning, so ``Budi`` and ``budi`` are two sales.
    """
    return dedup_rows(drop_null_keys(ledger).drop("entered_at"), rescan=rescan)


def parse_columns(rows: DataFrame) -> DataFrame:
    """Normalise and type the ten required cells; an unreadable one becomes null.

    A row with such a cell is not ``readable`` and keeps its text in the struct ``raw``. The flag
    lets a pass over staged rows find the sales without reading all their values.
    """
    readers = _get_column_parsers(rows.sparkSession.sparkContext)
    typed = with_columns_no_pushdown(
        rows.withColumn("raw", F.struct(*REQUIRED_COLUMNS)), readers
    )
    typed = typed.withColumn("readable", ~_any_null(_PARSED_COLUMNS))
    return typed.withColumn("raw", F.when(~is_readable(), F.col("raw")))


def is_readable() -> Column:
    """Whether every cell of a typed row could be read."""
    return F.col("readable")


def build_error_conditions() -> dict[str, Column]:
    """For each kind of fault, whether a typed row has it."""
    return {fault: _any_null(columns) for fault, columns in COLUMNS_BY_ERROR.items()}


def select_valid_sales(typed: DataFrame) -> DataFrame:
    """The readable rows among typed ones, as ``row_id`` and the ten values."""
    return typed.filter(is_readable()).select("row_id", *REQUIRED_COLUMNS)


def select_invalid_rows(typed: DataFrame) -> DataFrame:
    """The other typed rows, back in their own words, with a ``reason`` and ``bad_columns``."""
    return typed.filter(~is_readable()).select(
        "row_id", *_build_error_columns(), "raw.*"
    )


def clean(ledger: DataFrame) -> DataFrame:
    """The sales of a ledger: validated, normalised and typed, without unreadable rows."""
    return select_valid_sales(parse_columns(validate_ledger(ledger)))


def parse_valid_rows(ledger: DataFrame) -> DataFrame:
    """Like ``clean`` but with repeats left in, which needs no shuffle. Enough for a dimension."""
    return select_valid_sales(parse_columns(drop_null_keys(ledger)))


def rejects(ledger: DataFrame) -> DataFrame:
    """Every raw row that ``clean`` leaves out, with its cells and the first reason that applies.

    A ``repeat`` names the row it copies in ``first_row_id``; other reasons name ``bad_columns``.
    Repeats are found from digests, so the cells themselves are shuffled once at most.
    """
    cells = get_data_columns(ledger)
    rows = ledger.select("row_id", *cells, row_digest(cells).alias("digest"))
    repeated = dedup_rows(rows.select("row_id", "digest")).filter("copies > 1")
    rows = join_null_safe(
        rows, repeated.selectExpr("digest", "row_id AS first_copy"), ["digest"]
    )
    as_typed = {"cells": F.struct(*cells), "null_keys": _null_column_names(SALE_KEYS)}
    typed = parse_columns(rows.withColumns(as_typed))
    keyless = F.size("null_keys") > 0
    repeat = ~keyless & (F.col("row_id") != F.col("first_copy"))
    reason, bad_columns = _build_error_columns()
    verdict = {
        "reason": F.when(keyless, "null_key").when(repeat, "repeat").otherwise(reason),
        "first_row_id": F.when(repeat, F.col("first_copy")),
        "bad_columns": F.when(keyless | repeat, F.col("null_keys")).otherwise(
            bad_columns
        ),
    }
    return typed.select("row_id", *alias_columns(verdict), "cells.*").filter(
        "reason IS NOT NULL"
    )


@lru_cache(maxsize=1)
def _get_column_parsers(context: SparkContext) -> dict[str, Column]:
    """Built once per context, since that takes several hundred calls to its JVM."""
    return {
        "tanggal": parse_day_first_date(F.col("tanggal")),
        "nama_pelanggan": normalize_text(F.col("nama_pelanggan")),
        "jenis_pelanggan": blank_to_default(normalize_text(F.col("jenis_pelanggan"))),
        "jenis_layanan": normalize_text(F.col("jenis_layanan")),
        "jumlah_galon": parse_integer(F.col("jumlah_galon")),
        "liter_terpakai": parse_decimal(F.col("liter_terpakai")),
        **{name: parse_currency(F.col(name)) for name in MONEY_COLUMNS},
    }


def _build_error_columns() -> list[Column]:
    reason = F.coalesce(
        *(F.when(found, fault) for fault, found in build_error_conditions().items())
    )
    return [
        reason.alias("reason"),
        _null_column_names(_PARSED_COLUMNS).alias("bad_columns"),
    ]


def _any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _null_column_names(columns: Iterable[str]) -> Column:
    return F.array_compact(F.array(*(F.when(F.isnull(name), name) for name in columns)))
