"""Ledger columns and the schema of every table that is read or written.

Column names are Indonesian, as on the sheets; the README has a glossary.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

LABEL_COLUMNS = ("nama_pelanggan", "jenis_pelanggan", "jenis_layanan")
QUANTITY_COLUMNS = ("jumlah_galon", "liter_terpakai")
MONEY_COLUMNS = ("harga_satuan", "total_pendapatan", "total_modal", "total_laba")
REQUIRED_COLUMNS = ("tanggal", *LABEL_COLUMNS, *QUANTITY_COLUMNS, *MONEY_COLUMNS)
DATA_COLUMNS = (*REQUIRED_COLUMNS, "no_nota", "catatan")

# A row missing either key is not a valid sale. Sale sequence numbers are partitioned by both.
SALE_KEYS = ("tanggal", "nama_pelanggan")

# Grouping keys of the standard demand series.
CUSTOMER_SERIES_KEYS = ["id_pelanggan"]
SERVICE_SERIES_KEYS = ["id_layanan"]

# Maps each accepted sheet header, including aliases, to its ledger column.
SHEET_HEADERS = {
    "Tanggal": "tanggal",
    "Nama Pelanggan": "nama_pelanggan",
    "Jenis Pelanggan": "jenis_pelanggan",
    "Jenis Layanan": "jenis_layanan",
    "Jumlah Galon": "jumlah_galon",
    "Stok Terpakai (Liter)": "liter_terpakai",
    "Harga Satuan": "harga_satuan",
    "Total Pembayaran": "total_pendapatan",
    "Pembayaran": "total_pendapatan",
    "Total Modal": "total_modal",
    "Modal": "total_modal",
    "Laba Total": "total_laba",
    "Laba": "total_laba",
}

# Additional headers of the main ledger. In outlet sheets they are treated as ordinary extra columns.
NOTE_HEADERS = {"No Nota": "no_nota", "Catatan": "catatan"}


@dataclass(frozen=True)
class Table:
    """A table definition: its name, ordered column types and storage layout.

    ``key`` is the merge key. ``period`` is a SQL expression for the numeric calendar period that
    the table is partitioned by; a table without one is unpartitioned. A log table that is looked up
    by key has a ``slot`` instead: a SQL expression for a hash bucket in a fixed range, which its
    files are sorted by.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    period: str | None = None
    slot: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns, in order, cast to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )


class StarSchema(NamedTuple):
    """The four tables of the data mart, in the order they are published."""

    dates: DataFrame
    customers: DataFrame
    services: DataFrame
    facts: DataFrame


_DATA_COLUMN_TYPES = dict.fromkeys(DATA_COLUMNS, "string")
_MEASURE_TYPES = {
    "jumlah_galon": "bigint",
    "liter_terpakai": "double",
    **dict.fromkeys(MONEY_COLUMNS, "bigint"),
}
_SALE_TYPES = {
    "tanggal": "date",
    **dict.fromkeys(LABEL_COLUMNS, "string"),
    **_MEASURE_TYPES,
}
_SALE_MONTH = "year(tanggal) * 100 + month(tanggal)"

# Raw input

LEDGER = Table(
    "ledger_rows",
    {"row_id": "bigint", "entered_at": "timestamp_ntz", **_DATA_COLUMN_TYPES},
)
EDITS = Table(
    "ledger_edits",
    {
        "edit_id": "bigint",
        "row_id": "bigint",
        "edited_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_DATA_COLUMN_TYPES,
    },
)
EXPORTS = Table(
    "sheet_exports", {"file_id": "bigint", "file_name": "string", "csv_text": "string"}
)
ROUTE_SALES = Table(
    "route_sales",
    {
        "sale_id": "bigint",
        "id_waktu": "bigint",
        "id_pelanggan": "string",
        "jumlah_galon": "bigint",
    },
)
EDITED_LEDGER = Table(
    "ledger_edited",
    {**LEDGER.types, **EDITS.types, "origin": "string"},
    key=("row_id",),
    period="year(entered_at) * 100 + month(entered_at)",
)

# Star schema. Dimensions merge on their natural keys because hashed surrogate keys can collide.

DIM_DATE = Table(
    "dim_waktu",
    {
        "id_waktu": "bigint",
        "tanggal": "date",
        "hari": "bigint",
        "nama_hari": "string",
        "bulan": "bigint",
        "nama_bulan": "string",
        "tahun": "bigint",
    },
    key=("tanggal",),
)
DIM_CUSTOMER = Table(
    "dim_pelanggan",
    {"id_pelanggan": "string", "nama_pelanggan": "string", "jenis_pelanggan": "string"},
    key=("nama_pelanggan", "jenis_pelanggan"),
)
DIM_SERVICE = Table(
    "dim_layanan",
    {"id_layanan": "string", "jenis_layanan": "string"},
    key=("jenis_layanan",),
)
FACT_SALES = Table(
    "fact_penjualan",
    {
        "id_transaksi": "string",
        "id_waktu": "bigint",
        "id_pelanggan": "string",
        "id_layanan": "string",
        **_MEASURE_TYPES,
    },
    key=("id_transaksi",),
    period="id_waktu DIV 100",
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_SERVICE)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
FACT_CHANGES = Table(
    "fact_changes",
    {
        "id_transaksi": "string",
        "change_kind": "string",
        **dict.fromkeys(("old", "new"), f"struct<{FACT_SALES.ddl}>"),
    },
)

# Quarantined and rejected records, and data quality check results

LEDGER_QUARANTINE = Table(
    "ledger_quarantine",
    {
        "row_id": "bigint",
        "reason": "string",
        "bad_columns": "array<string>",
        **dict.fromkeys(REQUIRED_COLUMNS, "string"),
    },
)
LEDGER_REJECTS = Table(
    "ledger_rejects",
    {
        "row_id": "bigint",
        "reason": "string",
        "first_row_id": "bigint",
        "bad_columns": "array<string>",
        **_DATA_COLUMN_TYPES,
    },
)
REJECTED_SHEETS = Table(
    "refused_sheets",
    {
        "file_id": "bigint",
        "file_name": "string",
        "verdict": "string",
        "record_count": "bigint",
        "missing_columns": "array<string>",
    },
)
FACT_QUARANTINE = Table("fact_quarantine", {**FACT_SALES.types, "reason": "string"})
LOAD_CHECKS = Table(
    "load_checks",
    {"check_name": "string", "violations": "bigint", "published": "boolean"},
)

# Models and forecasts

_FORECAST_TYPES = {
    "minggu": "date",
    **dict.fromkeys(
        ("forecast", "forecast_lower", "forecast_upper", "trend", "actual"), "double"
    ),
}
_MODEL_TYPES = {
    "first_week": "date",
    "span_days": "bigint",
    **dict.fromkeys(("y_scale", "k", "m", "sigma"), "double"),
    **dict.fromkeys(
        ("changepoints", "delta", "beta", "reg_mean", "reg_std"), "array<double>"
    ),
}
MODEL_COLUMNS = tuple(_MODEL_TYPES)

FORECAST = Table("forecast_result_weekly", _FORECAST_TYPES)
CUSTOMER_FORECAST = Table(
    "forecast_customer_weekly",
    {"id_pelanggan": "string", **_FORECAST_TYPES, "status": "string"},
)
SAVED_MODEL_FORECAST = Table(
    "forecast_saved_model_weekly", {"id_pelanggan": "string", **_FORECAST_TYPES}
)
FITTED_MODELS = Table(
    "customer_models",
    {"id_pelanggan": "string", "status": "string", "n_weeks": "bigint", **_MODEL_TYPES},
)
SAVED_MODELS = Table(
    "saved_models", {"model_id": "bigint", "id_pelanggan": "string", **_MODEL_TYPES}
)
MODEL_REFRESH = Table(
    "model_refresh",
    {
        "id_pelanggan": "string",
        "outcome": "string",
        "range_end": "date",
        "fit_rmse": "double",
    },
)

# Tables maintained by streaming jobs

DISTINCT_ROWS = Table("ledger_distinct", _DATA_COLUMN_TYPES)
DAILY_SALES = Table(
    "daily_sales",
    {
        "ds": "date",
        "jenis_layanan": "string",
        **dict.fromkeys(("sale_rows", "gallons", "revenue"), "bigint"),
    },
    key=("ds", "jenis_layanan"),
    period="year(ds)",
)
ENTRY_QUALITY = Table(
    "entry_quality",
    {
        "entry_date": "date",
        **dict.fromkeys(
            (
                "row_count",
                "null_key",
                "bad_date",
                "bad_money",
                "bad_quantity",
                "readable",
            ),
            "bigint",
        ),
    },
)
SERVICE_WEEKS = Table(
    "service_weeks",
    {
        "id_layanan": "string",
        "ds": "date",
        "y": "double",
        **dict.fromkeys(("is_libur", "is_buka", "is_weekend"), "bigint"),
        "lag_1": "double",
    },
)
EDITED_DEMAND = Table(
    "edited_demand", {"ds": "date", "sale_rows": "bigint", "gallons": "bigint"}
)
SHEET_SALES = Table(
    "sheet_sales",
    {"file_name": "string", "file_id": "bigint", "record_no": "bigint", **_SALE_TYPES},
    key=("file_name",),
    period=_SALE_MONTH,
)

# Log tables written per micro-batch, so that a replayed batch reads the same history

SALES_LOG = Table(
    "sales_log",
    {"row_id": "bigint", "digest": "binary", **_SALE_TYPES},
    period=_SALE_MONTH,
)
QUARANTINE_LOG = Table("quarantine_log", LEDGER_QUARANTINE.types)
EXPORT_LOG = Table("export_log", {**REJECTED_SHEETS.types, "months": "array<date>"})
_LOGGED_SALE_TYPES = {"digest": "binary", "ds": "date", "gallons": "bigint"}
ROW_VERSION_LOG = Table(
    "row_version_log",
    {
        "row_id": "bigint",
        "edited_at": "timestamp_ntz",
        "edit_id": "bigint",
        **_LOGGED_SALE_TYPES,
    },
    slot="pmod(xxhash64(row_id), 16384)",
)
SALE_COPY_LOG = Table(
    "sale_copy_log",
    {**_LOGGED_SALE_TYPES, "weight": "bigint"},
    slot="pmod(xxhash64(digest), 16384)",
)
DEMAND_CHANGE_LOG = Table("demand_change_log", EDITED_DEMAND.types)
