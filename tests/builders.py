"""Builders for small test inputs. All customers and sales are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from depotmart.sources.sheet_folder import build_export_path
from depotmart.tables import EDITS, FACT_SALES, LEDGER

DEFAULT_SALE = {
    "tanggal": "03/01/25",
    "nama_pelanggan": "Budi",
    "jenis_pelanggan": "Rumah Tangga",
    "jenis_layanan": "Isi Ulang",
    "jumlah_galon": "2",
    "liter_terpakai": "38",
    "harga_satuan": "Rp5.000",
    "total_pendapatan": "Rp10.000",
    "total_modal": "Rp4.000",
    "total_laba": "Rp6.000",
    "no_nota": "",
    "catatan": None,
}
CSV_HEADER = (
    "Tanggal,Nama Pelanggan,Jenis Pelanggan,Jenis Layanan,Jumlah Galon,Stok Terpakai (Liter),"
    "Harga Satuan,Pembayaran,Modal,Laba"
)
FIRST_SUNDAY = date(2018, 1, 7)
WEEK_SCHEMA = (
    "series string, ds date, y double, is_libur bigint, is_buka bigint, is_weekend bigint, "
    "lag_1 double"
)


def make_sale(row_id: int, **cells) -> dict:
    return {
        "row_id": row_id,
        "entered_at": datetime(2025, 1, 3),
        **DEFAULT_SALE,
        **cells,
    }


def noise(seed: int, size: int = 4000) -> str:
    """Return random text that compresses poorly, so shuffling it shows up in the shuffle size."""
    return random.Random(seed).randbytes(size // 2).hex()


def make_edit(
    edit_id: int, row_id: int, day: int = 1, deleted: bool = False, **cells
) -> dict:
    edited_at = datetime(2025, 2, day)
    return {
        **make_sale(row_id, **cells),
        "edit_id": edit_id,
        "edited_at": edited_at,
        "is_deleted": deleted,
    }


def make_fact(key: str, day: int, gallons: int | None = 1, **columns) -> dict:
    values = key, day, "customer", "service", gallons, 19.0, 5000, 5000, 2000, 3000
    return {**dict(zip(FACT_SALES.columns, values)), **columns}


def make_df(spark, table, *rows):
    values = [tuple(row[name] for name in table.columns) for row in rows]
    return spark.createDataFrame(values, table.ddl).coalesce(1).checkpoint()


def write_data_folder(spark, folder, **datasets) -> str:
    """Write each named (table, rows) pair to the folder as Parquet. Rows may be dicts or tuples."""
    for name, (table, rows) in datasets.items():
        rows = (
            row if isinstance(row, dict) else dict(zip(table.columns, row))
            for row in rows
        )
        make_df(spark, table, *rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def make_date_rows(*date_keys: int) -> list[tuple]:
    dates = ((key, datetime.strptime(str(key), "%Y%m%d").date()) for key in date_keys)
    return [(key, d, d.day, f"{d:%A}", d.month, f"{d:%B}", d.year) for key, d in dates]


def make_ledger_df(spark, *rows):
    return make_df(spark, LEDGER, *rows)


def make_edits_df(spark, *rows):
    return make_df(spark, EDITS, *rows)


def record(day: str = "03/01/25", name: str = "Budi", gallons: int | str = 2) -> str:
    return f"{day},{name},Warung,Antar,{gallons},38,Rp5.000,Rp10.000,Rp4.000,Rp6.000"


def sheet(*records: str, header: str = CSV_HEADER) -> str:
    return "\n".join([header, *records])


def write_export(folder, file_id, name, text):
    path = folder / build_export_path(file_id, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_sample_ledger() -> list[dict]:
    """Return nine rows: two have null keys, one is an exact duplicate, one a duplicate after cleaning."""
    delivery = {"jenis_layanan": "Antar", "harga_satuan": "Rp6.000"}
    sari_delivery = {"nama_pelanggan": "Sari", **delivery}
    return [
        make_sale(1),
        make_sale(2, nama_pelanggan=" BUDI ", jumlah_galon="1", **delivery),
        make_sale(3),
        make_sale(4, tanggal="3/1/25", nama_pelanggan="budi"),
        make_sale(
            5,
            tanggal="05/01/25",
            jenis_pelanggan="",
            jumlah_galon="3",
            total_modal="",
            **sari_delivery,
        ),
        make_sale(
            6,
            tanggal="06/01/25",
            jenis_pelanggan="Warung",
            jumlah_galon="4",
            **sari_delivery,
        ),
        make_sale(7, tanggal=None),
        make_sale(8, nama_pelanggan=None),
        make_sale(9, tanggal="21/01/25", jumlah_galon="5", total_modal=None),
    ]


def weeks(name: str | None, demand, closed_days=None) -> list[tuple]:
    """Build the weekly rows of one series from its demand and closed-day counts."""
    closed_days = closed_days or [0] * len(demand)
    return [
        (
            name,
            FIRST_SUNDAY + timedelta(weeks=week),
            float(y),
            n_closed,
            7 - n_closed,
            2,
            float(lag),
        )
        for week, (y, lag, n_closed) in enumerate(
            zip(demand, [0, *demand], closed_days)
        )
    ]


def from_a_sunday(rows: list[tuple]) -> list[tuple]:
    """Reduce the first week to a single Sunday, so the day-count regressors are not constant."""
    return [(*rows[0][:4], 1, 1, rows[0][6]), *rows[1:]]


def planted(trend=lambda t: 4 + 0.5 * t, length=260, noise=0.02, seed=1) -> list[float]:
    """Generate demand whose log1p is a trend times yearly seasonality, plus Gaussian noise."""
    rng = random.Random(seed)
    first_day = (FIRST_SUNDAY - date(1970, 1, 1)).days
    seasonality = [
        1 + 0.05 * math.sin(math.tau * (first_day + 7 * w) / 365.25)
        for w in range(length)
    ]
    log_demand = [
        trend(w / (length - 1)) * factor + rng.gauss(0, noise)
        for w, factor in enumerate(seasonality)
    ]
    return [math.expm1(value) for value in log_demand]
