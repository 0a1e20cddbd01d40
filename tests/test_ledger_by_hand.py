"""Check the ledger queries against hand-computed results for eleven synthetic rows."""

from datetime import date, datetime
from hashlib import md5

import pytest

from depotmart import tables
from depotmart.queries.index import QUERIES
from tests.builders import write_data_folder, make_sale
from tests.support import collect_sorted_rows

SARI = {"nama_pelanggan": "Sari", "jenis_pelanggan": "Warung"}
LATE_ENTRY_TIME = datetime(2025, 1, 9)
LEDGER = [
    make_sale(1, no_nota="N1"),
    make_sale(2, no_nota="N1"),
    make_sale(
        3,
        no_nota=" N1",
        nama_pelanggan="budi ",
        tanggal="3/1/25",
        entered_at=LATE_ENTRY_TIME,
    ),
    make_sale(4, tanggal=None),
    make_sale(5, tanggal="31/02/25", total_laba="Rp -"),
    make_sale(6, jumlah_galon="dua"),
    make_sale(7, tanggal="02/01/25", jenis_pelanggan="Warung"),
    make_sale(8, harga_satuan="Rp50.000", total_modal=None, **SARI),
    make_sale(9, tanggal="30/12/68", **SARI),
    make_sale(10, nama_pelanggan="a_b", jenis_pelanggan="c"),
    make_sale(11, nama_pelanggan="a", jenis_pelanggan="b_c"),
]
JANUARY_3 = date(2025, 1, 3)


def digest(text: str, digits: int = 32) -> str:
    return md5(text.encode()).hexdigest()[:digits]


EXPECTED = {
    "ledger_rejects": [
        (2, "repeat", 1, []),
        (4, "null_key", None, ["tanggal"]),
        (5, "bad_date", None, ["tanggal", "total_laba"]),
        (6, "bad_quantity", None, ["jumlah_galon"]),
    ],
    "ledger_parse_dates": [
        ("02/01/25", date(2025, 1, 2), 20250102, 1),
        ("03/01/25", JANUARY_3, 20250103, 6),
        ("3/1/25", JANUARY_3, 20250103, 1),
        ("30/12/68", date(2068, 12, 30), 20681230, 1),
        ("31/02/25", None, None, 1),
    ],
    "ledger_parse_amounts": [
        ("harga_satuan", "Rp5.000", 5000, "ok", 10),
        ("harga_satuan", "Rp50.000", 50000, "ok", 1),
        ("total_laba", "Rp -", None, "bad", 1),
        ("total_laba", "Rp6.000", 6000, "ok", 10),
        ("total_modal", "", 0, "blank", 1),
        ("total_modal", "Rp4.000", 4000, "ok", 10),
        ("total_pendapatan", "Rp10.000", 10000, "ok", 11),
    ],
    "ledger_hidden_duplicates": [(1, "N1", [1, 3], 2, 10000)],
    "ledger_amount_mismatches": [(8, JANUARY_3, 10000 - 2 * 50000, 6000 - 10000)],
    "ledger_price_outliers": [(8, JANUARY_3, "isi ulang", 50000, 5000)],
    "ledger_suspect_dates": [(9, date(2068, 12, 30), JANUARY_3, date(2024, 12, 30), 2)],
    "late_entry_restatement": [
        (date(2025, 1, 5), 12, 1, 2, 4),
        (date(2068, 12, 30), 2, 0, 0, 0),
    ],
    "stage_row_counts": [
        ("dim_layanan", 1),
        ("dim_pelanggan", 5),
        ("dim_waktu", 3),
        ("extracted", 11),
        ("fact_penjualan", 7),
        ("quarantined", 2),
        ("validated", 9),
        ("with_keys", 10),
    ],
    "customer_spellings": [
        ("a", 1, 1, "a"),
        ("a_b", 1, 1, "a_b"),
        ("budi", 7, 2, "Budi"),
        ("sari", 2, 1, "Sari"),
    ],
    "customer_key_collisions": [
        (
            name,
            customer_type,
            f"PLG_{digest('a_b_c', 8)}",
            2,
            1,
            f"PLG_{digest('a_b_c')}",
            True,
        )
        for name, customer_type in (("a", "b_c"), ("a_b", "c"))
    ],
    "customer_type_changes": [
        (1, "budi", JANUARY_3, "warung", "rumah tangga")
        + (f"PLG_{digest('budi_warung', 8)}", f"PLG_{digest('budi_rumah tangga', 8)}")
    ],
    "stored_key_lookup": [(8, 20250103, "P1", "L1", 2), (9, 20681230, "P1", "L1", 2)],
    "sheet_header_map": [
        (1, 1, "Tanggal", "tanggal", "used"),
        (1, 2, "Modal", "total_modal", "used"),
        (1, 3, "Total Modal", "total_modal", "shadowed"),
        (1, 4, "", None, "extra"),
        (1, 5, "laba", None, "extra"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    header = '\N{BOM}\n Tanggal ,"Modal",Total Modal,,laba\r\n'
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("ledger"),
        ledger_rows=(tables.LEDGER, LEDGER),
        sheet_exports=(tables.EXPORTS, [(1, "gerai", header), (2, "gerai", None)]),
        mart_pelanggan=(
            tables.DIM_CUSTOMER,
            [("P1", "sari", "warung"), ("P1", "Budi", "warung")],
        ),
        mart_layanan=(tables.DIM_SERVICE, [("L1", "isi ulang")]),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert collect_sorted_rows(QUERIES[name](spark, folder)) == EXPECTED[name]


def test_fact_preview_is_sorted_by_date_name_and_sheet_order(spark, folder):
    sales = [(2, "budi", 0), (3, "a", 0), (3, "a_b", 0), (3, "budi", 0), (3, "budi", 1)]
    assert collect_sorted_rows(
        QUERIES["fact_preview"](spark, folder), "position", "id_transaksi"
    ) == [
        (
            position,
            digest(f"2025-01-0{day} 00:00:00_{name}_isi ulang_{sequence_number}"),
        )
        for position, (day, name, sequence_number) in enumerate(sales, start=1)
    ]
