"""Edge-case test tables. All data, including the corrupt text, is synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from depotmart import tables
from depotmart.tables import (
    DATA_COLUMNS,
    MONEY_COLUMNS,
    REQUIRED_COLUMNS,
    SHEET_HEADERS,
)

_VALID_VALUES = {
    "tanggal": [
        "9/4/24",
        "09/04/24",
        "14/04/24",
        "29/2/24",
        "01/01/69",
        "31/12/68",
        "5/1/25",
    ],
    # The short keys of the last two names collide when the customer type is blank.
    "nama_pelanggan": [
        "Umum",
        "\xa0UMUM\n",
        "",
        "Caf\xe9",
        'a "b", c',
        "a_b",
        "c21772",
        "c71485",
    ],
    "jenis_pelanggan": ["", " ", "Warung", "\x1cwarung\x85", "unknown"],
    "jenis_layanan": ["Antar", "antar\t", "", "Isi  Ulang", "baris\r\nbaru"],
    "jumlah_galon": ["1", "+2", " -3 ", "0", "007", "\xa04"],
    "liter_terpakai": ["19", "9.5", " -0.25\t", "+38.0"],
    **dict.fromkeys(
        MONEY_COLUMNS,
        ["Rp6.000", "RP 6,000", "", "rp", "-Rp1.500", "Rp -1.5\xa0", "rp+7"],
    ),
    "no_nota": ["", " 01 ", "01", "A"],
    "catatan": ["", "x" * 3000, '"', "\\"],
}
_INVALID_VALUES = {
    "tanggal": ["31/02/24", "9/4/2024", "9/4/24\n", " 9/4/24", "", "0/4/24"],
    "jumlah_galon": ["dua", "1.0", "1e3", "", str(2**63), "1\x00"],
    "liter_terpakai": ["NaN", "1,5", ".5", "5.", "1d", f"{2**63}.5"],
    **dict.fromkeys(
        MONEY_COLUMNS,
        ["Rp -", "-Rp 1.000", "12 000", "r.p5", "rrpp5", "1_000", "9" * 20],
    ),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_START_MONDAY = date(2021, 1, 4)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    ledger = _generate_ledger(rng)
    datasets = {
        "ledger_rows": (tables.LEDGER, ledger),
        "ledger_edits": (tables.EDITS, _generate_edits(rng, ledger)),
        "sheet_exports": (tables.EXPORTS, _generate_exports(rng)),
        "mart_waktu": (tables.DIM_DATE, _generate_dates()),
        "mart_pelanggan": (
            tables.DIM_CUSTOMER,
            _build_dimension_rows(tables.DIM_CUSTOMER, _CUSTOMERS),
        ),
        "mart_layanan": (
            tables.DIM_SERVICE,
            _build_dimension_rows(tables.DIM_SERVICE, _SERVICES),
        ),
        "mart_penjualan": (tables.FACT_SALES, _generate_facts(rng)),
        "saved_models": (tables.SAVED_MODELS, _generate_models(rng)),
        "route_sales": (tables.ROUTE_SALES, _generate_route_sales()),
    }
    for name, (table, rows) in datasets.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _generate_cells(rng, invalid_rate: float, null_rate: float) -> dict:
    def generate_cell(column):
        if column in _INVALID_VALUES and rng.random() < invalid_rate:
            return rng.choice(_INVALID_VALUES[column])
        return None if rng.random() < null_rate else rng.choice(_VALID_VALUES[column])

    return {column: generate_cell(column) for column in DATA_COLUMNS}


def _generate_ledger(rng) -> list[dict]:
    rows = [_generate_cells(rng, 0.04, 0.04) for _ in range(300)]
    rows += rng.choices(rows, k=60)
    rows += [
        {**row, "jenis_layanan": f"{row['jenis_layanan']} "}
        for row in rng.sample(rows, 40)
    ]
    rows.append(
        {**_generate_cells(rng, 0, 0), "jumlah_galon": "4", "harga_satuan": str(2**62)}
    )
    rows.append(
        {
            **_generate_cells(rng, 0, 0),
            "total_modal": str(-(2**63)),
            "total_laba": str(2**63 - 1),
        }
    )
    rows.append(
        {
            **_generate_cells(rng, 0, 0),
            "nama_pelanggan": "a",
            "jenis_pelanggan": "b_warung",
        }
    )
    row_ids = rng.sample(range(-(10**7), 10**12), len(rows))
    start = datetime(2024, 4, 9)
    return [
        {
            "row_id": row_id,
            "entered_at": start + timedelta(hours=rng.randrange(9000)),
            **row,
        }
        for row_id, row in zip(row_ids, rows)
    ]


def _generate_edits(rng, ledger) -> list[dict]:
    target_ids = [row["row_id"] for row in rng.sample(ledger, 40)] + [1, 2, 3, 4]
    edits = [
        {
            **(
                rng.choice(ledger)
                if rng.random() < 0.4
                else _generate_cells(rng, 0.03, 0.03)
            ),
            "edit_id": edit_id,
            "row_id": rng.choice(target_ids),
            "edited_at": datetime(2025, 1, rng.randint(1, 3)),
            "is_deleted": rng.random() < 0.3,
        }
        for edit_id in range(90)
    ]
    return edits + rng.sample(edits, 10)


def _generate_exports(rng) -> list[dict]:
    aliases = {
        name: [h for h, column in SHEET_HEADERS.items() if column == name]
        for name in REQUIRED_COLUMNS
    }

    def generate_csv() -> str:
        columns = [
            *REQUIRED_COLUMNS,
            *rng.sample(["total_modal", "no_nota", "catatan"], rng.randint(0, 3)),
        ]
        rng.shuffle(columns)
        if rng.random() < 0.15:
            columns.pop()
        columns.append("catatan")
        header_options = [aliases.get(column, ["", "tanggal"]) for column in columns]
        header = [
            rng.choice(options) + rng.choice(" \xa0") for options in header_options
        ]
        records = [_generate_cells(rng, 0.005, 0) for _ in range(rng.randint(0, 6))]
        records = [
            [record[c] for c in columns[:-1]] for record in records + records[:2]
        ]
        records = [
            record + rng.choice([[], [""], ["", "beyond"], ["note"]])
            for record in records
        ]
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, lineterminator=line_ending).writerows([[], header, *records])
        return rng.choice(["", "\N{BOM}"]) + buffer.getvalue().rstrip(
            rng.choice(["", "\r\n"])
        )

    csv_texts = [
        None,
        "",
        "\N{BOM}",
        "\r\n\n",
        '""\n""',
        "a;b\n1;2",
        *(generate_csv() for _ in range(34)),
    ]
    rng.shuffle(csv_texts)
    file_names = [
        "gerai 1/buku.csv",
        "../_a%20b+c@d=*:?",
        "",
        "\xe9" * 300,
        *"abcdefghijkl",
    ]
    return [
        {"file_id": 700 * i, "file_name": rng.choice(file_names), "csv_text": text}
        for i, text in enumerate(csv_texts, start=-2)
    ]


_CUSTOMERS = [
    ("regular", "umum", "unknown"),
    ("regular", "", "warung"),
    ("sparse", "a_b", "warung"),
    ("returns", "Umum", "warung"),
    ("no facts", "c21772", "unknown"),
]
_SERVICES = [("s1", "antar"), ("s1", "(all)"), ("s2", "")]


def _build_dimension_rows(table, rows) -> list[dict]:
    return [dict(zip(table.columns, row)) for row in rows]


def _build_date_row(offset: int) -> dict:
    day = _START_MONDAY + timedelta(offset)
    values = (
        int(f"{day:%Y%m%d}"),
        day,
        day.day,
        f"{day:%A}",
        day.month,
        f"{day:%B}",
        day.year,
    )
    return dict(zip(tables.DIM_DATE.columns, values))


def _generate_dates() -> list[dict]:
    duplicate_date = {**_build_date_row(30), "id_waktu": 30}
    ledger_date = {
        **_build_date_row((date(2024, 4, 9) - _START_MONDAY).days),
        "id_waktu": 9,
    }
    return [
        *(_build_date_row(offset) for offset in range(560) if offset % 50 != 49),
        duplicate_date,
        ledger_date,
    ]


def _generate_facts(rng) -> list[dict]:
    sales_by_customer = {
        "regular": [
            (rng.randrange(560), rng.choice([1, 2, 5, None])) for _ in range(300)
        ],
        "sparse": [(5, 1), (90, 1), (300, 1)],
        "returns": [(0, 3), (8, -1), (9, 0), (20, 2), (20, -2), (37, -1)],
        "one day": [(6, 4)],
        "constant": [(week * 7 + 2, 3) for week in range(6)],
        "only nulls": [(1, None), (19, None)],
        "undated": [(49, 2)],
    }
    facts = [
        {
            "id_transaksi": f"t{rng.randrange(3000)}",
            "id_waktu": _build_date_row(offset)["id_waktu"],
            "id_pelanggan": customer,
            "id_layanan": (
                "idle" if customer == "only nulls" else rng.choice(["s1", "s2", "s3"])
            ),
            "jumlah_galon": gallons,
            "liter_terpakai": rng.choice([19.0, 9.5, 38.0, None, math.nan, math.inf]),
            **{name: rng.randrange(-500, 9000) for name in MONEY_COLUMNS},
        }
        for customer, sales in sales_by_customer.items()
        for offset, gallons in sales
    ]
    return [*facts, *facts[:25], {**facts[0], "id_waktu": 30}]


def _generate_route_sales() -> list[dict]:
    """Generate one customer whose demand peaks after ten weeks and one with a single null sale."""
    sales = [("peaks", 7 * week, 60 - 5 * abs(week - 10)) for week in range(21)]
    sales.append(("once", 0, None))
    return [
        dict(
            zip(
                tables.ROUTE_SALES.columns,
                (sale_id, _build_date_row(offset)["id_waktu"], customer, gallons),
            )
        )
        for sale_id, (customer, offset, gallons) in enumerate(sales)
    ]


def _generate_models(rng) -> list[dict]:
    def make_model(customer, n_changepoints=3, **overrides) -> dict:
        return {
            "id_pelanggan": customer,
            "first_week": _START_MONDAY + timedelta(13),
            "span_days": 14,
            **{"y_scale": 2.0, "k": 0.001, "m": 0.5, "sigma": 0.1},
            "changepoints": [rng.random() for _ in range(n_changepoints)],
            "delta": [
                rng.choice([0, rng.gauss(0, 0.002)]) for _ in range(n_changepoints)
            ],
            "beta": [rng.gauss(0, 0.03) for _ in range(24)],
            **{"reg_mean": [5.0, 2.0, 2.0, 3.0], "reg_std": [1.5, 1.5, 1.0, 4.0]},
            **overrides,
        }

    models = [
        make_model("regular", n_changepoints=0),
        make_model("regular", n_changepoints=40),
        make_model("regular", sigma=math.nan),
        make_model("returns"),
        make_model("sparse", k=30.0),
        make_model("constant", beta=[0.0] * 23 + [3.0], span_days=700),
        make_model("one day", y_scale=None, beta=None),
        make_model("one day", beta=[None] * 24),
        make_model("one day", reg_std=[1.0, 0.0, 1.0, 1.0]),
        make_model("only nulls", delta=[0.1]),
        make_model("only nulls", span_days=0),
        make_model("only nulls", reg_mean=[]),
        make_model("no facts"),
    ]
    return [{"model_id": model_id, **row} for model_id, row in enumerate(models)]
