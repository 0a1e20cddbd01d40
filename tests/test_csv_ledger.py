"""Tests for reading a ledger from CSV files. The malformed quoting is synthetic and deliberate."""

import csv
import io
import random

import pytest

from depotmart import tables
from depotmart.errors import EmptyInputError, MalformedCsvError
from depotmart.operators import sheets
from depotmart.plans.load import load_star
from depotmart.session import configured
from depotmart.sources.ledger_source import read_ledger
from depotmart.sources.sheet_folder import read_exports
from tests.builders import CSV_HEADER, noise, record, sheet
from tests.support import collect_sorted_rows, shuffling_at_most

FULL_HEADER = f"{CSV_HEADER},No Nota,Catatan"


def read(spark, path, text: str):
    path.write_bytes(text.encode())
    return read_ledger(spark, str(path), "csv")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_fields_and_record_order_across_file_splits(spark, tmp_path, ending):
    rng = random.Random(1)
    field_lengths = [0, 0, 1, 3, 9]
    records = [
        [
            "".join(rng.choices('ab ,""\r\n\n\\\xe9', k=length))
            for length in rng.choices(field_lengths, k=12)
        ]
        for _ in range(300)
    ]
    records[7][11] = 'a "long",\n\nnote' * 500
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(
        [[], FULL_HEADER.split(","), [], *records]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        ledger_df = read(spark, tmp_path / "ledger.csv", "\N{BOM}" + buffer.getvalue())
    expected = [(row_id, *fields) for row_id, fields in enumerate(records, start=1)]
    assert collect_sorted_rows(ledger_df, "row_id", *tables.DATA_COLUMNS) == expected


def test_accepts_literal_quote_in_unquoted_field_and_uppercase_extension(
    spark, tmp_path
):
    notes = ['selang 1/2" bocor', *map(str, range(99))]
    text = sheet(*(f"{record()},,{note}" for note in notes), header=FULL_HEADER)
    ledger_df = read(spark, tmp_path / "1@BUKU.CSV", text)
    assert collect_sorted_rows(ledger_df, "row_id", "catatan") == list(
        enumerate(notes, start=1)
    )
    assert sheets.extract_records(read_exports(spark, str(tmp_path))).count() == 100


@pytest.mark.parametrize(
    "last_name, complaint",
    [("Sari", "never closed"), ('"Sari"', "broken quoting in record 2")],
)
def test_unclosed_quote_raises_malformed_csv_error(
    spark, tmp_path, last_name, complaint
):
    text = sheet(record(), record(name='"Budi'), record(), record(name=last_name))
    with pytest.raises(MalformedCsvError, match=complaint):
        read(spark, tmp_path / "ledger.csv", text)


def test_each_record_is_loaded_deduplicated_or_quarantined(spark, tmp_path, warehouse):
    records = (
        record(),
        record(),
        record() + ",,,x",
        "",
        ",,,",
        record(name=""),
        record(day=""),
    )
    ledger_df = read(
        spark, tmp_path / "ledger.csv", sheet(*records, header=f"{FULL_HEADER},Kasir")
    )
    counts = load_star(ledger_df, warehouse)
    assert (counts["extracted"], counts["validated"], counts["fact_penjualan"]) == (
        6,
        5,
        3,
    )
    quarantined_rows = collect_sorted_rows(
        warehouse.read(tables.LEDGER_QUARANTINE), "row_id", "reason"
    )
    assert quarantined_rows == [(4, "bad_date"), (6, "bad_date")]


@pytest.mark.parametrize("text", ["", f"{CSV_HEADER}\n\n"])
def test_file_without_records_raises_empty_input_error(
    spark, tmp_path, warehouse, text
):
    with pytest.raises(EmptyInputError):
        load_star(read(spark, tmp_path / "ledger.csv", text), warehouse)


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    notes = [noise(i) for i in range(500)]
    text = sheet(*(f"{record()},,{note}" for note in notes), header=FULL_HEADER)
    with shuffling_at_most(spark, len(text) // 20):
        actual = collect_sorted_rows(
            read(spark, tmp_path / "ledger.csv", text), "row_id", "catatan"
        )
    assert actual == list(enumerate(notes, start=1))


def test_quote_state_persists_across_arrow_batches_but_resets_per_file(spark, tmp_path):
    notes = ["a\n\nb\nc\nd", "e", "f,\ng"]
    for file_stem in "12":
        text = sheet(*(f'{record()},,"{note}"' for note in notes), header=FULL_HEADER)
        (tmp_path / f"{file_stem}.csv").write_text(text)
    single_task_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        "spark.sql.files.minPartitionNum": 1,
    }
    with configured(spark, single_task_conf):
        ledger_df = read_ledger(spark, str(tmp_path), "csv")
    assert collect_sorted_rows(ledger_df, "row_id", "catatan") == list(
        enumerate(notes * 2, start=1)
    )
