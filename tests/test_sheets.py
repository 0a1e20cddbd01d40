import csv
import io
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotmart import tables
from depotmart.errors import EmptyInputError, MissingColumnsError
from depotmart.operators import ledger, sheets
from depotmart.operators.headers import resolve_headers
from depotmart.plans.load import load_star_from_sheets
from depotmart.sources.ledger_source import read_ledger
from depotmart.sources.sheet_folder import read_exports
from tests.builders import CSV_HEADER, write_export, record, sheet
from tests.support import get_query_plan, collect_sorted_rows

RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a ,"\r\n\\\xe9', max_size=4), min_size=1, max_size=12)
)


def make_exports_df(spark, *texts):
    rows = [(file_id, f"sheet {file_id}", text) for file_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, tables.EXPORTS.ddl)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(RECORDS_STRATEGY, min_size=8, max_size=10), st.sampled_from(["\n", "\r\n"])
)
def test_extract_records_round_trips_csv_writer_output(spark, files, line_ending):
    def to_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [CSV_HEADER.split(","), *records]
        )
        return buffer.getvalue()

    expected = [
        (file_id, record_no, *(cells + [""] * 10)[:10])
        for file_id, records in enumerate(files)
        for record_no, cells in enumerate(records, start=1)
    ]
    assert (
        collect_sorted_rows(
            sheets.extract_records(make_exports_df(spark, *map(to_csv, files)))
        )
        == expected
    )


def test_long_quoted_cell_is_not_truncated(spark):
    name = 'a "b",\n' * 100_000
    quoted = '"' + name.replace('"', '""') + '"'
    records_df = sheets.extract_records(
        make_exports_df(spark, sheet(record(name=quoted), record()))
    )
    assert collect_sorted_rows(records_df, "record_no", "nama_pelanggan") == [
        (1, name),
        (2, "Budi"),
    ]


def test_read_exports_returns_every_export_with_its_name(spark, tmp_path):
    exports = [
        (-1, "", "a"),
        (2, "gerai 1/buku+%20@.csv", "b\r\n"),
        (3, "_\xe9" * 150, ""),
    ]
    for export in exports:
        write_export(tmp_path / "drop 1", *export)
    (tmp_path / "4@typed by hand 100%.csv").write_text("d")
    (tmp_path / "notes.txt").write_text("not an export")
    actual = collect_sorted_rows(read_exports(spark, str(tmp_path)))
    assert actual == [*exports, (4, "typed by hand 100%", "d")]


def test_read_exports_raises_on_invalid_file_name(spark, tmp_path):
    (tmp_path / "buku.csv").write_text(sheet(record()))
    with pytest.raises(Exception, match="not named"):
        read_exports(spark, str(tmp_path)).collect()


def test_loads_only_latest_valid_export_per_sheet(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    write_export(input_dir, 1, "a", sheet(record(gallons=1)))
    write_export(input_dir, 2, "a", sheet(record(gallons=2), record(gallons=2)))
    write_export(input_dir, 3, "a", sheet(record(gallons=3), record(gallons="")))
    write_export(input_dir, 4, "b", sheet(record(gallons=2)))
    write_export(input_dir, 5, "c", "")
    write_export(
        input_dir, 6, "b", sheet(record() + ',"never closed', record(gallons=3))
    )
    load_star_from_sheets(read_exports(spark, str(input_dir)), warehouse)
    assert collect_sorted_rows(warehouse.read(tables.FACT_SALES), "jumlah_galon") == [
        (2,),
        (2,),
    ]
    rejected = collect_sorted_rows(
        warehouse.read(tables.REJECTED_SHEETS), "file_id", "verdict"
    )
    assert rejected == [
        (1, "superseded"),
        (3, "bad_quantity"),
        (5, "empty"),
        (6, "bad_quoting"),
    ]


def test_load_without_valid_export_fails_and_records_reason(spark, warehouse):
    exports_df = make_exports_df(
        spark, sheet(record(), header=CSV_HEADER.replace("Tanggal", "tanggal"))
    )
    with pytest.raises(EmptyInputError):
        load_star_from_sheets(exports_df, warehouse)
    assert collect_sorted_rows(
        warehouse.read(tables.REJECTED_SHEETS), "missing_columns"
    ) == [(["tanggal"],)]
    assert not warehouse.exists(tables.FACT_SALES)


def test_resolve_headers_trims_maps_aliases_and_prefers_leftmost_match(spark):
    raw_df = spark.sql("SELECT 1, 2, 3, 4").toDF(
        " Tanggal\xa0", "Modal", "Total Modal", "LABA"
    )
    assert resolve_headers(raw_df).columns == [
        "tanggal",
        "total_modal",
        "extra_3",
        "extra_4",
    ]


def test_csv_files_are_combined_in_path_order(spark, tmp_path):
    header_with_notes = CSV_HEADER + ",Catatan"
    line = record(gallons=1)
    (tmp_path / "b.csv").write_text(
        sheet(line, record(name=""), header=header_with_notes)
    )
    (tmp_path / "a.csv").write_text(
        sheet(line, line + ",a note", header=header_with_notes)
    )

    def read_sales(**options):
        cleaned_df = ledger.clean(read_ledger(spark, str(tmp_path), "csv", **options))
        return [
            row[1:]
            for row in collect_sorted_rows(
                cleaned_df, "row_id", "nama_pelanggan", "jumlah_galon"
            )
        ]

    assert read_sales() == [("budi", 1), ("budi", 1), ("", 2)]
    assert read_sales(blank_as_null=True) == [("budi", 1), ("budi", 1)]


def test_csv_ledger_error_lists_all_missing_columns(spark, tmp_path):
    header = CSV_HEADER.replace("Tanggal", "tanggal").removesuffix(",Laba")
    (tmp_path / "a.csv").write_text(sheet(record(), header=header))
    with pytest.raises(MissingColumnsError, match="tanggal, total_laba"):
        read_ledger(spark, str(tmp_path / "a.csv"), "csv")


@pytest.mark.parametrize("fmt", ["parquet", "orc", "table"])
def test_typed_sources_preserve_values(spark, tmp_path, fmt):
    values = "1L, DATE '1995-02-01', 'Budi', 'Kos', 'Antar', 20D, 9.5D, 1.2E7, 5000.0, 0, -1L"
    typed_df = spark.sql(f"SELECT {values}").toDF("row_id", *CSV_HEADER.split(","))
    if fmt == "table":
        typed_df.createOrReplaceTempView(source := "typed_ledger")
    else:
        typed_df.write.save(source := str(tmp_path / "ledger"), fmt)
    expected = (
        1,
        date(1995, 2, 1),
        "budi",
        "kos",
        "antar",
        20,
        9.5,
        12_000_000,
        5000,
        0,
        -1,
    )
    assert collect_sorted_rows(ledger.clean(read_ledger(spark, source, fmt))) == [
        expected
    ]


def test_reads_json_ledger_with_sheet_headers(spark, tmp_path):
    row = {"row_id": 1, **dict(zip(CSV_HEADER.split(","), record().split(",")))}
    (tmp_path / "ledger.json").write_text(json.dumps(row))
    sales_df = ledger.clean(read_ledger(spark, str(tmp_path), "json"))
    assert collect_sorted_rows(sales_df, "tanggal", "total_laba") == [
        (date(2025, 1, 3), 6000)
    ]


def test_many_small_exports_use_few_partitions_and_no_local_table_scan(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for file_id in range(256 * cores):
        write_export(tmp_path, file_id, "a", sheet(record()) if file_id else "")
    exports_df = read_exports(spark, str(tmp_path))
    assert exports_df.sparkSession is spark and "LocalTableScan" not in get_query_plan(
        exports_df
    )
    assert exports_df.rdd.getNumPartitions() <= 4 * cores
    assert collect_sorted_rows(exports_df, "file_id") == [
        (file_id,) for file_id in range(256 * cores)
    ]
