import os
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pytest

import depotmart
from depotmart import tables
from depotmart.cli import main
from depotmart.tables import FACT_SALES, FORECAST
from tests.builders import (
    CSV_HEADER,
    write_export,
    make_edit,
    make_edits_df,
    make_ledger_df,
    record,
    sheet,
    make_sample_ledger,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def run(warehouse):
    def run_command(name, *flags, **options):
        option_args = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        return main([name, *flags, *option_args, f"--target={warehouse.root}"])

    return run_command


@pytest.fixture
def inputs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    edits_path = str(tmp_path / "edits")
    make_ledger_df(spark, *make_sample_ledger()).write.parquet(ledger_path)
    make_edits_df(spark, make_edit(1, 9, deleted=True)).write.parquet(edits_path)
    return ledger_path, edits_path


def test_scheduled_run_loads_sheets_and_forecasts_end_to_end(run, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    write_export(inbox, 1, "gerai", "")
    assert run("load-sheets", source=inbox) == run("run", source=inbox) == 1
    assert not warehouse.exists(FACT_SALES) and not warehouse.exists(FORECAST)

    days = [date(2024, 1, 1) + timedelta(3 * step) for step in range(70)]
    write_export(
        inbox,
        2,
        "gerai",
        sheet(*(record(f"{d:%d/%m/%y}", gallons=d.day) for d in days)),
    )
    results = []
    for _ in range(2):
        assert run("run", source=inbox, horizon=4) == 0
        results.append(
            [
                collect_sorted_rows(warehouse.read(t))
                for t in (FORECAST, *tables.STAR_TABLES)
            ]
        )
    assert results[0] == results[1]
    actuals = [row[-1] for row in results[0][0]]
    assert actuals[-4:] == [None] * 4 and sum(actuals[:-4]) == sum(
        day.day for day in days
    )


def test_strict_load_exits_nonzero_on_invalid_records(run, warehouse, tmp_path):
    (tmp_path / "ledger.csv").write_text(sheet(record(), record(gallons="dua")))
    assert run("load", "--strict", source=tmp_path / "ledger.csv", format="csv") == 1
    assert warehouse.exists(tables.LOAD_CHECKS) and not warehouse.exists(FACT_SALES)


def test_csv_ledger_can_be_stored_and_corrected(run, warehouse, inputs, tmp_path):
    records = (f"{record(gallons=i)},N{i}" for i in range(1, 10))
    (tmp_path / "ledger.csv").write_text(
        sheet(*records, header=f"{CSV_HEADER},No Nota")
    )
    source_options = {"source": tmp_path / "ledger.csv", "format": "csv"}
    assert run("load", **source_options) == run("store-ledger", **source_options) == 0
    assert (
        run("correct", edits=inputs[1])
        == run("stream-edits", edits=inputs[1], **source_options)
        == 0
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "jumlah_galon") == [
        (i,) for i in range(1, 9)
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.EDITED_LEDGER), "row_id", "no_nota"
    )[1] == (2, "N2")
    assert collect_sorted_rows(warehouse.read(tables.EDITED_DEMAND), "gallons") == [
        (36,)
    ]


def test_repeated_or_failed_catalog_refresh_leaves_tables_unchanged(spark, tmp_path):
    def refresh(source_dir: str) -> tuple[int, list]:
        exit_code = main(
            ["refresh-catalog", f"--source={tmp_path / source_dir}", "--into=refreshed"]
        )
        table_names = (
            f"refreshed.{table.name}" for table in (*tables.STAR_TABLES, FORECAST)
        )
        return exit_code, [
            collect_sorted_rows(spark.table(name)) for name in table_names
        ]

    write_export(
        tmp_path / "sound", 1, "gerai", sheet(record("3/1/25"), record("3/2/25"))
    )
    write_export(tmp_path / "faulty", 1, "gerai", sheet(record(gallons="dua")))
    exit_code, snapshot = refresh("sound")
    assert exit_code == 0 and list(map(len, snapshot)) == [2, 1, 1, 2, 6 + 8]
    assert refresh("sound") == (0, snapshot) and refresh("faulty") == (1, snapshot)


def test_load_and_correction_commands_apply_edits(run, warehouse, inputs):
    ledger_path, edits_path = inputs
    assert (
        run("load", source=ledger_path) == run("store-ledger", source=ledger_path) == 0
    )
    assert run("correct", edits=edits_path) == run("apply-edits", edits=edits_path) == 0
    assert warehouse.read(FACT_SALES).count() == 5
    assert collect_sorted_rows(
        warehouse.read(tables.EDITED_LEDGER).filter("is_deleted"), "row_id"
    ) == [(9,)]


def test_mart_and_model_commands_write_output_tables(
    run, warehouse, inputs, awkward_dir
):
    assert run("copy-mart", mart=awkward_dir) == run("merge", source=inputs[0]) == 0
    output_tables = {
        "repair": tables.FACT_QUARANTINE,
        "forecast": FORECAST,
        "forecast-customers": tables.CUSTOMER_FORECAST,
        "fit-models": tables.FITTED_MODELS,
        "refresh-models": tables.SAVED_MODELS,
        "score-models": tables.SAVED_MODEL_FORECAST,
    }
    for command, table in output_tables.items():
        assert run(command, mart=warehouse.root) == 0
        assert not warehouse.read(table).isEmpty()


def test_streaming_commands_write_expected_row_counts(run, warehouse, inputs, tmp_path):
    ledger_path, edits_path = inputs
    write_export(tmp_path / "inbox", 1, "gerai", sheet(record()))
    assert run("stream-star", source=ledger_path, files_per_batch=1) == 0
    warehouse.read(FACT_SALES).write.parquet(facts_path := str(tmp_path / "facts"))
    cases = [
        ("stream-distinct", {"source": ledger_path}, tables.DISTINCT_ROWS, 6),
        ("stream-daily", {"source": ledger_path}, tables.DAILY_SALES, 5),
        ("stream-quality", {"source": ledger_path}, tables.ENTRY_QUALITY, 1),
        (
            "stream-edits",
            {"source": ledger_path, "edits": edits_path},
            tables.EDITED_DEMAND,
            3,
        ),
        (
            "stream-weeks",
            {"source": facts_path, "mart": warehouse.root},
            tables.SERVICE_WEEKS,
            6,
        ),
        ("stream-sheets", {"source": tmp_path / "inbox"}, tables.SHEET_SALES, 1),
    ]
    for command, options, table, expected_count in cases:
        assert run(command, **options) == 0
        assert warehouse.read(table).count() == expected_count


def test_model_fitting_does_not_require_package_on_executors(
    spark, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    args = [
        "query",
        "--name=forecast_by_service",
        "--data",
        awkward_dir,
        "--output",
        output_path,
    ]
    script = (
        f"import sys; sys.path.insert(0, {str(Path(depotmart.__file__).parents[1])!r}); "
        f"from depotmart.cli import main; sys.exit(main({args}))"
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    assert (
        not spark.read.parquet(output_path)
        .filter("status = 'ok' AND forecast > 0")
        .isEmpty()
    )
