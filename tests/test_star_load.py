import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from depotmart import tables
from depotmart.errors import (
    ChecksFailedError,
    EmptyInputError,
    MissingColumnsError,
    PublishError,
)
from depotmart.operators import ledger, quality, star
from depotmart.plans.load import load_star, load_star_strictly
from depotmart.plans.mart import merge_ledger
from depotmart.queries.star import star_load
from depotmart.sources.scratch import get_checkpoint_dir
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import DIM_CUSTOMER, DIM_DATE, FACT_SALES, DIM_SERVICE
from tests.builders import make_ledger_df, noise, make_sale, make_sample_ledger
from tests.support import assert_same_table, collect_sorted_rows, shuffling_at_most


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    target = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    raw_df = make_ledger_df(
        spark,
        *make_sample_ledger(),
        make_sale(10, tanggal="31/02/25", jumlah_galon="dua"),
    )
    return target, load_star(raw_df, target)


def test_facts_have_expected_keys(loaded):
    assert collect_sorted_rows(loaded[0].read(FACT_SALES), *FACT_SALES.columns[:5]) == [
        (
            "02e83b4f857e6b1a04c2ecc95d0924b8",
            20250103,
            "PLG_35e44351",
            "LYN_889a4e59",
            2,
        ),
        (
            "294b63bcc96ff5ca44b4305e0a5eccc9",
            20250106,
            "PLG_6d896c4f",
            "LYN_3a90e3b8",
            4,
        ),
        (
            "58cfeba460dbad7916cd22d4284dca1d",
            20250105,
            "PLG_4e8d8877",
            "LYN_3a90e3b8",
            3,
        ),
        (
            "adbc2f8d9a093c67cfa2487d36abcef4",
            20250121,
            "PLG_35e44351",
            "LYN_889a4e59",
            5,
        ),
        (
            "df81ab17753a14fb5078387eb50be223",
            20250103,
            "PLG_35e44351",
            "LYN_3a90e3b8",
            1,
        ),
        (
            "f5705e4e5d495456ebdbc71341bdb708",
            20250103,
            "PLG_35e44351",
            "LYN_889a4e59",
            2,
        ),
    ]


def test_dimensions(loaded):
    target, _ = loaded
    assert collect_sorted_rows(target.read(DIM_CUSTOMER)) == [
        ("PLG_35e44351", "budi", "rumah tangga"),
        ("PLG_4e8d8877", "sari", "unknown"),
        ("PLG_6d896c4f", "sari", "warung"),
    ]
    assert collect_sorted_rows(target.read(DIM_SERVICE), "jenis_layanan") == [
        ("antar",),
        ("isi ulang",),
    ]
    first_day = (20250103, date(2025, 1, 3), 3, "Friday", 1, "January", 2025)
    assert collect_sorted_rows(target.read(DIM_DATE))[0] == first_day


def test_row_counts_and_quarantine(loaded):
    target, counts = loaded
    table_counts = {
        "dim_waktu": 4,
        "dim_pelanggan": 3,
        "dim_layanan": 2,
        "fact_penjualan": 6,
    }
    assert counts == {"extracted": 10, "validated": 7, **table_counts}
    quarantined = collect_sorted_rows(
        target.read(tables.LEDGER_QUARANTINE), "reason", "bad_columns", "tanggal"
    )
    assert quarantined == [("bad_date", ["tanggal", "jumlah_galon"], "31/02/25")]


def test_quality_checks_detect_injected_violations(loaded):
    stored_star = loaded[0].read_star()
    duplicate_df = stored_star.facts.filter("jumlah_galon = 5").withColumn(
        "liter_terpakai", F.lit(math.nan)
    )
    invalid_star = stored_star._replace(
        facts=stored_star.facts.union(duplicate_df),
        dates=stored_star.dates.union(stored_star.dates),
        services=stored_star.services.filter("jenis_layanan != 'antar'"),
    )
    checks = [
        quality.check_no_nulls("missing_value", invalid_star.facts),
        *quality.build_key_checks(invalid_star),
    ]
    assert quality.violations(checks) == {
        "missing_value": 1,
        "duplicate_transaction": 1,
        "duplicate_date_key": 4,
        "unknown_customer": 0,
        "unknown_service": 3,
    }


def test_failed_check_preserves_existing_tables_and_cleans_up_scratch_files(
    spark, loaded
):
    target, _ = loaded
    rows_before = [collect_sorted_rows(df) for df in target.read_star()]
    scratch_before = set(Path(get_checkpoint_dir(spark)).glob("*scratch*"))
    colliding_sales = [
        make_sale(1, nama_pelanggan="a_b", jenis_layanan="c"),
        make_sale(2, nama_pelanggan="a", jenis_layanan="b_c"),
    ]
    with pytest.raises(ChecksFailedError, match="duplicate_transaction=1"):
        load_star(make_ledger_df(spark, *colliding_sales), target)
    assert [collect_sorted_rows(df) for df in target.read_star()] == rows_before
    assert set(Path(get_checkpoint_dir(spark)).glob("*scratch*")) == scratch_before


@pytest.mark.parametrize(
    "job, report",
    [(load_star, []), (load_star_strictly, ["load_checks"]), (merge_ledger, [])],
)
def test_job_with_failed_checks_writes_only_its_report(
    spark, warehouse, monkeypatch, job, report
):
    events = []

    def spy_on(obj, attr_name, describe_call):
        original = getattr(obj, attr_name)

        def wrapper(*args):
            events.append(describe_call(*args))
            return original(*args)

        monkeypatch.setattr(obj, attr_name, wrapper)

    spy_on(quality, "violations", lambda checks: "checked")
    for write_method in ("overwrite", "append"):
        spy_on(warehouse, write_method, lambda table, df: table.name)
    colliding_and_malformed_sales = [
        make_sale(1, nama_pelanggan="a_b", jenis_layanan="c"),
        make_sale(2, nama_pelanggan="a", jenis_layanan="b_c"),
        make_sale(3, jumlah_galon="dua"),
    ]
    with pytest.raises(ChecksFailedError):
        job(make_ledger_df(spark, *colliding_and_malformed_sales), warehouse)
    assert events == ["checked", *report]


def test_load_shuffles_raw_columns_only_for_duplicate_rows(spark, warehouse):
    raw_df = make_ledger_df(
        spark,
        *(make_sale(row_id, catatan=noise(row_id % 500)) for row_id in range(510)),
    )
    with shuffling_at_most(spark, 400_000):
        counts = load_star(raw_df, warehouse)
    assert (counts["extracted"], counts["validated"], counts[FACT_SALES.name]) == (
        510,
        500,
        500,
    )


def test_uniqueness_check_shuffles_only_duplicate_keys(spark):
    keys = [(noise(i % 500),) for i in range(503)] + [(None,)] * 2
    df = spark.createDataFrame(keys, "key string")
    with shuffling_at_most(spark, 200_000):
        assert quality.violations([quality.check_unique("twice", df, "key")]) == {
            "twice": 4
        }


def test_ledger_without_valid_rows_produces_empty_tables(spark, warehouse):
    for row, validated_count in (
        (make_sale(1, jumlah_galon="dua"), 1),
        (make_sale(1, tanggal=None), 0),
    ):
        counts = load_star(make_ledger_df(spark, row), warehouse)
        assert list(counts.values()) == [1, validated_count, 0, 0, 0, 0]


def test_ledger_file_missing_required_column_raises_instead_of_reading_nulls(
    spark, tmp_path
):
    make_ledger_df(spark, make_sale(1)).drop("total_laba").write.parquet(
        f"{tmp_path}/ledger_rows.parquet"
    )
    with pytest.raises(MissingColumnsError, match="total_laba"):
        star_load(spark, str(tmp_path))


def test_load_rejects_empty_ledger_or_missing_columns(spark, warehouse):
    with pytest.raises(EmptyInputError):
        load_star(make_ledger_df(spark), warehouse)
    with pytest.raises(MissingColumnsError, match="tanggal, total_laba"):
        load_star(
            make_ledger_df(spark, make_sale(1)).drop("tanggal", "total_laba"), warehouse
        )
    assert not warehouse.exists(FACT_SALES)


def test_strict_load_publishes_only_when_all_checks_pass(spark, warehouse, loaded):
    load_star_strictly(make_ledger_df(spark, *make_sample_ledger()), warehouse)
    assert (
        collect_sorted_rows(
            warehouse.read(tables.LOAD_CHECKS), "violations", "published"
        )
        == [(0, True)] * 8
    )

    with pytest.raises(ChecksFailedError) as exc_info:
        load_star_strictly(
            make_ledger_df(spark, make_sale(1), make_sale(2, total_laba="Rp -")),
            warehouse,
        )
    assert {check for check, count in exc_info.value.report.items() if count} == {
        "bad_money"
    }
    assert ("bad_money", 1, False) in collect_sorted_rows(
        warehouse.read(tables.LOAD_CHECKS)
    )
    for actual_df, expected_df in zip(warehouse.read_star(), loaded[0].read_star()):
        assert_same_table(actual_df, expected_df)


def test_interrupted_reload_reports_unwritten_tables_and_can_be_retried(
    spark, warehouse, loaded
):
    class FailingWarehouse(Warehouse):
        def overwrite(self, table, df):
            if table is DIM_SERVICE:
                raise OSError("storage went away")
            super().overwrite(table, df)

    load_star(make_ledger_df(spark, make_sale(1, tanggal="1/6/24")), warehouse)
    full_ledger_df = make_ledger_df(spark, *make_sample_ledger())
    with pytest.raises(PublishError) as exc_info:
        load_star(full_ledger_df, FailingWarehouse(spark, warehouse.root))
    assert exc_info.value.unwritten == ["dim_layanan", "fact_penjualan"]
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "id_waktu") == [(20240601,)]

    load_star(full_ledger_df, warehouse)
    for actual_df, expected_df in zip(warehouse.read_star(), loaded[0].read_star()):
        assert_same_table(actual_df, expected_df)


def test_deduplication_compares_extra_columns(spark):
    raw_df = make_ledger_df(spark, make_sale(1), make_sale(2), make_sale(3)).withColumn(
        "kasir", F.col("row_id") > 1
    )
    assert collect_sorted_rows(ledger.clean(raw_df), "row_id") == [(1,), (2,)]


def test_longer_surrogate_keys_resolve_customer_hash_collision(spark):
    names = enumerate(["c21772", "c71485"])
    raw_df = make_ledger_df(
        spark,
        *(make_sale(n, nama_pelanggan=name, jenis_pelanggan="") for n, name in names),
    )
    sales_df = ledger.clean(raw_df)
    assert (
        collect_sorted_rows(star.build_dim_customer(sales_df), "id_pelanggan")
        == [("PLG_d5302fdb",)] * 2
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    star.build_dim_customer(sales_df, key_digits=16), "id_pelanggan"
                )
            )
        )
        == 2
    )
