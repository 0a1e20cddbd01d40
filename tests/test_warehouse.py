import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from depotmart.errors import PendingMergeError, PublishError, SettingError
from depotmart.session import configured
from depotmart.sources.catalog import Catalog
from depotmart.sources.dataset import read_mart
from depotmart.sources.scratch import get_checkpoint_dir
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import FACT_SALES
from tests.builders import make_fact, make_df, noise
from tests.support import collect_sorted_rows, shuffling_at_most

JANUARY = 20250105
FEBRUARY = 20250205
MARCH = 20250305


def read_stored_facts(warehouse):
    return collect_sorted_rows(
        warehouse.read(FACT_SALES), "id_transaksi", "id_waktu", "jumlah_galon"
    )


def get_month_partition_path(warehouse, date_key) -> Path:
    return Path(
        warehouse.path(FACT_SALES).removeprefix("file:"), f"periode={date_key // 100}"
    )


@pytest.fixture
def filled(spark, warehouse):
    rows = (
        make_fact("a", JANUARY),
        make_fact("a", JANUARY),
        make_fact("b", JANUARY),
        make_fact("c", FEBRUARY),
    )
    warehouse.overwrite(
        FACT_SALES, make_df(spark, FACT_SALES, *rows, make_fact("d", MARCH))
    )
    return warehouse


def test_merge_updates_moves_inserts_and_deletes(spark, filled):
    march_files = set(get_month_partition_path(filled, MARCH).iterdir())
    upserts_df = make_df(
        spark, FACT_SALES, make_fact("a", MARCH, 7), make_fact("e", MARCH)
    )
    deletes_df = make_df(spark, FACT_SALES, make_fact("c", FEBRUARY))
    expected = [("a", MARCH, 7), ("b", JANUARY, 1), ("d", MARCH, 1), ("e", MARCH, 1)]

    filled.merge(FACT_SALES, upserts_df, deletes_df)
    assert read_stored_facts(filled) == expected
    assert march_files < set(get_month_partition_path(filled, MARCH).iterdir())

    filled.merge(FACT_SALES, upserts_df, deletes_df)
    assert read_stored_facts(filled) == expected


def test_merge_recovers_from_crash_during_partition_swap_without_data_loss(
    spark, filled, tmp_path
):
    class CrashingWarehouse(Warehouse):
        def recover(self, table):
            if (
                get_month_partition_path(self, JANUARY).parent / "_PENDING_MERGE"
            ).exists():
                shutil.rmtree(get_month_partition_path(self, JANUARY))
                raise OSError("process killed")

    upserts_df = make_df(spark, FACT_SALES, make_fact("a", JANUARY, 7))
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with pytest.raises(OSError):
        CrashingWarehouse(spark, filled.root).merge(FACT_SALES, upserts_df)
    with pytest.raises(PendingMergeError):
        filled.read(FACT_SALES)

    # Recovery needs no state outside the warehouse, so it works from any session, even on a backup.
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before
    Path(filled.root.removeprefix("file:")).rename(tmp_path / "restored")
    restored_warehouse = Warehouse(spark, tmp_path / "restored")
    restored_warehouse.merge(FACT_SALES, upserts_df)
    assert read_stored_facts(restored_warehouse)[:3] == [
        ("a", JANUARY, 7),
        ("b", JANUARY, 1),
        ("c", FEBRUARY, 1),
    ]


def test_merge_does_not_commit_temporary_files_from_aborted_append(spark, filled):
    upserts_df = make_df(spark, FACT_SALES, make_fact("e", MARCH))
    partition_path = get_month_partition_path(filled, MARCH)
    upserts_df.write.parquet(
        str(
            partition_path.parent
            / "_temporary/0/task_1_0001_m_000000"
            / partition_path.name
        )
    )
    filled.merge(FACT_SALES, upserts_df)
    assert read_stored_facts(filled).count(("e", MARCH, 1)) == 1


def test_merge_does_not_shuffle_unchanged_rows_or_their_keys(spark, warehouse):
    keys = [noise(seed, 1000) for seed in range(2000)]
    warehouse.overwrite(
        FACT_SALES,
        make_df(spark, FACT_SALES, *(make_fact(key, JANUARY) for key in keys)),
    )
    upserts_df = make_df(spark, FACT_SALES, make_fact(keys[0], MARCH, 7))
    with shuffling_at_most(spark, 200_000):
        warehouse.merge(FACT_SALES, upserts_df)
    unchanged_rows = ((key, JANUARY, 1) for key in keys[1:])
    assert read_stored_facts(warehouse) == sorted(
        [(keys[0], MARCH, 7), *unchanged_rows]
    )


def test_overwrite_shuffles_only_small_partitions(spark, warehouse):
    facts = [
        make_fact(noise(n, 400), MARCH if n % 100 == 0 else JANUARY)
        for n in range(2000)
    ]
    facts_df = (
        make_df(spark, FACT_SALES, *facts, make_fact("undated", None))
        .repartition(4)
        .checkpoint()
    )
    with shuffling_at_most(spark, 80_000):
        warehouse.overwrite(FACT_SALES, facts_df)
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == collect_sorted_rows(
        facts_df
    )
    assert len(list(get_month_partition_path(warehouse, MARCH).glob("part-*"))) == 1


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, filled):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        filled.overwrite(FACT_SALES, make_df(spark, FACT_SALES, make_fact("z", MARCH)))
    assert read_stored_facts(filled) == [("z", MARCH, 1)]
    filled.overwrite(FACT_SALES, make_df(spark, FACT_SALES))
    assert read_stored_facts(filled) == []


def test_tables_can_be_queried_by_name(spark, tmp_path):
    spark.sql("CREATE DATABASE sales")
    registered_warehouse = Warehouse(
        spark, tmp_path / "the depot's mart", database="sales"
    )
    registered_warehouse.overwrite(
        FACT_SALES, make_df(spark, FACT_SALES, make_fact("a", JANUARY))
    )
    assert spark.table("sales.fact_penjualan").count() == 1
    registered_warehouse.overwrite(
        FACT_SALES, make_df(spark, FACT_SALES, make_fact("b", FEBRUARY))
    )
    registered_warehouse.merge(
        FACT_SALES,
        make_df(spark, FACT_SALES, make_fact("b", FEBRUARY, 2), make_fact("c", MARCH)),
    )
    table_df = read_mart(spark, "catalog:sales", FACT_SALES)
    assert collect_sorted_rows(table_df, "id_transaksi", "jumlah_galon") == [
        ("b", 2),
        ("c", 1),
    ]

    relocated_warehouse = Warehouse(spark, tmp_path / "new folder", database="sales")
    relocated_warehouse.overwrite(
        FACT_SALES, make_df(spark, FACT_SALES, make_fact("d", MARCH))
    )
    assert collect_sorted_rows(
        read_mart(spark, "catalog:sales", FACT_SALES), "id_transaksi"
    ) == [("d",)]
    assert len(read_stored_facts(registered_warehouse)) == 2


def test_catalog_overwrite_replaces_external_and_managed_tables(spark, tmp_path):
    spark.sql("CREATE DATABASE managed")
    file_warehouse = Warehouse(spark, tmp_path, database="managed")
    catalog = Catalog(spark, "managed")
    file_warehouse.overwrite(
        FACT_SALES, make_df(spark, FACT_SALES, make_fact("a", JANUARY))
    )
    for key in "bc":
        catalog.overwrite(FACT_SALES, make_df(spark, FACT_SALES, make_fact(key, MARCH)))
        table_df = spark.table("managed.fact_penjualan")
        assert table_df.columns == FACT_SALES.columns and collect_sorted_rows(
            table_df, "id_transaksi"
        ) == [(key,)]
    assert read_stored_facts(file_warehouse) == [("a", JANUARY, 1)]

    with pytest.raises(SettingError, match="holds data of its own"):
        file_warehouse.overwrite(FACT_SALES, make_df(spark, FACT_SALES))
    invalid_df = make_df(spark, FACT_SALES, make_fact("d", MARCH)).withColumn(
        "id_waktu", F.lit("soon")
    )
    with pytest.raises(PublishError, match="fresh.fact_penjualan"):
        Catalog(spark, "fresh").overwrite(FACT_SALES, invalid_df)


def test_cluster_requires_explicit_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_catalog_overwrite_does_not_shuffle_facts(spark, tmp_path):
    facts_df = make_df(
        spark, FACT_SALES, *(make_fact(noise(seed), JANUARY) for seed in range(200))
    )
    catalog = Catalog(spark, "unshuffled", str(tmp_path / "database"))
    with shuffling_at_most(spark, 10_000):
        catalog.overwrite(FACT_SALES, facts_df)
    assert collect_sorted_rows(catalog.read(FACT_SALES)) == collect_sorted_rows(
        facts_df
    )
