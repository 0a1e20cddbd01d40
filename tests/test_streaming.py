"""Test that each stream produces the same result as its batch counterpart, even with out-of-order
rows, a restart after every micro-batch, and a replay of one micro-batch that was already written.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from depotmart import tables
from depotmart.errors import SettingError
from depotmart.operators import audits, series
from depotmart.operators.edits import apply_edits
from depotmart.operators.ledger import clean, validate_ledger
from depotmart.plans.load import load_star
from depotmart.sources.dataset import Dataset
from depotmart.sources.sheet_folder import read_exports_stream
from depotmart.sources.warehouse import Warehouse
from depotmart.streaming import edits, features, ledger, star
from depotmart.streaming.runner import get_checkpoint_path, read_parquet_stream
from tests.builders import (
    write_export,
    make_edit,
    make_edits_df,
    make_ledger_df,
    noise,
    record,
    make_sale,
    sheet,
)
from tests.support import (
    assert_same_table,
    get_query_plan,
    collect_sorted_rows,
    shuffling_at_most,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def delete_last_checkpoint_commit(warehouse, table) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch was committed."""
    commits_dir = Path(
        get_checkpoint_path(warehouse, table).removeprefix("file:"), "commits"
    )
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def run(df, source_table, start_stream, sink_table):
        input_dir = str(tmp_path / "inbox")
        for batch_index, batch_df in enumerate(df.randomSplit([1.0, 1.0, 1.0], seed=5)):
            batch_df.write.parquet(input_dir, "append")
            if batch_index == 2:
                delete_last_checkpoint_commit(warehouse, sink_table)
            for _ in range(2):
                start_stream(
                    read_parquet_stream(spark, input_dir, source_table), warehouse
                ).awaitTermination()
        return warehouse.read(sink_table)

    return run


def test_distinct_rows(data, deliver):
    actual_df = deliver(
        data.ledger, tables.LEDGER, ledger.append_distinct_rows, tables.DISTINCT_ROWS
    )
    assert_same_table(
        actual_df, validate_ledger(data.ledger).select(*tables.DATA_COLUMNS)
    )


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), tables.LEDGER)
    query = ledger.append_distinct_rows(stream_df, warehouse, every="200 milliseconds")
    try:
        for batch_rows in ([make_sale(1)], [make_sale(2), make_sale(3, no_nota="7")]):
            make_ledger_df(spark, *batch_rows).write.parquet(str(input_dir), "append")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(tables.DISTINCT_ROWS), "no_nota") == [
        ("",),
        ("7",),
    ]


def test_daily_sales(data, deliver):
    actual_df = deliver(
        data.ledger, tables.LEDGER, ledger.keep_daily_sales, tables.DAILY_SALES
    )
    aggregations = F.count("*"), F.sum("jumlah_galon"), F.sum("total_pendapatan")
    expected_df = (
        clean(data.ledger).groupBy("tanggal", "jenis_layanan").agg(*aggregations)
    )
    assert_same_table(actual_df, expected_df.toDF(*actual_df.columns))


def test_entry_quality(data, deliver):
    actual_df = deliver(
        data.ledger, tables.LEDGER, ledger.keep_entry_quality, tables.ENTRY_QUALITY
    )
    assert_same_table(actual_df, audits.entry_quality(data.ledger))


def test_entry_quality_counts_each_error_type(spark):
    rows = (
        make_sale(1),
        make_sale(2, tanggal=None, total_laba="?"),
        make_sale(3, tanggal="", jumlah_galon=None),
    )
    assert collect_sorted_rows(audits.entry_quality(make_ledger_df(spark, *rows)))[0][
        1:
    ] == (3, 1, 1, 0, 1, 1)


def test_service_weeks(data, deliver):
    def start_stream(facts_df, target):
        return features.start_service_weeks_stream(facts_df, data.dates, target)

    actual_df = deliver(
        data.facts, tables.FACT_SALES, start_stream, tables.SERVICE_WEEKS
    )
    assert_same_table(
        actual_df,
        series.build_weekly_demand(data.facts, data.dates, tables.SERVICE_SERIES_KEYS),
    )


def test_edited_demand(data, deliver):
    def start_stream(edits_df, target):
        return edits.start_edited_demand_stream(data.ledger, edits_df, target)

    actual_df = deliver(data.edits, tables.EDITS, start_stream, tables.EDITED_DEMAND)
    sales_by_day = clean(apply_edits(data.ledger, data.edits)).groupBy("tanggal")
    assert_same_table(
        actual_df,
        sales_by_day.agg(F.count("*"), F.sum("jumlah_galon")).toDF(*actual_df.columns),
    )


def test_single_edit_pushes_down_slot_filter_to_version_log(spark, warehouse, tmp_path):
    raw_df = make_ledger_df(
        spark, *(make_sale(row_id, no_nota=str(row_id)) for row_id in range(300))
    )
    edit_df = make_edits_df(spark, make_edit(1, 7, deleted=True))
    edit_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    edits.start_edited_demand_stream(
        raw_df, read_parquet_stream(spark, input_dir, tables.EDITS), warehouse
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(tables.EDITED_DEMAND), "sale_rows", "gallons"
    ) == [(299, 598)]
    history_df = warehouse.read_batches(tables.ROW_VERSION_LOG, near=edit_df)
    assert collect_sorted_rows(history_df, "row_id", "batch_id") == [(7, -1), (7, 0)]
    assert "PushedFilters: [IsNotNull(slot), EqualTo(slot," in get_query_plan(
        history_df, "formatted"
    )


def test_star_stream_matches_batch_load(spark, data, deliver, warehouse, tmp_path):
    deliver(data.ledger, tables.LEDGER, star.keep_star, tables.FACT_SALES)
    batch_warehouse = Warehouse(spark, tmp_path / "reloaded")
    load_star(data.ledger, batch_warehouse)
    for actual_df, expected_df in zip(
        warehouse.read_star(), batch_warehouse.read_star()
    ):
        assert_same_table(actual_df, expected_df)
    quarantined_df = warehouse.read_batches(tables.QUARANTINE_LOG).drop("batch_id")
    assert (
        batch_warehouse.read(tables.LEDGER_QUARANTINE)
        .subtract(quarantined_df)
        .isEmpty()
    )


def test_large_and_small_batches_match_full_load_without_shuffling_notes(
    spark, warehouse, tmp_path
):
    def make_wide_row(row_id, seed):
        return make_sale(
            row_id, tanggal=f"3/{seed % 2 + 1}/25", catatan=noise(seed, 20_000)
        )

    first_batch = [
        make_sale(5, tanggal="3/3/25"),
        *(make_wide_row(500 + seed, seed) for seed in range(100)),
    ]
    large_batch = [make_wide_row(100 + seed, seed) for seed in range(98, 200)]
    small_batch = [make_sale(1, jenis_layanan="Antar"), make_wide_row(2, 50)]
    batches = [
        make_ledger_df(spark, *rows) for rows in (first_batch, large_batch, small_batch)
    ]
    with shuffling_at_most(spark, 1_000_000):
        for batch_id, batch_df in enumerate(batches):
            star.load_batch(batch_df, batch_id, warehouse, key_digits=8)
    batch_warehouse = Warehouse(spark, tmp_path / "reloaded")
    load_star(
        make_ledger_df(spark, *first_batch, *large_batch, *small_batch), batch_warehouse
    )
    assert_same_table(
        warehouse.read(tables.FACT_SALES), batch_warehouse.read(tables.FACT_SALES)
    )


def test_star_stream_fails_on_transaction_id_collision(spark, warehouse, tmp_path):
    def ingest_row(row):
        input_dir = str(tmp_path / "inbox")
        make_ledger_df(spark, row).write.parquet(input_dir, "append")
        star.keep_star(
            read_parquet_stream(spark, input_dir, tables.LEDGER), warehouse
        ).awaitTermination()

    ingest_row(make_sale(1, nama_pelanggan="a_b", jenis_layanan="c"))
    rows_before = collect_sorted_rows(warehouse.read(tables.FACT_SALES))
    with pytest.raises(StreamingQueryException, match="two facts share the id"):
        ingest_row(make_sale(2, nama_pelanggan="a", jenis_layanan="b_c"))
    assert collect_sorted_rows(warehouse.read(tables.FACT_SALES)) == rows_before


def test_star_stream_rejects_fact_table_written_by_another_job(
    spark, data, warehouse, tmp_path
):
    warehouse.overwrite(tables.FACT_SALES, data.facts)
    with pytest.raises(SettingError):
        star.keep_star(
            read_parquet_stream(spark, str(tmp_path), tables.LEDGER), warehouse
        )


def test_many_small_exports_use_few_partitions_and_no_listing_job(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    for file_id in range(128 * cores):
        write_export(tmp_path / "inbox", file_id, "a", sheet(record()))
    writer = read_exports_stream(spark, str(tmp_path / "inbox")).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert len(partition_counts) == 1 and partition_counts[0] <= 2 * cores
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
