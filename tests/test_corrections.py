"""Tests that jobs updating stored tables in place match a full recomputation."""

from depotmart import tables
from depotmart.operators.edits import apply_edits
from depotmart.plans import corrections
from depotmart.plans.load import load_star, publish_star
from depotmart.plans.mart import merge_ledger, repair_facts
from depotmart.queries.ledger_sql import LEDGER_APPLY_EDITS
from depotmart.sources.dataset import Dataset
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import FACT_SALES
from tests.builders import (
    make_edit,
    make_edits_df,
    make_fact,
    make_df,
    make_ledger_df,
    noise,
    make_sale,
)
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    shuffling_at_most,
)


def test_merge_edits_handles_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    corrections.store_ledger(dataset.ledger, warehouse)
    for batch_filter in ("day(edited_at) = 3", "day(edited_at) < 3", "true"):
        corrections.merge_edits(dataset.edits.filter(batch_filter), warehouse)
    expected = run_sql(LEDGER_APPLY_EDITS, awkward_dir)
    assert_same_table(corrections.read_edited_ledger(warehouse), expected)


def test_corrected_star_schema_matches_full_reload(spark, warehouse, tmp_path):
    duplicate_sale = make_sale(3)
    later_sale = make_sale(2, jumlah_galon="9")
    unaffected_sale = make_sale(5, nama_pelanggan="Ani")
    only_sale = make_sale(
        4, tanggal="1/6/24", nama_pelanggan="Sari", jenis_layanan="Antar"
    )
    raw_df = make_ledger_df(
        spark, make_sale(1), later_sale, duplicate_sale, only_sale, unaffected_sale
    )
    edits_df = make_edits_df(
        spark,
        make_edit(1, 1, deleted=True),
        make_edit(2, 4, tanggal="?"),
        make_edit(3, 6, nama_pelanggan="Baru"),
    )
    reloaded = Warehouse(spark, tmp_path / "reloaded")
    load_star(
        make_ledger_df(
            spark,
            later_sale,
            duplicate_sale,
            unaffected_sale,
            make_sale(6, nama_pelanggan="Baru"),
        ),
        reloaded,
    )

    load_star(raw_df, warehouse)
    for _ in range(2):
        corrections.apply_edits_to_star(raw_df, edits_df, warehouse)
        for actual_df, expected_df in zip(warehouse.read_star(), reloaded.read_star()):
            assert_same_table(actual_df, expected_df)
    change_kinds = collect_sorted_rows(
        warehouse.read(tables.FACT_CHANGES), "change_kind"
    )
    assert change_kinds == [("delete",), ("insert",), ("update",), ("update",)]


def test_appended_edits_can_revert_earlier_corrections(spark, warehouse):
    raw_df = make_ledger_df(spark, make_sale(1), make_sale(2, jumlah_galon="9"))
    load_star(raw_df, warehouse)
    corrections.store_ledger(raw_df, warehouse)
    original_rows = [collect_sorted_rows(df) for df in warehouse.read_star()]

    initial_edits = [
        make_edit(1, 1, deleted=True),
        make_edit(2, 3, nama_pelanggan="Baru", jumlah_galon="4"),
    ]
    corrections.merge_edits_into_star(make_edits_df(spark, *initial_edits), warehouse)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "jumlah_galon") == [
        (4,),
        (9,),
    ]

    reverting_edits = [make_edit(3, 1, day=2), make_edit(4, 3, day=2, deleted=True)]
    corrections.merge_edits_into_star(
        make_edits_df(spark, *initial_edits, *reverting_edits), warehouse
    )
    assert [collect_sorted_rows(df) for df in warehouse.read_star()] == original_rows


def test_merge_ledger_preserves_existing_keys_and_adds_no_duplicates(
    spark, warehouse, awkward_dir
):
    sale_id = "f5705e4e5d495456ebdbc71341bdb708"
    existing_facts = [
        make_fact(sale_id, 20210104),
        make_fact(sale_id, 20210204),
        make_fact("old", 20210104),
    ]
    mart = Dataset(spark, awkward_dir).mart._replace(
        facts=make_df(spark, FACT_SALES, *existing_facts)
    )
    publish_star(mart, warehouse)
    sale_with_existing_dims = make_sale(
        2, tanggal="9/4/24", nama_pelanggan="Umum", jenis_pelanggan="", jenis_layanan=""
    )

    for _ in range(2):
        merge_ledger(
            make_ledger_df(spark, make_sale(1), sale_with_existing_dims), warehouse
        )
        assert collect_sorted_rows(
            warehouse.read(FACT_SALES), "id_waktu", "id_pelanggan", "id_layanan"
        ) == [
            (9, "regular", "s2"),
            (20210104, "customer", "service"),
            (20250103, "PLG_35e44351", "LYN_889a4e59"),
        ]
        for merged_df, original_df in zip(warehouse.read_star()[:3], mart):
            assert merged_df.count() == original_df.count() + 1


def test_repair_keeps_or_quarantines_every_fact_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    mart = Dataset(spark, awkward_dir).mart
    repair_facts(mart, warehouse)
    repaired_df = warehouse.read(FACT_SALES)
    quarantined_df = warehouse.read(tables.FACT_QUARANTINE)
    assert_same_table(
        repaired_df.union(quarantined_df.drop("reason")), mart.facts.distinct()
    )
    reasons = {reason for (reason,) in collect_sorted_rows(quarantined_df, "reason")}
    assert reasons == {"conflicting_id", "missing_value", "unknown_key"}

    first_result = repaired_df.toArrow()
    repair_facts(mart._replace(facts=repaired_df), warehouse)
    assert_same_table(warehouse.read(FACT_SALES), first_result)
    assert warehouse.read(tables.FACT_QUARANTINE).isEmpty()


def test_correction_shuffles_only_affected_ledger_rows(spark, warehouse):
    rows = (
        make_sale(n, nama_pelanggan=f"c{n // 2}", catatan=noise(n)) for n in range(500)
    )
    raw_df = make_ledger_df(spark, *rows)
    edits_df = make_edits_df(spark, make_edit(1, 6, deleted=True))
    load_star(raw_df, warehouse)
    with shuffling_at_most(spark, 400_000):
        corrections.apply_edits_to_star(raw_df, edits_df, warehouse)
    assert collect_sorted_rows(warehouse.read(tables.FACT_CHANGES), "change_kind") == [
        ("delete",)
    ]
    assert warehouse.read(FACT_SALES).count() == 499


def test_apply_edits_matches_row_ids_with_narrower_integer_type(spark):
    raw_df = make_ledger_df(spark, make_sale(1), make_sale(2))
    raw_df = raw_df.withColumn("row_id", raw_df.row_id.cast("int"))
    assert collect_sorted_rows(
        apply_edits(raw_df, make_edits_df(spark, make_edit(1, 2, deleted=True))),
        "row_id",
    ) == [(1,)]
