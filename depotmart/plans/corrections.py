"""Jobs that apply sheet corrections to stored tables incrementally, without a full reload."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from depotmart.functions.keys import DEFAULT_KEY_DIGITS
from depotmart.operators import edits as edit_ops
from depotmart.operators import ledger, star
from depotmart.session import run_concurrently
from depotmart.sources.scratch import COMPRESSION, ScratchSpace
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import (
    DATA_COLUMNS,
    DIMENSIONS,
    EDITED_LEDGER,
    FACT_CHANGES,
    FACT_SALES,
    LABEL_COLUMNS,
    Table,
)


def store_ledger(raw_df: DataFrame, target: Warehouse) -> None:
    """Store a versioned copy of a raw ledger as the merge target for edits."""
    target.overwrite(EDITED_LEDGER, edit_ops.to_versioned_ledger(raw_df))


def merge_edits(edits_df: DataFrame, target: Warehouse) -> None:
    """Merge edits into the stored ledger. Handles out-of-order, partial and replayed batches."""
    with ScratchSpace(target.spark) as scratch:
        target.merge(EDITED_LEDGER, _stage_pending_edits(edits_df, target, scratch))


def merge_edits_into_star(
    edits_df: DataFrame, target: Warehouse, key_digits: int = DEFAULT_KEY_DIGITS
) -> None:
    """Like ``merge_edits``, but also update the star schema built from the stored ledger.

    The ledger is written last, so after a failure the edits remain pending and can be retried.
    """
    with ScratchSpace(target.spark) as scratch:
        pending_edits_df = _stage_pending_edits(edits_df, target, scratch)
        apply_edits_to_star(
            read_edited_ledger(target), pending_edits_df, target, key_digits
        )
        target.merge(EDITED_LEDGER, pending_edits_df)


def read_edited_ledger(target: Warehouse) -> DataFrame:
    """Read the stored ledger's non-deleted rows; ``origin`` is original, updated or inserted."""
    return (
        target.read(EDITED_LEDGER)
        .filter("NOT is_deleted")
        .select("row_id", *DATA_COLUMNS, "origin")
    )


def apply_edits_to_star(
    raw_df: DataFrame,
    edits_df: DataFrame,
    target: Warehouse,
    key_digits: int = DEFAULT_KEY_DIGITS,
) -> None:
    """Apply edits to the stored star schema, which must have been built from ``raw_df``.

    Only the affected customer-days are cleaned and numbered, before and after the edits. The diff
    is written to ``fact_changes`` for downstream consumers, then merged into the fact table.
    """
    raw_df = raw_df.select("row_id", *DATA_COLUMNS)
    with ScratchSpace(target.spark, compression=COMPRESSION) as scratch:
        scopes_df = scratch.stage(edit_ops.get_edited_scopes(raw_df, edits_df))
        affected_df = edit_ops.filter_by_scopes(
            raw_df, edit_ops.raw_id_scope(), scopes_df, sifted=True
        )
        before_df = scratch.stage(affected_df)
        # The full ledger is needed to detect dimension members that no longer have any sales.
        all_sales_df = ledger.parse_valid_rows(edit_ops.apply_edits(raw_df, edits_df))

        def build_facts(df: DataFrame) -> DataFrame:
            return star.build_fact_sales(
                star.number_sales(scratch.stage(ledger.clean(df))), key_digits
            )

        old_facts_df, new_facts_df, dimension_source_df = run_concurrently(
            target.spark,
            lambda: build_facts(before_df),
            lambda: build_facts(edit_ops.apply_edits(before_df, edits_df)),
            lambda: scratch.stage(all_sales_df.select("tanggal", *LABEL_COLUMNS)),
        )
        changes_df = scratch.stage(edit_ops.fact_changes(old_facts_df, new_facts_df))
        target.overwrite(FACT_CHANGES, changes_df)
        write_dimensions(dimension_source_df, target.overwrite, key_digits)
        merge_fact_changes(changes_df, target)


def write_dimensions(
    sales_df: DataFrame, write_fn: Callable[[Table, DataFrame], None], key_digits: int
) -> None:
    """Build the three dimensions from ``sales_df`` and write them concurrently with ``write_fn``."""
    dimensions = zip(
        DIMENSIONS, star.build_dimensions(sales_df, key_digits), strict=True
    )
    run_concurrently(
        sales_df.sparkSession,
        *(partial(write_fn, table, df) for table, df in dimensions)
    )


def merge_fact_changes(changes_df: DataFrame, target: Warehouse) -> None:
    """Apply inserts, updates and deletes to the stored fact table. The merge is idempotent."""
    upserts_df = changes_df.filter("change_kind != 'delete'").select("new.*")
    deletes_df = changes_df.filter("change_kind = 'delete'").select("old.*")
    # The transaction ID hash includes the date, so the matching stored fact is in the same month.
    target.merge(FACT_SALES, upserts_df, deletes_df, near=upserts_df.union(deletes_df))


def _stage_pending_edits(
    edits_df: DataFrame, target: Warehouse, scratch: ScratchSpace
) -> DataFrame:
    target.recover(EDITED_LEDGER)
    return scratch.stage(
        edit_ops.get_newer_versions(target.read(EDITED_LEDGER), edits_df)
    )
