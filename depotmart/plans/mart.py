"""Jobs for an existing mart whose surrogate keys are already assigned and cannot be recomputed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.functions.keys import DEFAULT_KEY_DIGITS, date_key
from depotmart.operators import ledger, mart, quality, star
from depotmart.plans.corrections import write_dimensions
from depotmart.plans.load import publish_quarantine, stage_ledger
from depotmart.sources.scratch import COMPRESSION, ScratchSpace, truncate_lineage
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import DIMENSIONS, FACT_QUARANTINE, FACT_SALES, StarSchema, Table

log = logging.getLogger(__name__)


def look_up_stored_keys(
    raw: DataFrame, customers: DataFrame, services: DataFrame
) -> DataFrame:
    """Return ledger sales that match both a stored customer and service, and log unmatched counts."""
    keyed_sales = star.with_stored_keys(ledger.clean(raw), customers, services)
    date_key_col = date_key(F.col("tanggal")).alias("id_waktu")
    keyed_sales = truncate_lineage(
        keyed_sales.select(
            "row_id", date_key_col, "id_pelanggan", "id_layanan", "jumlah_galon"
        )
    )
    null_count_exprs = (
        F.count_if(F.isnull(key)) for key in ("id_pelanggan", "id_layanan")
    )
    counts = keyed_sales.agg(F.count("*"), *null_count_exprs).first()
    level = logging.WARNING if any(counts[1:]) else logging.INFO
    log.log(
        level,
        "of %d sales, %d have no stored customer and %d no stored service",
        *counts,
    )
    return keyed_sales.dropna()


def merge_ledger(
    raw: DataFrame, target: Warehouse, key_digits: int = DEFAULT_KEY_DIGITS
) -> None:
    """Upsert a ledger's sales into a stored mart by transaction id.

    Existing dimension members keep their keys. Nothing is written until the facts pass validation,
    and new members are inserted before the facts. The job is idempotent: rerunning it, including
    after a failure, creates no duplicates.
    """
    with ScratchSpace(target.spark, compression=COMPRESSION) as scratch:
        typed_ledger, _ = stage_ledger(raw, scratch)
        sales = ledger.select_valid_sales(typed_ledger)

        def union_new_members(table: Table, incoming: DataFrame) -> DataFrame:
            existing = target.read(table, missing_ok=True)
            return existing.unionByName(
                incoming.join(existing, list(table.key), "left_anti")
            )

        merged_dimensions = map(
            union_new_members, DIMENSIONS, star.build_dimensions(sales, key_digits)
        )
        dates, customers, services = scratch.stage_all(*merged_dimensions)
        date_keys = dates.groupBy("tanggal").agg(F.min("id_waktu").alias("id_waktu"))
        keyed_sales = star.with_stored_keys(
            star.number_sales(sales), customers, services
        )
        facts = scratch.stage(
            FACT_SALES.conform(keyed_sales.join(date_keys, "tanggal"))
        )
        quality.enforce_checks(
            [quality.check_unique("duplicate_transaction", facts, "id_transaksi")]
        )

        write_dimensions(sales, target.insert_missing, key_digits)
        target.merge(FACT_SALES, facts)
        publish_quarantine(typed_ledger, target)


def repair_facts(source: StarSchema, target: Warehouse) -> None:
    """Deduplicate a mart's facts and write them to ``target``, with invalid rows in ``fact_quarantine``."""
    with ScratchSpace(target.spark) as scratch:
        deduplicated = source._replace(facts=scratch.stage(source.facts.distinct()))
        violations = scratch.stage_all(
            mart.find_conflicting_ids(deduplicated.facts),
            mart.find_orphan_keys(deduplicated),
        )
        flagged_facts = scratch.stage(
            mart.add_quarantine_reason(deduplicated, *violations)
        )
        valid_facts = FACT_SALES.conform(flagged_facts.filter("reason IS NULL"))
        foreign_keys = {
            f"unknown_{key}": (key, dimension)
            for key, dimension in mart.get_foreign_keys(source).items()
        }
        quality.enforce_checks(
            [
                quality.check_no_nulls("missing_value", valid_facts),
                quality.check_unique(
                    "duplicate_transaction", valid_facts, "id_transaksi"
                ),
                quality.check_foreign_keys(valid_facts, **foreign_keys),
            ]
        )
        target.overwrite(FACT_QUARANTINE, flagged_facts.filter("reason IS NOT NULL"))
        target.overwrite(FACT_SALES, valid_facts)
