"""Incrementally load the star schema so it matches a full load of all ledger rows received."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotmart.errors import SettingError
from depotmart.functions.keys import DEFAULT_KEY_DIGITS, row_digest
from depotmart.operators import edits, ledger, star
from depotmart.plans.corrections import merge_fact_changes, write_dimensions
from depotmart.session import run_concurrently
from depotmart.sources.scratch import COMPRESSION, ScratchSpace
from depotmart.sources.warehouse import BATCH_ID_COLUMN, Warehouse
from depotmart.streaming.runner import has_started, start
from depotmart.tables import (
    DATA_COLUMNS,
    FACT_SALES,
    QUARANTINE_LOG,
    REQUIRED_COLUMNS,
    SALE_KEYS,
    SALES_LOG,
)

# A batch is large if its sales exceed this fraction of those already logged for its months.
LARGE_BATCH_SHARE = 0.1


def keep_star(
    rows: DataFrame,
    target: Warehouse,
    every: str | None = None,
    key_digits: int = DEFAULT_KEY_DIGITS,
) -> StreamingQuery:
    """Load ledger rows into the star schema as they arrive, in any order.

    The stream assigns sale sequence numbers from its own log, so it cannot take over a star schema
    that another job built.
    """
    if target.exists(FACT_SALES) and not has_started(target, FACT_SALES):
        raise SettingError(f"{target.root} holds a star that this stream did not build")
    load = partial(load_batch, target=target, key_digits=key_digits)
    return start(rows.writeStream.foreachBatch(load), target, FACT_SALES, every)


def load_batch(
    rows: DataFrame, batch_id: int, target: Warehouse, key_digits: int
) -> None:
    """Log a micro-batch's sales, then update the facts for each affected customer and day.

    A late row can sort earlier within its day and shift the ids of existing facts. Facts for those
    days are built from the log with and without the batch, and the diff is merged. Earlier batches
    in the log are immutable, so a replay produces the same diff.

    For a large batch, the diff costs more than rebuilding the affected monthly partitions, which a
    merge rewrites anyway. Those partitions are instead built once from the log and overwritten.
    """
    with ScratchSpace(target.spark, compression=COMPRESSION) as scratch:
        deduplicated = ledger.validate_ledger(rows, rescan=True).withColumn(
            "digest", row_digest(DATA_COLUMNS)
        )
        parsed = ledger.parse_columns(deduplicated.select(SALES_LOG.columns))
        staged_rows, counts = scratch.stage_counting(
            parsed, sales=F.count_if(ledger.is_readable())
        )
        new_sales = SALES_LOG.conform(staged_rows.filter(ledger.is_readable()))
        history = target.read_batches(SALES_LOG, before=batch_id, near=new_sales).drop(
            BATCH_ID_COLUMN
        )
        if counts["sales"] > LARGE_BATCH_SHARE * history.count():
            stage, publish = _stage_monthly_facts, partial(
                target.replace_periods, FACT_SALES
            )
        else:
            stage, publish = _stage_fact_changes, partial(
                merge_fact_changes, target=target
            )
        staged_output, *_ = run_concurrently(
            target.spark,
            lambda: stage(history, new_sales, scratch, key_digits),
            lambda: target.write_batch(SALES_LOG, batch_id, new_sales),
            lambda: target.write_batch(
                QUARANTINE_LOG, batch_id, ledger.select_invalid_rows(staged_rows)
            ),
            lambda: write_dimensions(new_sales, target.insert_missing, key_digits),
        )
        publish(staged_output)


def _stage_monthly_facts(
    history: DataFrame, new_sales: DataFrame, scratch: ScratchSpace, key_digits: int
) -> DataFrame:
    deduplicated = ledger.dedup_rows(history.unionByName(new_sales), rescan=True)
    sales = scratch.stage(deduplicated.select("row_id", *REQUIRED_COLUMNS))
    facts = scratch.stage(star.build_fact_sales(star.number_sales(sales), key_digits))
    edits.require_unique_ids(facts)
    return facts


def _stage_fact_changes(
    history: DataFrame, new_sales: DataFrame, scratch: ScratchSpace, key_digits: int
) -> DataFrame:
    scope = edits.id_scope(*map(F.col, SALE_KEYS))
    affected_sales = edits.filter_by_scopes(
        history, scope, new_sales.select(scope.alias("scope")).distinct()
    )
    sales = scratch.stage(
        affected_sales.withColumn("row_before", F.col("row_id"))
        .unionByName(new_sales, allowMissingColumns=True)
        .groupBy("digest", *REQUIRED_COLUMNS)
        .agg(
            F.min("row_before").alias("row_before"), F.min("row_id").alias("row_after")
        )
    )

    def build_facts(row_id_col: str) -> DataFrame:
        snapshot = sales.withColumnRenamed(row_id_col, "row_id").filter(
            "row_id IS NOT NULL"
        )
        return star.build_fact_sales(star.number_sales(snapshot), key_digits)

    return scratch.stage(
        edits.fact_changes(build_facts("row_before"), build_facts("row_after"))
    )
