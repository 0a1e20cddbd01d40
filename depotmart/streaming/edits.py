"""Incrementally maintain daily demand from a stream of sheet edits.

The ledger is never rewritten. ``row_version_log`` records each version of a sheet row that takes
effect. ``sale_copy_log`` records changes to each distinct sale's reference count (its number of
copies), and a sale is included while that count is positive. Both logs are clustered by a hash of
their key, so a micro-batch reads only the slots it touches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotmart.functions.keys import row_digest
from depotmart.operators import ledger
from depotmart.operators.edits import (
    to_versioned_ledger,
    get_edited_ids,
    get_latest_edits,
)
from depotmart.session import run_concurrently
from depotmart.sources.scratch import ScratchSpace
from depotmart.sources.warehouse import BATCH_ID_COLUMN, Warehouse
from depotmart.streaming.runner import has_started, start
from depotmart.tables import (
    DATA_COLUMNS,
    DEMAND_CHANGE_LOG,
    EDITED_DEMAND,
    ROW_VERSION_LOG,
    SALE_COPY_LOG,
)

_INITIAL_BATCH_ID = -1
_SALE_COLUMNS = ("digest", "ds", "gallons")


def start_edited_demand_stream(
    raw_ledger: DataFrame, edits: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``edited_demand`` as the daily sales of ``raw_ledger`` with all edits so far applied.

    The ledger is read only when the stream is started for the first time.
    """
    if not has_started(target, EDITED_DEMAND):
        with ScratchSpace(target.spark) as scratch:
            versions = scratch.stage(
                _with_weight(_to_version_rows(to_versioned_ledger(raw_ledger)), 1)
            )
            _log_version_changes(versions, _INITIAL_BATCH_ID, target)
    writer = edits.writeStream.foreachBatch(partial(apply_batch, target=target))
    return start(writer, target, EDITED_DEMAND, every)


def apply_batch(edits: DataFrame, batch_id: int, target: Warehouse) -> None:
    """Retract each edited row's current version and add its latest one.

    For a stale edit these are the same version, so their weights cancel out.
    """
    with ScratchSpace(target.spark) as scratch:
        history = target.read_batches(
            ROW_VERSION_LOG, before=batch_id, near=edits
        ).drop(BATCH_ID_COLUMN)
        current = get_latest_edits(
            history.join(get_edited_ids(edits), "row_id", "left_semi")
        )
        latest = get_latest_edits(current.unionByName(_to_version_rows(edits)))
        changes = _with_weight(latest, 1).unionByName(_with_weight(current, -1))
        _log_version_changes(scratch.stage(changes), batch_id, target)


def _to_version_rows(rows: DataFrame) -> DataFrame:
    """Convert rows to the version log schema. The digest is null unless the row is a valid sale."""
    is_active = ledger.has_required_keys() & ~F.col("is_deleted")
    parsed = ledger.parse_columns(
        rows.withColumn("digest", F.when(is_active, row_digest(DATA_COLUMNS)))
    )
    log_columns = {
        "digest": F.when(ledger.is_readable(), F.col("digest")),
        "ds": F.col("tanggal"),
        "gallons": F.col("jumlah_galon"),
    }
    return ROW_VERSION_LOG.conform(parsed.withColumns(log_columns))


def _with_weight(versions: DataFrame, weight: int) -> DataFrame:
    return versions.withColumn("weight", F.lit(weight))


def _log_version_changes(changes: DataFrame, batch_id: int, target: Warehouse) -> None:
    """Log staged additions (weight 1) and retractions (weight -1), then rebuild ``edited_demand``."""
    sales = changes.filter("digest IS NOT NULL")
    count_deltas = (
        sales.groupBy(*_SALE_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
    history = target.read_batches(SALE_COPY_LOG, before=batch_id, near=sales)
    logs = [
        (ROW_VERSION_LOG, changes.filter("weight = 1")),
        (SALE_COPY_LOG, count_deltas),
        (DEMAND_CHANGE_LOG, _compute_demand_changes(history, count_deltas)),
    ]
    writes = (
        partial(target.write_batch, table, batch_id, rows) for table, rows in logs
    )
    run_concurrently(target.spark, *writes)
    daily = target.read_batches(DEMAND_CHANGE_LOG).groupBy("ds")
    daily = daily.agg(
        F.sum("sale_rows").alias("sale_rows"), F.sum("gallons").alias("gallons")
    )
    target.overwrite(EDITED_DEMAND, daily.filter("sale_rows > 0"))


def _compute_demand_changes(history: DataFrame, count_deltas: DataFrame) -> DataFrame:
    """Compute the net daily change from sales whose reference count rose from or fell to zero."""
    previous_counts = history.groupBy("digest").agg(F.sum("weight").alias("had"))
    count_before = F.coalesce("had", F.lit(0))
    change = (count_before + F.col("weight") > 0).cast("int") - (count_before > 0).cast(
        "int"
    )
    return (
        count_deltas.join(previous_counts, "digest", "left")
        .groupBy("ds")
        .agg(
            F.sum(change).alias("sale_rows"),
            F.sum(change * F.col("gallons")).alias("gallons"),
        )
    )
