"""Streaming queries over raw ledger rows that keep all their state in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotmart.functions.keys import row_digest
from depotmart.operators import audits, ledger
from depotmart.sources.scratch import ScratchSpace
from depotmart.sources.warehouse import Warehouse
from depotmart.streaming.runner import start
from depotmart.tables import DATA_COLUMNS, DAILY_SALES, DISTINCT_ROWS, ENTRY_QUALITY

NUM_SALT_BUCKETS = 16


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Drop rows with null keys and emit the data columns of each distinct row on first arrival.

    State holds digests rather than full rows. Streaming deduplication has no map-side combine, so a
    salted pass runs first to keep a heavily duplicated row from skewing a single task.
    """
    salt = F.pmod(F.hash("row_id"), F.lit(NUM_SALT_BUCKETS))
    return (
        ledger.drop_null_keys(rows)
        .select(
            *DATA_COLUMNS, row_digest(DATA_COLUMNS).alias("digest"), salt.alias("salt")
        )
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .select(*DATA_COLUMNS)
    )


def append_distinct_rows(
    rows: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct ledger row to ``ledger_distinct`` exactly once."""
    writer = deduplicate_stream(rows).writeStream.format("parquet")
    return start(
        writer.option("path", target.path(DISTINCT_ROWS)), target, DISTINCT_ROWS, every
    )


def keep_daily_sales(
    rows: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_sales`` as the running totals per sale date and service.

    Each micro-batch upserts the totals that changed. They are absolute values rather than
    increments, so replays are idempotent.
    """

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(target.spark) as scratch:
            target.merge(DAILY_SALES, scratch.stage(batch_df))

    totals = (
        ledger.parse_columns(deduplicate_stream(rows))
        .filter(ledger.is_readable())
        .groupBy(F.col("tanggal").alias("ds"), "jenis_layanan")
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("jumlah_galon").alias("gallons"),
            F.sum("total_pendapatan").alias("revenue"),
        )
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, target, DAILY_SALES, every)


def keep_entry_quality(
    rows: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``entry_quality``. It has only one row per day, so each micro-batch overwrites it."""
    writer = audits.entry_quality(rows).writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: target.overwrite(ENTRY_QUALITY, batch_df)
    )
    return start(writer, target, ENTRY_QUALITY, every)
