"""Helpers for reading streaming sources and starting checkpointed queries.

No stream uses a watermark: sales are entered months late and years are mistyped, so no row can be
dropped as late data. State is therefore kept in RocksDB rather than on the heap.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotmart.session import configured
from depotmart.sources import files
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import Table

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def get_checkpoint_path(target: Warehouse, table: Table) -> str:
    """Return the checkpoint location, inside the warehouse, of the stream that writes ``table``."""
    return f"{target.root}/_streams/{table.name}"


def has_started(target: Warehouse, table: Table) -> bool:
    """Return whether the stream that writes ``table`` has a checkpoint in this warehouse."""
    return files.exists(target.spark, get_checkpoint_path(target, table))


def list_batch_files(target: Warehouse, table: Table, batch_id: int) -> DataFrame:
    """Return the ``uri`` of each input file of a micro-batch, from the checkpoint's source log."""
    checkpoint = get_checkpoint_path(target, table)
    offsets = files.read_text_file(target.spark, f"{checkpoint}/offsets/{batch_id}")
    log_offset = json.loads(offsets.splitlines()[-1])["logOffset"]
    path = f"{checkpoint}/sources/0/{log_offset}"
    path = path if files.exists(target.spark, path) else f"{path}.compact"
    source_log = target.spark.read.json(path, "path string, batchId bigint")
    return source_log.filter(source_log.batchId == log_offset).selectExpr("path AS uri")


def start(
    writer: DataStreamWriter, target: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Start or resume the stream that writes ``table``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If set, the query runs until it is
    stopped; otherwise it processes the available data and terminates. State store defaults fill in
    settings that the session leaves unset and apply to this query only.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", get_checkpoint_path(target, table)
    ).trigger(**trigger)
    state_conf = {
        name: target.spark.conf.get(name, value)
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    with configured(target.spark, state_conf):
        return writer.start()
