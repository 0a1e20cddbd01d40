"""A directory of named Parquet tables, with the write modes that the jobs need.

Every write except a plain append is idempotent and can be retried after a failure. Plain Parquet
has no locking, so only one job may write to a table at a time.
"""

import json
import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotmart.errors import PendingMergeError, SettingError
from depotmart.operators.sieve import key_hash
from depotmart.operators.skew import join_null_safe, split_by_keys
from depotmart.session import configured
from depotmart.sources import files
from depotmart.sources.scratch import COMPRESSION, ScratchSpace, new_scratch_path
from depotmart.tables import STAR_TABLES, StarSchema, Table

PERIOD_COLUMN = "periode"
SLOT_COLUMN = "slot"
BATCH_ID_COLUMN = "batch_id"

# A period is large if it has at least _LARGE_PERIOD_ROWS rows and 1 / _MAX_LARGE_PERIODS of all rows.
_LARGE_PERIOD_ROWS = 1000
_MAX_LARGE_PERIODS = 128

log = logging.getLogger(__name__)


class Warehouse:
    """Parquet tables under ``root``, one directory each, partitioned by period if they declare one.

    If ``database`` is set, written tables are also registered under it in the Spark catalog, so
    that SQL users and dashboards can query them by name.

    Writing a partitioned table evaluates the input more than once, so stage expensive DataFrames.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.database = database

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table, *, missing_ok: bool = False) -> DataFrame:
        """Read the table. With ``missing_ok``, return an empty DataFrame if it does not exist.

        Raises ``PendingMergeError`` if an interrupted merge may have left a partition missing.
        """
        if missing_ok and not self.exists(table):
            return self._no_rows(table.ddl)
        if files.read_text_file(self.spark, self._pending_note(table)):
            raise PendingMergeError(
                f"{self.path(table)} is half merged; run that merge again"
            )
        return self._scan(table, self.path(table)).select(table.columns)

    def read_star(self) -> StarSchema:
        """Read the four tables of the star schema."""
        return StarSchema(*(self.read(table) for table in STAR_TABLES))

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(table, rows, self.path(table), "overwrite")
        self._list_in_catalog(table)
        log.info("replaced %s", self.path(table))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table."""
        # With the default attempt id, the commit would also publish a killed job's leftover output.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**30) + 1
        }
        self._write(table, rows, self.path(table), "append", **attempt_options)
        self._list_in_catalog(table)

    def insert_missing(self, table: Table, rows: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet; existing rows are never updated."""
        existing = self.read(table, missing_ok=True)
        self.append(table, rows.join(existing, list(table.key), "left_anti"))

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        *,
        near: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows with the same key, and delete the keys in ``deletes``.

        Only partitions with a replaced or deleted row are rewritten; the others are appended to.
        ``near`` prunes the key lookup to the partitions that its rows belong to. The inputs are
        evaluated more than once, so pass staged DataFrames that do not depend on the table.
        """
        self.recover(table)
        rows = table.conform(rows)
        if self.exists(table):
            changes = rows if deletes is None else rows.union(table.conform(deletes))
            existing = _prune_partitions(
                self._scan(table, self.path(table)), table, near
            )
            # Matching on hashes is safe: a collision only rewrites a partition with the same rows.
            hash_col = key_hash(changes, table.key).alias("_hash")
            hashes = changes.select(hash_col).distinct()
            matched = join_null_safe(
                existing.select(hash_col, PERIOD_COLUMN), hashes, ["_hash"], "left_semi"
            )
            periods = _collect_distinct_periods(matched, PERIOD_COLUMN)
            if periods:
                old_rows = existing.filter(F.col(PERIOD_COLUMN).isin(periods)).drop(
                    PERIOD_COLUMN
                )
                _, unchanged = split_by_keys(
                    old_rows, changes.select(*table.key).distinct(), table.key
                )
                in_rewritten_period = F.expr(table.period).isin(periods)
                new_rows = rows.filter(in_rewritten_period)
                self._replace_periods(
                    table,
                    periods,
                    unchanged.unionByName(new_rows),
                    old_rows.unionByName(new_rows),
                )
                rows = rows.filter(~in_rewritten_period)
        self.append(table, rows)

    def replace_periods(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, which should already be staged."""
        self.recover(table)
        self._replace_periods(
            table, _collect_distinct_periods(rows, table.period), rows
        )
        self._list_in_catalog(table)

    def recover(self, table: Table) -> None:
        """Complete the partition overwrite of a pending or interrupted merge, if there is one."""
        marker = files.read_text_file(self.spark, self._pending_note(table))
        if not marker:
            return
        pending = json.loads(marker)
        staging_path = f"{self.root}/{pending['path']}"
        rows = self._scan(table, staging_path)
        _write_partitioned(
            rows, self.path(table), "overwrite", partitionOverwriteMode="dynamic"
        )
        for period in map(int, pending["periods"]):
            # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
            if not files.exists(self.spark, f"{staging_path}/{PERIOD_COLUMN}={period}"):
                partition_path = f"{self.path(table)}/{PERIOD_COLUMN}={period}"
                self._no_rows(table.ddl).write.parquet(partition_path, "overwrite")
        files.write_text_file(self.spark, self._pending_note(table), "")

    def write_batch(self, table: Table, batch_id: int, rows: DataFrame) -> None:
        """Write one micro-batch to a log table; replaying the batch overwrites it."""
        self._write(
            table, rows, f"{self.path(table)}/{BATCH_ID_COLUMN}={batch_id}", "overwrite"
        )

    def read_batches(
        self, table: Table, *, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a log table, including each row's ``batch_id``.

        ``before`` filters to earlier batches. ``near`` prunes the scan to the periods or slots that
        its rows belong to.
        """
        if not self.exists(table):
            return self._no_rows(f"{table.ddl}, {BATCH_ID_COLUMN} bigint")
        rows = self._scan(table, self.path(table), BATCH_ID_COLUMN)
        if before is not None:
            rows = rows.filter(F.col(BATCH_ID_COLUMN) < before)
        return _prune_partitions(rows, table, near).drop(PERIOD_COLUMN, SLOT_COLUMN)

    def _replace_periods(
        self,
        table: Table,
        periods: Sequence[int],
        rows: DataFrame,
        sizing_df: DataFrame | None = None,
    ) -> None:
        # Spark replaces partitions one at a time, so keep the staged data until all are committed.
        # It is briefly the only copy, so stage it in the warehouse rather than in temporary storage.
        scratch = ScratchSpace(self.spark, f"{self.root}/_merges")
        staging_path = scratch.new_path()
        self._write(table, rows, staging_path, "error", sizing_df)
        pending = {
            "path": staging_path.removeprefix(f"{self.root}/"),
            "periods": periods,
        }
        files.write_text_file(
            self.spark, self._pending_note(table), json.dumps(pending)
        )
        self.recover(table)
        scratch.discard()

    def _list_in_catalog(self, table: Table) -> None:
        if not self.database:
            return
        name = f"{self.database}.{table.name}"
        location = self.path(table).replace("'", "\\'")
        self._unlist_if_elsewhere(name, table)
        partition_clause = (
            f"PARTITIONED BY ({PERIOD_COLUMN} bigint)" if table.period else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partition_clause} "
            f"LOCATION '{location}'"
        )
        if table.period:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def _unlist_if_elsewhere(self, name: str, table: Table) -> None:
        """Drop the catalog entry if it points to another location.

        Raises ``SettingError`` if that table is not external, as dropping it would delete its data.
        """
        if not self.spark.catalog.tableExists(name):
            return
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        if files.qualify_path(self.spark, metadata["location"]) == self.path(table):
            return
        if metadata["type"] != "EXTERNAL":
            raise SettingError(
                f"{name} holds data of its own; drop it or name another database"
            )
        self.spark.sql(f"DROP TABLE {name}")

    def _pending_note(self, table: Table) -> str:
        return f"{self.path(table)}/_PENDING_MERGE"

    def _no_rows(self, schema: str) -> DataFrame:
        # limit(0) lets the optimiser treat the DataFrame as an empty relation.
        return self.spark.createDataFrame([], schema).limit(0)

    def _scan(self, table: Table, path: str, *partition_cols: str) -> DataFrame:
        partition_cols += (
            (PERIOD_COLUMN,) if table.period else (SLOT_COLUMN,) if table.slot else ()
        )
        schema = ", ".join([table.ddl, *(f"{name} bigint" for name in partition_cols)])
        return self.spark.read.schema(schema).parquet(path)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        path: str,
        mode: str,
        sizing_df: DataFrame | None = None,
        **options: object,
    ) -> None:
        """Write ``rows`` to ``path`` using the table's schema and layout.

        ``sizing_df`` should have about as many rows per period as ``rows`` and be cheaper to count.
        """
        rows = table.conform(rows)
        if table.period:
            rows = _repartition_small_periods(
                table, rows, rows if sizing_df is None else sizing_df
            )
            _write_partitioned(
                rows, path, mode, partitionOverwriteMode="static", **options
            )
            return
        if table.slot:
            rows = rows.withColumn(SLOT_COLUMN, F.expr(table.slot))
            rows = rows.hint("rebalance", SLOT_COLUMN).sortWithinPartitions(SLOT_COLUMN)
        else:
            rows = rows.hint("rebalance")
        rows.write.options(**options).parquet(path, mode, compression=COMPRESSION)


def _repartition_small_periods(
    table: Table, rows: DataFrame, sizing_df: DataFrame
) -> DataFrame:
    """Add the period column and shuffle only the small periods, to avoid a small file per task."""
    period = F.expr(table.period)
    row_counts = dict(sizing_df.groupBy(period).count().collect())
    threshold = max(_LARGE_PERIOD_ROWS, sum(row_counts.values()) / _MAX_LARGE_PERIODS)
    large_periods = [
        value
        for value, count in row_counts.items()
        if count >= threshold and value is not None
    ]
    rows = rows.withColumn(PERIOD_COLUMN, period)
    if not large_periods:
        return rows.hint("rebalance", PERIOD_COLUMN)
    is_large = F.coalesce(F.col(PERIOD_COLUMN).isin(large_periods), F.lit(False))
    return rows.filter(is_large).union(
        rows.filter(~is_large).hint("rebalance", PERIOD_COLUMN)
    )


def _write_partitioned(
    rows: DataFrame, path: str, mode: str, **options: object
) -> None:
    """Write Parquet partitioned by period, using concurrent writers to avoid a sort and spill."""
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": _MAX_LARGE_PERIODS + 1}
    with configured(rows.sparkSession, writer_conf):
        rows.write.options(**options).parquet(path, mode, PERIOD_COLUMN, COMPRESSION)


def _prune_partitions(df: DataFrame, table: Table, near: DataFrame | None) -> DataFrame:
    """Filter ``df`` to the periods or slots present in ``near``.

    A period filter prunes partition directories; a slot filter skips Parquet row groups and pages.
    """
    if near is None:
        return df
    column, expression = (
        (SLOT_COLUMN, table.slot) if table.slot else (PERIOD_COLUMN, table.period)
    )
    in_list = ", ".join(map(str, _collect_distinct_periods(near, expression)))
    return df.filter(f"{column} IN ({in_list})" if in_list else "false")


def _collect_distinct_periods(rows: DataFrame, expression: str) -> list[int]:
    """Collect the distinct periods or slots of ``rows``; the calendar or slot range bounds the size."""
    return sorted(row[0] for row in rows.selectExpr(expression).distinct().collect())
