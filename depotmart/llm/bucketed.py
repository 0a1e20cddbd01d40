"""Bucketed Parquet datasets that can be joined on their bucket keys without a shuffle."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from depotmart.llm.corpus import LOW_DISK_USAGE_CONF
from depotmart.session import configured


class BucketSpec(NamedTuple):
    """Layout that hashes rows by ``keys`` into ``buckets`` buckets, each sorted by ``order``."""

    buckets: int
    keys: Sequence[str]
    order: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new dataset, with one file per bucket if ``df`` is partitioned to match."""
        with configured(df.sparkSession, LOW_DISK_USAGE_CONF), _temp_table_name(
            df.sparkSession
        ) as table_name:
            writer = df.write.bucketBy(self.buckets, *self.keys).sortBy(*self.order)
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a bucketed dataset, declaring its bucketing and sort order to Spark."""
        escaped_path = path.replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{escaped_path}' "
                f"CLUSTERED BY ({', '.join(self.keys)}) SORTED BY ({', '.join(self.order)}) "
                f"INTO {self.buckets} BUCKETS"
            )
            return spark.table(table_name).select("*")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table. Dropping an external table leaves its files in place.
    """
    table_name = f"bucketed_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
