"""Shared helpers for operators on a corpus: a table with an integer ``doc_id`` and a ``text``.

Ids may be null or duplicated, so results are joined back to their rows on ``IDENTITY_COLUMNS``, a
composite key of the id and a hash of id and text. Rows with the same key are treated as one
document and get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotmart.session import configured
from depotmart.sources.scratch import ScratchSpace

IDENTITY_COLUMNS = ["doc_key", "doc_hash"]
IDENTITY_SCHEMA = "doc_key bigint, doc_hash bigint"

# Shuffle files are no longer needed once a table is written, so clean them up to free disk space.
LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint, the id type used in all results."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return ``text`` cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def identity_columns() -> list[Column]:
    """Return the expressions for the two ``IDENTITY_COLUMNS``. Neither is ever null."""
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("doc_key"),
        F.xxhash64(doc_id(), text()).alias("doc_hash"),
    ]


def with_identity(docs_df: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid name collisions, and add the identity columns."""
    return docs_df.select(F.struct("*").alias("doc"), *identity_columns())


def stage(df: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize ``df`` in the session's shared directory so that it survives executor loss.

    The table is deleted when ``scratch`` is discarded. Without ``scratch`` it is retained, so it
    can back a lazily evaluated result.
    """
    with configured(df.sparkSession, LOW_DISK_USAGE_CONF):
        return (scratch or ScratchSpace(df.sparkSession)).stage(df)
