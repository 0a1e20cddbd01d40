"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
from functools import partial
from itertools import count
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.session import is_local, run_concurrently
from depotmart.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Hex keys make up most of a fact row. Snappy does not compress them, while zstd halves their size.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise SettingError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="depotmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/depotmart-{label}-{uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a reliable checkpoint so it can be read several times."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


class ScratchSpace:
    """A temporary directory of Parquet tables that a job creates and deletes when it finishes.

    Unlike a checkpoint, a staged table supports column pruning and gives the optimizer accurate
    size statistics. A new directory is used under ``parent``, which defaults to the checkpoint
    directory. ``compression`` defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str | None = None,
        *,
        compression: str | None = None,
    ):
        self.spark = spark
        self._compression = compression
        self._folder = (
            f"{parent}/{uuid4().hex}" if parent else new_scratch_path(spark, "scratch")
        )
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def new_path(self) -> str:
        """Return a unique path for the next staged table."""
        return f"{self._folder}/{next(self._numbers)}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.parquet(path, compression=self._compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Stage several independent DataFrames concurrently."""
        return run_concurrently(self.spark, *(partial(self.stage, df) for df in dfs))

    def stage_counting(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Stage ``df``, collecting its row count (``"rows"``) and ``metrics`` during the write."""
        observation, metrics = Observation(), {"rows": F.count("*"), **metrics}
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        return self.stage(observed_df), observation.get

    def discard(self) -> None:
        """Delete the scratch directory and all tables staged in it."""
        fs, hadoop_path = files.resolve_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)
