"""Helpers for creating and configuring a SparkSession and running concurrent actions on it."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; every job also runs in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # A load or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, listing a batch of exports launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    name: str = "depotmart", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``conf``.

    The master and resource settings come from the launcher.
    """
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks per stage, at least one per core.

    A cluster may still be scaling up, so its shuffle partition count is used if that is higher.
    """
    partitions = (
        0 if is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Apply runtime config inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_with_conf(
    spark: SparkSession,
    conf: Mapping[str, object],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return a DataFrame in ``spark`` whose file listing and splitting always use ``conf``.

    A file source uses the config of the session that created it, whenever it is evaluated. The
    source is therefore created in a copy of this session and returned through a global temp view,
    so ``conf`` does not affect other queries.
    """
    read_session = spark.newSession()
    view_name = f"source_{uuid4().hex}"
    initial_conf = read_session.conf.getAll
    for key, value in spark.conf.getAll.items() - initial_conf.items():
        # A later builder may have recorded static configs, which have no effect and cannot be set.
        with suppress(AnalysisException):
            read_session.conf.set(key, value)
    for key, value in conf.items():
        read_session.conf.set(key, value)
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Returns results in input order. If an action fails, the rest finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
