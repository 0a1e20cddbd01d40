"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_URIS_PER_TASK = 5000


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme, so it is unambiguous on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, keeping Spark's file listing in the JVM.

    The URIs are parallelized as an RDD. If embedded in the plan, the optimizer would process them.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jvm.scala.Predef.genericWrapArray(input_files).toSeq()
    uris = spark._jsc.sc().parallelize(
        uris, len(input_files) // _URIS_PER_TASK + 1, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid4().hex}"
    write_text_file(spark, temp_path, text)
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
