"""Read a folder of CSV sheet exports as one row per file.

Files are named ``<number>@<sheet name>.csv`` and may be in subfolders. The number is unique and
increases with each export; characters of the sheet name that are unsafe in a file name are
percent-encoded.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotmart.session import read_with_conf
from depotmart.sources import files

CSV_FILE_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}

_EXPORT_PATH_PATTERN = r"/(-?[0-9]+)@((?:[^/]|/\+)*+)(?<=\.(?i:csv))$"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark's default file open cost is 4 MB, which would create one task per 32 small exports.
_SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "2k",
    "spark.sql.files.maxPartitionBytes": "8m",
}
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 2**31 - 1
}

# Names too long for one path segment are split across nested subfolders.
_MAX_SEGMENT_LENGTH = 200
_SEGMENT_SEPARATOR = "/+"


def build_export_path(file_id: int, sheet_name: str) -> str:
    """Return the path an export should be written to, relative to the export folder."""
    name = quote(sheet_name, safe="")
    segments = (
        name[start : start + _MAX_SEGMENT_LENGTH]
        for start in range(0, len(name), _MAX_SEGMENT_LENGTH)
    )
    return f"{file_id}@{_SEGMENT_SEPARATOR.join(segments)}.csv"


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read every export in the folder as ``file_id``, ``file_name`` and ``csv_text``."""

    def read(session: SparkSession) -> DataFrame:
        files_df = session.read.load(folder, "binaryFile", **CSV_FILE_OPTIONS)
        return with_empty_exports(
            _parse_export_paths(_decode_file_contents(files_df)),
            files.list_input_files(files_df),
        )

    return read_with_conf(spark, _get_read_conf(spark, folder), read)


def read_exports_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the exports as a stream. Zero-byte files trigger a micro-batch but produce no rows."""
    options = (
        {**CSV_FILE_OPTIONS, "maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else CSV_FILE_OPTIONS
    )

    def read_stream(session: SparkSession) -> DataFrame:
        return _decode_file_contents(
            session.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **options)
        )

    return _parse_export_paths(
        read_with_conf(spark, _get_read_conf(spark, folder), read_stream)
    )


def with_empty_exports(exports: DataFrame, listed_files: DataFrame) -> DataFrame:
    """Add a row for each zero-byte file, which has a ``uri`` in ``listed_files`` but is not scanned."""
    listed_files = _parse_export_paths(listed_files.withColumn("csv_text", F.lit("")))
    return exports.unionByName(listed_files.join(exports, "file_id", "left_anti"))


def _get_read_conf(spark: SparkSession, folder: str) -> dict[str, object]:
    """Return the Spark settings for reading many small files from ``folder``.

    On a local or mounted file system, listing on the driver is cheaper than collecting file
    statuses from tasks. On remote storage each lookup is a request, so listing stays parallel.
    """
    is_mounted = files.qualify_path(spark, folder).startswith("file:")
    return _SMALL_FILES_CONF | (_DRIVER_LISTING_CONF if is_mounted else {})


def _decode_file_contents(binary_files: DataFrame) -> DataFrame:
    return binary_files.selectExpr(
        "_metadata.file_path AS uri", "string(content) AS csv_text"
    )


def _parse_export_paths(df: DataFrame) -> DataFrame:
    invalid_name_error = F.raise_error(
        F.concat(F.lit("not named <number>@<sheet name>.csv: "), "uri")
    )
    file_id = F.regexp_extract("uri", _EXPORT_PATH_PATTERN, 1).try_cast("bigint")
    encoded_name = F.replace(
        F.regexp_extract("uri", _EXPORT_PATH_PATTERN, 2), F.lit(_SEGMENT_SEPARATOR)
    )
    # Decode twice: URI to file name, then file name to sheet name.
    sheet_name = _url_decode(
        _url_decode(F.regexp_replace(encoded_name, r"(?i)\.csv$", ""))
    )
    return df.select(
        F.coalesce(file_id, invalid_name_error).alias("file_id"),
        sheet_name.alias("file_name"),
        "csv_text",
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
