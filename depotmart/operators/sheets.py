"""Parse CSV sheet exports whose column layouts differ between files.

Spark's CSV reader applies one header to all files, so this module splits files into records and
cells with built-in regex functions and parses each file using its own header. The input has one
row per export: ``file_id`` (higher is newer), ``file_name`` (the sheet) and ``csv_text``. Export
size is bounded by spreadsheet limits, so data volume grows with the number of exports.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.errors import MissingColumnsError
from depotmart.functions.text import null_to_blank, strip
from depotmart.operators import ledger
from depotmart.operators.frames import with_columns_no_pushdown, alias_columns
from depotmart.operators.skew import join_null_safe
from depotmart.tables import DATA_COLUMNS, NOTE_HEADERS, REQUIRED_COLUMNS, SHEET_HEADERS

# A quote only opens a quoted cell at the start of the cell; elsewhere it is a literal. Possessive
# quantifiers never backtrack, so cells of any length match in constant stack space.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_OPEN_QUOTE_PATTERN}"?+|"|\r(?!\n))++'
_CELL_PATTERN = rf',((?:{_OPEN_QUOTE_PATTERN}"?+)?+[^,]*+)'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_VALID_QUOTING_PATTERN = rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+)(?:,|\z))*+\z'
_BOM_PATTERN = r"^\x{FEFF}"

_FILE_BLOCK_BITS = 10
_FILE_COLUMNS = (
    "file_id",
    "file_name",
    "record_count",
    "missing_columns",
    "well_quoted",
)

RECORD_ORDER = ("file_id", "record_no")


def file_block() -> Column:
    """Return a block ID covering up to 1,024 consecutive exports, for parallel record numbering."""
    return F.shiftright("file_id", _FILE_BLOCK_BITS)


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted cell."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def is_well_quoted(record: Column) -> Column:
    """Check that every quoted cell in a record is closed, with no text after the closing quote."""
    return ~record.contains('"') | record.rlike(_VALID_QUOTING_PATTERN)


def build_header_map(exports_df: DataFrame) -> DataFrame:
    """Return one row per header cell with its mapped column and role (used, shadowed or extra)."""
    headers_df = _split_exports(exports_df).select(
        "file_id", "positions", F.posexplode("headers").alias("index", "header")
    )
    position = F.col("index").cast("bigint") + 1
    column_name = _map_header_to_column(F.col("header"))
    role = (
        F.when(column_name.isNull(), "extra")
        .when(F.array_contains("positions", position), "used")
        .otherwise("shadowed")
    )
    return headers_df.select(
        "file_id",
        position.alias("position"),
        "header",
        column_name.alias("column_name"),
        role.alias("role"),
    )


def extract_records(exports_df: DataFrame) -> DataFrame:
    """Extract the ten required columns as strings, skipping files that lack any of them."""
    return (
        _explode_records(exports_df)
        .filter("record_no IS NOT NULL")
        .select(*RECORD_ORDER, *REQUIRED_COLUMNS)
    )


def parse_records(exports_df: DataFrame, *, keep_repeats: bool = False) -> DataFrame:
    """Parse records using the ledger's parsing rules and attach file-level metadata.

    Unless ``keep_repeats`` is set, records are deduplicated within each file on all columns in the
    header, keeping the first. A file that yields no records gets one row with a null ``record_no``.
    """
    records_df = _explode_records(exports_df)
    if not keep_repeats:
        records_df = ledger.dedup_rows(records_df, order="record_no")
    return ledger.parse_columns(records_df).select(
        *_FILE_COLUMNS, "record_no", *REQUIRED_COLUMNS
    )


def validate_exports(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file, with ``verdict`` set to its first validation error or ``ok``."""
    error_flags = {
        error: F.bool_or(has_error)
        for error, has_error in ledger.build_error_conditions().items()
    }
    verdict = F.when(~F.col("well_quoted"), "bad_quoting")
    verdict = verdict.when(F.col("record_count") == 0, "empty")
    verdict = verdict.when(F.size("missing_columns") > 0, "missing_columns")
    for error in error_flags:
        verdict = verdict.when(F.col(error), error)
    return (
        parsed_df.groupBy(*_FILE_COLUMNS)
        .agg(*alias_columns(error_flags))
        .withColumn("verdict", verdict.otherwise("ok"))
        .select("file_id", "file_name", "verdict", "record_count", "missing_columns")
    )


def get_latest_valid_exports(validation_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each sheet's latest valid export, ignoring invalid ones."""
    valid_df = validation_df.filter("verdict = 'ok'")
    return valid_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def mark_superseded(validation_df: DataFrame) -> DataFrame:
    """Change ``ok`` to ``superseded`` for all but the latest valid export of each sheet."""
    latest_df = get_latest_valid_exports(validation_df).withColumnRenamed(
        "file_id", "newest"
    )
    is_superseded = (F.col("verdict") == "ok") & (F.col("file_id") < F.col("newest"))
    return (
        join_null_safe(validation_df, latest_df, ["file_name"])
        .withColumn(
            "verdict", F.when(is_superseded, "superseded").otherwise(F.col("verdict"))
        )
        .select(validation_df.columns)
    )


def records_to_ledger(records_df: DataFrame) -> DataFrame:
    """Combine the records of a sheet's files into one raw ledger, using each file's own header.

    ``records_df`` has ``file``, ``saved_at``, ``text`` and a ``row_id`` that is null for headers.
    Entry times are unavailable, so ``saved_at`` is used as ``entered_at``. Unmapped cells are
    collected in ``extra``.
    """
    headers_df = records_df.filter("row_id IS NULL").select("file", "text")
    layouts_df = _resolve_header(
        headers_df, F.col("text"), DATA_COLUMNS, SHEET_HEADERS | NOTE_HEADERS
    )
    data_df = records_df.filter("row_id IS NOT NULL")
    used_layouts_df = layouts_df.join(
        data_df.select("file").distinct(), "file", "left_semi"
    )
    missing_columns = (
        used_layouts_df.select(F.explode("missing_columns")).distinct().collect()
    )
    if missing_required := [
        name for name in REQUIRED_COLUMNS if (name,) in missing_columns
    ]:
        raise MissingColumnsError(missing_required)
    # Broadcast the layouts (one per file); a shuffle would send all of a file's records to one task.
    layouts_df = F.broadcast(
        layouts_df.select("file", "positions", _unused_positions().alias("unused"))
    )
    data_df = join_null_safe(data_df, layouts_df, ["file"])
    data_df = data_df.withColumn("cells", _split_cells(F.col("text")))
    data_df = data_df.select(
        "row_id", F.col("saved_at").alias("entered_at"), *_project_cells(DATA_COLUMNS)
    )
    return data_df.withColumn("extra", F.to_json("others")).drop("others")


def _split_exports(exports_df: DataFrame) -> DataFrame:
    """Split each file into records and resolve its header, once per file."""
    text = F.regexp_replace(null_to_blank(F.col("csv_text")), _BOM_PATTERN, "")
    lines = F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    files_df = with_columns_no_pushdown(exports_df, {"lines": lines}).drop("csv_text")
    record_count = F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint")
    well_quoted = F.forall("lines", is_well_quoted)
    files_df = files_df.withColumns(
        {"record_count": record_count, "well_quoted": well_quoted}
    )
    return _resolve_header(files_df, F.get("lines", 0), REQUIRED_COLUMNS, SHEET_HEADERS)


def _resolve_header(
    files_df: DataFrame,
    header_line: Column,
    expected_columns: Sequence[str],
    header_map: Mapping[str, str],
) -> DataFrame:
    """Add ``headers``, the ``positions`` of the expected columns, and ``missing_columns``."""
    headers = F.transform(_split_cells(header_line), lambda header: strip(header))
    files_df = files_df.withColumn("headers", F.coalesce(headers, F.array()))
    files_df = files_df.withColumn(
        "columns",
        F.transform("headers", lambda h: _map_header_to_column(h, header_map)),
    )
    expected_names = F.array(*map(F.lit, expected_columns))
    return with_columns_no_pushdown(
        files_df,
        {
            "missing_columns": F.array_except(expected_names, "columns"),
            "positions": F.transform(
                expected_names, lambda name: F.array_position("columns", name)
            ),
        },
    )


def _explode_records(exports_df: DataFrame) -> DataFrame:
    """Return each record's required columns, with the header's remaining columns in ``others``."""
    has_required_columns = F.size("missing_columns") == 0
    files_df = _split_exports(exports_df).withColumn("unused", _unused_positions())
    data_lines = F.when(has_required_columns, F.slice("lines", 2, F.size("lines")))
    records_df = files_df.select(
        *_FILE_COLUMNS,
        "positions",
        "unused",
        F.posexplode_outer(data_lines).alias("index", "line"),
    ).withColumn("cells", _split_cells(F.col("line")))
    record_no = (F.col("index").cast("bigint") + 1).alias("record_no")
    return records_df.select(
        *_FILE_COLUMNS, record_no, *_project_cells(REQUIRED_COLUMNS)
    )


def _unused_positions() -> Column:
    all_positions = F.sequence(
        F.lit(1).cast("bigint"), F.size("headers").cast("bigint")
    )
    return F.array_except(all_positions, "positions")


def _project_cells(expected_columns: Sequence[str]) -> list[Column]:
    def get_cell(position: Column) -> Column:
        return null_to_blank(F.get("cells", position.cast("int") - 1))

    mapped_columns = (
        get_cell(F.col("positions")[index]).alias(name)
        for index, name in enumerate(expected_columns)
    )
    return [*mapped_columns, F.transform("unused", get_cell).alias("others")]


def _split_cells(line: Column) -> Column:
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _map_header_to_column(
    header: Column, header_map: Mapping[str, str] = SHEET_HEADERS
) -> Column:
    map_expr = F.create_map(
        *(F.lit(text) for pair in header_map.items() for text in pair)
    )
    return F.try_element_at(map_expr, header)
