"""DuckDB reference SQL for the sheet export queries."""

from depotmart.queries.ledger_sql import strip_sql, typed
from depotmart.tables import REQUIRED_COLUMNS, SHEET_HEADERS

# One row per CSV record in each file; the header is record 0.
_CSV_RECORDS = r"""
SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no,
    list_transform(
        regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM (
    SELECT file_id, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM sheet_exports
)"""

SHEET_HEADER_MAP = f"""
WITH headers AS (
    SELECT file_id, generate_subscripts(cells, 1) AS position, {strip_sql("unnest(cells)")} AS header
    FROM ({_CSV_RECORDS}) WHERE record_no = 0
), known(header, column_name) AS (VALUES {", ".join(map(str, SHEET_HEADERS.items()))})
SELECT file_id, position, header, column_name,
    CASE WHEN column_name IS NULL THEN 'extra'
        WHEN position = min(position) OVER (PARTITION BY file_id, column_name) THEN 'used'
        ELSE 'shadowed' END AS role
FROM headers LEFT JOIN known USING (header)"""

# Data records from files with all ten required headers. Includes the required columns and an
# array of all fields, padded or truncated to the header length.
SHEET_RECORDS = f"""
WITH layouts AS (
    SELECT file_id, list(if(role = 'used', column_name, '') ORDER BY position) AS layout
    FROM ({SHEET_HEADER_MAP}) GROUP BY file_id HAVING count(*) FILTER (role = 'used') = 10
)
SELECT file_id, record_no,
    list_transform(layout, lambda name, place: coalesce(cells[place], '')) AS under_header,
    {", ".join(f"under_header[list_position(layout, '{name}')] AS {name}" for name in REQUIRED_COLUMNS)}
FROM ({_CSV_RECORDS}) JOIN layouts USING (file_id)
WHERE record_no > 0"""

SHEET_VERDICTS = f"""
WITH sizes AS (SELECT file_id, max(record_no) AS records FROM ({_CSV_RECORDS}) GROUP BY file_id),
given AS (SELECT file_id, list(column_name) AS names FROM ({SHEET_HEADER_MAP}) GROUP BY file_id),
faults AS (
    SELECT file_id, CASE WHEN bool_or(bad_date) THEN 'bad_date'
        WHEN bool_or(bad_money) THEN 'bad_money'
        WHEN bool_or(bad_quantity) THEN 'bad_quantity' END AS bad_cell
    FROM ({typed(SHEET_RECORDS)}) GROUP BY file_id
), files AS (
    SELECT file_id, file_name, coalesce(records, 0) AS record_count,
        list_filter({list(REQUIRED_COLUMNS)}, lambda name: list_position(names, name) IS NULL)
            AS missing_columns,
        CASE WHEN record_count = 0 THEN 'empty'
            WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE bad_cell END AS fault
    FROM sheet_exports
    LEFT JOIN sizes USING (file_id) LEFT JOIN given USING (file_id) LEFT JOIN faults USING (file_id)
)
SELECT file_id, file_name,
    coalesce(fault, if(file_id < max(file_id) FILTER (fault IS NULL) OVER (PARTITION BY file_name),
        'superseded', 'ok')) AS verdict,
    record_count, missing_columns
FROM files"""
