"""Map manually entered spreadsheet headers to ledger column names.

Matching uses Python strings because it must be case-sensitive, and Spark's name resolution is not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from depotmart.errors import MissingColumnsError
from depotmart.tables import LEDGER, SHEET_HEADERS


def resolve_headers(sheet: DataFrame) -> DataFrame:
    """Trim each header and rename it to the matching ledger column, resolving aliases.

    If several headers map to one column, the leftmost is used. The rest, and any unknown headers,
    become ``extra_<position>``. These are not loaded into any table but are still compared during
    deduplication.
    """
    names: list[str] = []
    for position, header in enumerate(sheet.columns, start=1):
        header = header.strip()
        name = SHEET_HEADERS.get(header, header)
        names.append(
            name if name in LEDGER.types and name not in names else f"extra_{position}"
        )
    return sheet.toDF(*names)


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns, if any. Reads only the schema."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
