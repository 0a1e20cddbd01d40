"""Deterministic surrogate keys, computed from each row alone without a join or sequence."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotmart.errors import SettingError

# Eight hex digits (32 bits) give a 50% chance of a collision at 77,000 keys. The maximum is 32.
DEFAULT_KEY_DIGITS = 8


def date_key(day: Column) -> Column:
    """Return the date as a yyyymmdd integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def short_hash_key(prefix: str, parts: Sequence[Column], digits: int) -> Column:
    """Return ``prefix`` plus the first ``digits`` hex digits of the ``_``-joined parts' MD5."""
    if not 1 <= digits <= 32:
        raise SettingError(f"a key has 1 to 32 hex digits, not {digits}")
    return F.concat(
        F.lit(prefix), F.substring(F.md5(F.concat_ws("_", *parts)), 1, digits)
    )


def customer_key(
    name: Column, customer_type: Column, digits: int = DEFAULT_KEY_DIGITS
) -> Column:
    """Build a customer's surrogate key from the cleaned name and customer type."""
    return short_hash_key("PLG_", [name, customer_type], digits)


def service_key(service: Column, digits: int = DEFAULT_KEY_DIGITS) -> Column:
    """Build a service's surrogate key from its cleaned name."""
    return short_hash_key("LYN_", [service], digits)


def transaction_key(
    day: Column, name: Column, service: Column, occurrence: Column
) -> Column:
    """Build a transaction key: the MD5 of a string such as ``2024-04-09 00:00:00_umum_antar_1``."""
    timestamp_str = F.concat(day.cast("string"), F.lit(" 00:00:00"))
    return F.md5(
        F.concat_ws("_", timestamp_str, name, service, occurrence.cast("string"))
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte hash of the columns, for use where they would bloat a shuffle or stream.

    Values are hashed as a JSON array to distinguish null from blank and preserve field boundaries.
    """
    values = F.array(*(F.col(name).cast("string") for name in columns))
    return F.unhex(F.sha2(F.to_json(values), 256))
