"""Parsers for manually entered values. Each returns null for malformed input and never raises.

Spark's built-in casts are too lenient (control characters, exponents, ``NaN``), so each cast is
guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotmart.functions.text import is_blank, null_to_blank, extract_full_match

# Use ``\z`` rather than ``$``, which would accept a trailing line break.
_DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"

# Two-digit years at or above the pivot map to 19xx, lower ones to 20xx.
CENTURY_PIVOT = "69"


def parse_day_first_date(text: Column) -> Column:
    """Parse ``9/4/24`` or ``09/04/24`` as 9 April 2024. The entire string must be a valid date."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    century = F.when(year >= CENTURY_PIVOT, "19").otherwise("20")
    iso_date = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(text.rlike(_DAY_FIRST_PATTERN), iso_date.try_cast("date"))


def parse_currency(text: Column) -> Column:
    """Parse whole rupiah: ``Rp6.000``, ``RP 6,000`` and ``6000`` are equal; null or blank is 0.

    Dots and commas are both treated as thousands separators, so ``Rp7.000,50`` is 700050.
    """
    without_symbol = F.replace(F.lower(null_to_blank(text)), F.lit("rp"))
    digits = F.replace(F.replace(without_symbol, F.lit(".")), F.lit(","))
    return F.coalesce(parse_integer(digits), F.when(is_blank(digits), 0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding whitespace."""
    return extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a dot-decimal whose integer part fits in 64 bits, ignoring surrounding whitespace."""
    number = extract_full_match(text, _DECIMAL_PATTERN)
    integer_part = F.substring_index(number, ".", 1).try_cast("bigint")
    return F.when(integer_part.isNotNull(), number.try_cast("double"))
