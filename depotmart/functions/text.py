"""Normalisation of manually entered text.

Trimming a set of characters costs about as much as five regex matches, and most values need no
trimming, so these functions match first and trim only when necessary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    is_trimmed = text.rlike(rf"(?s)^(?!{SPACE_PATTERN}).*+(?<!{SPACE_PATTERN})")
    return F.when(is_trimmed, text).otherwise(_trim(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace; null for null."""
    return text.rlike(rf"^{SPACE_PATTERN}*+\z")


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the stripped text if it fully matches ``pattern``, otherwise null."""
    is_simple_match = text.rlike(rf"^ ?{pattern}\z")
    is_padded_match = text.rlike(rf"^{SPACE_PATTERN}*+{pattern}{SPACE_PATTERN}*+\z")
    return F.when(is_simple_match, F.ltrim(text)).when(is_padded_match, _trim(text))


def null_to_blank(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_text(text: Column) -> Column:
    """Strip and lowercase a label. Null becomes empty; inner spaces and accents are preserved."""
    return null_to_blank(F.lower(strip(text)))


def blank_to_default(text: Column, default: str = "unknown") -> Column:
    """Replace null or empty text with ``default``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))
