"""Numeric expressions for demand, with explicit handling of null, NaN and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity); null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def zero_non_finite(value: Column) -> Column:
    """Replace null, NaN and infinities with 0."""
    return finite_or_null(value).otherwise(0.0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def activity_flags(demand: Column) -> dict[str, Column]:
    """Flag a day closed (``is_libur``) at 0 or open (``is_buka``) above; net returns are neither."""
    return {
        "is_libur": (demand == 0).cast("bigint"),
        "is_buka": (demand > 0).cast("bigint"),
    }


def log_target(demand: Column) -> Column:
    """Return the training target ``ln(1 + demand)``; null for negative demand."""
    return F.when(demand >= 0, F.log1p(demand))


def inverse_log_clip(value: Column) -> Column:
    """Invert the log transform and clip at 0. Null stays null and overflow returns infinity."""
    return F.when(value < 0, 0.0).otherwise(F.expm1(value))


def round_measure(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals by scaling and rounding half to even; null on overflow."""
    return finite_or_null(F.rint(value * 10**digits) / 10**digits)
