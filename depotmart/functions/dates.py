"""Date arithmetic. Weeks run from Monday to Sunday and are labelled by their end date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day, "EEEE")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the attribute columns of the date dimension."""
    return {
        "hari": F.dayofmonth(day),
        "nama_hari": day_name(day),
        "bulan": F.month(day),
        "nama_bulan": F.date_format(day, "MMMM"),
        "tahun": F.year(day),
    }


def week_end(day: Column) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.date_add(day, 6 - F.weekday(day))


def add_weeks(day: Column, num_weeks: Column) -> Column:
    """Add a whole number of weeks to a date; negative values subtract."""
    return F.date_add(day, (num_weeks * 7).cast("int"))


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(day) >= 5).cast("bigint")
