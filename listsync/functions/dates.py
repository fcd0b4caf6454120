"""Partial birth dates held as text parts (year, month, day)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month spellings accepted, in calendar order: three-letter and full English
# names in this exact case.  Numbers 1 to 12 (optionally zero-padded) are
# accepted as well.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December")


def month_number(month: Column) -> Column:
    """Month text to 1..12, or NULL when it is not an accepted spelling."""
    expr = F.when(month.rlike("^[0-9]{1,2}$"), month.try_cast("int"))
    for number, (short, full) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), start=1):
        expr = expr.when(month.isin(short, full), F.lit(number))
    return F.when((expr >= 1) & (expr <= 12), expr)


def parse_partial_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date the three parts spell, or NULL.

    The year must be four digits, the month an accepted spelling and the day
    one or two digits within the month's length (30 February is NULL).
    """
    m = month_number(month)
    ok = year.rlike("^[0-9]{4}$") & day.rlike("^[0-9]{1,2}$") & m.isNotNull()
    iso = F.format_string("%s-%02d-%02d", year, m, day.try_cast("int"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def birth_date_fields(year: str, month: str, day: str) -> tuple[Column, Column]:
    """``(dob, kind)`` of a birth-date record.

    With the day or month missing, ``dob`` is the year as stored and the kind
    ``year_only``.  Otherwise the parts must form a real date: ``dob`` is its
    ``yyyyMMdd`` text and the kind ``full``; if not, ``dob`` is NULL and the
    kind ``invalid``.
    """
    y, m, d = F.col(year), F.col(month), F.col(day)
    parsed = parse_partial_date(y, m, d)
    year_only = d.isNull() | m.isNull()
    dob = F.when(year_only, y).otherwise(F.date_format(parsed, "yyyyMMdd"))
    kind = F.when(year_only, "year_only").when(parsed.isNotNull(), "full").otherwise("invalid")
    return dob, kind


def hour_start(column: str) -> Column:
    """A wall-clock timestamp cut to its hour, computed without any time zone."""
    c = F.col(column)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def week_start(column: str) -> Column:
    """The Monday of a wall-clock timestamp's ISO week, computed without any time zone."""
    return F.trunc(F.to_date(F.col(column)), "week")
