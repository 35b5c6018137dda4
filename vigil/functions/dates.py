"""Date parsing for the mixed text formats found in regulatory extracts.

Every parser returns NULL for junk instead of failing, so a bad value never
stops a job that runs under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported text layouts: Spark pattern and the anchored shape the text must
# have before the pattern is tried (Spark's parser is otherwise lenient about
# trailing text in some layouts).
FORMATS = {
    "yyyyMMdd": r"^\d{8}$",
    "MM/dd/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "yyyyMM": r"^\d{6}$",
    "MMMM d, yyyy": r"^[A-Z][a-z]+ \d{1,2}, \d{4}$",
    "d-MMM-yyyy": r"^\d{1,2}-[A-Z][a-z]{2}-\d{4}$",
    "d-MMM-yy": r"^\d{1,2}-[A-Z][a-z]{2}-\d{2}$",
}

# Spark patterns where they differ from the name; single letters accept one or two digits.
_SPARK_PATTERN = {"MM/dd/yyyy": "M/d/yyyy"}


def parse_date(col: Column, fmt: str, strip: bool = True) -> Column:
    """Parse one layout; NULL when the text does not have that shape or is no calendar date.

    Outer spaces are ignored, or make the text invalid if ``strip`` is false.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported date layout {fmt!r}")
    text = F.trim(col) if strip else col
    return F.when(text.rlike(FORMATS[fmt]), F.try_to_date(text, _SPARK_PATTERN.get(fmt, fmt)))


def parse_first(col: Column, formats: list[str]) -> Column:
    """The first layout that parses wins; junk such as ``*``, ``N/A`` or ``''`` is NULL."""
    return F.coalesce(*[parse_date(col, f) for f in formats])


def _digits_int(col: Column) -> Column:
    return F.when(col.rlike(r"^\d+$"), col.cast("int"))


def legacy_compact_date(col: Column) -> Column:
    """Compact ``yyyyMMdd[HHmm...]`` timestamp to a date with legacy defaults.

    Empty or NULL text gives 1900-01-01. A year outside 1901..2050 becomes
    1900, a month outside 1..12 becomes 1, and a day outside 1..12 becomes 1
    (the historic rule, kept for compatibility of stored timestamps).
    """
    text = F.coalesce(col, F.lit(""))
    year = _digits_int(F.substring(text, 1, 4))
    month = _digits_int(F.substring(text, 5, 2))
    day = _digits_int(F.substring(text, 7, 2))
    y = F.when(year.between(1901, 2050), year).otherwise(F.lit(1900))
    m = F.when(month.between(1, 12), month).otherwise(F.lit(1))
    d = F.when(day.between(1, 12), day).otherwise(F.lit(1))
    return F.when(text == "", F.make_date(F.lit(1900), F.lit(1), F.lit(1))).otherwise(F.make_date(y, m, d))


def clamped_compact_date(col: Column) -> Column:
    """Date from the first 8 characters ``yyyyMMdd``, clamping bad parts.

    The month is clamped to 1..12 and then the day to 1..last day of that
    month, so ``20160230`` gives 2016-02-29. Text whose first 8 characters
    are not all digits (or empty text) gives NULL.
    """
    head = F.substring(col, 1, 8)
    ok = head.rlike(r"^\d{8}$")
    year = F.substring(head, 1, 4).cast("int")
    month = F.least(F.greatest(F.substring(head, 5, 2).cast("int"), F.lit(1)), F.lit(12))
    day = F.substring(head, 7, 2).cast("int")
    first = F.make_date(F.greatest(year, F.lit(1)), month, F.lit(1))
    last = F.dayofmonth(F.last_day(first))
    clamped = F.least(F.greatest(day, F.lit(1)), last)
    return F.when(ok & (year >= 1), F.date_add(first, clamped - 1))


def quarter_label(date_col: Column) -> Column:
    """``2014q1`` style label of a date."""
    return F.concat(F.year(date_col).cast("string"), F.lit("q"), F.quarter(date_col).cast("string"))


def quarter_end(label: Column) -> Column:
    """Last day of a ``yyyyqN`` quarter label."""
    year = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 6, 1).cast("int")
    return F.last_day(F.make_date(year, q * 3, F.lit(1)))
