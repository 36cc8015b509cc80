"""School calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(date: Column | str) -> Column:
    """Day of the week, Sunday 0 ... Saturday 6."""
    return (F.dayofweek(_c(date)) - 1).cast("int")


def semester(date: Column | str) -> Column:
    """1 for January-June, otherwise 2."""
    return F.when(F.month(_c(date)) <= 6, 1).otherwise(2).cast("int")


def day_name(date: Column | str) -> Column:
    """English day name, e.g. 'Monday'."""
    return F.date_format(_c(date), "EEEE")


def last_completed_term(date: Column | str) -> tuple[Column, Column]:
    """(year, term) of the last completed term on a date.

    January-April: last year's term 4; May-June: term 1; July-September:
    term 2; October-December: term 3.
    """
    m, y = F.month(_c(date)), F.year(_c(date))
    year = F.when(m <= 4, y - 1).otherwise(y).cast("int")
    term = F.when(m <= 4, 4).when(m <= 6, 1).when(m <= 9, 2).otherwise(3).cast("int")
    return year, term


def last_completed_semester_of(date: dt.date) -> tuple[int, int]:
    """(year, semester) of the last completed semester: July-December is this
    year's semester 1, January-June last year's semester 2."""
    return (date.year, 1) if date.month >= 7 else (date.year - 1, 2)


def at_seconds(date: Column | str, seconds: Column | str) -> Column:
    """Timestamp (no zone) of a date plus seconds after midnight."""
    return F.timestamp_add("SECOND", _c(seconds), _c(date).cast("timestamp_ntz"))


def minute_label(ts: Column | str) -> Column:
    """12-hour clock label 'hh:mm_AM' / 'hh:mm_PM'."""
    return F.date_format(_c(ts), "hh:mm_a")


def term_from_code(code: Column | str) -> Column:
    """n of a '$T<n>_W<w>' term-week code, else NULL (case-sensitive)."""
    c = _c(code)
    return F.when(c.rlike(r"^\$T[0-9]+_W[0-9]+$"),
                  F.regexp_extract(c, r"^\$T([0-9]+)_W", 1).cast("int"))
