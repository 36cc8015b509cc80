"""Code and text expressions: period codes, code parts, delimited text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def period_number(code: Column) -> Column:
    """Organiser period code to timetable period: 'TG' is 1, a whole number n is n + 1."""
    c = F.upper(F.trim(code))
    n = F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))
    return F.when(c == "TG", F.lit(1)).when(n >= 0, n + 1).cast("int")


def period_code(number: Column) -> Column:
    """Timetable period back to the organiser code: 1 is 'TG', n > 1 is n - 1."""
    return F.when(number == 1, F.lit("TG")).when(number > 1, (number - 1).cast("string"))


def prefix_before(code: Column, sep: str = "_") -> Column:
    """Text before the first ``sep``; the whole code when there is none."""
    return F.substring_index(code, sep, 1)


def suffix_after(code: Column, sep: str = "_") -> Column:
    """Text after the first ``sep``; '' when there is none."""
    return F.regexp_extract(code, "(?s)^.*?" + literal_pattern(sep) + "(.*)$", 1)


def two_digit_year(year: Column) -> Column:
    return F.lpad((year % 100).cast("string"), 2, "0")


def literal_pattern(delimiter: str) -> str:
    """A regular expression matching ``delimiter`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def split_literal(text: Column, delimiter: str) -> Column:
    """Pieces of ``text`` between literal delimiters, empty pieces kept."""
    return F.split(text, literal_pattern(delimiter), -1)
