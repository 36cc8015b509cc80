"""Default parameters derived from the data.

Each job takes its parameters explicitly. The ``*_job`` bindings fill in
defaults from the tables with these one-row aggregates, so that a run over any
snapshot of the tables has a meaningful date, year or term to work on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F


def latest_roll_day(period_log: DataFrame) -> dt.date:
    """The latest date with a roll marked: the last school day in the log."""
    return period_log.filter(F.col("kind") == "roll").agg(F.max("log_date")).first()[0]


def latest_year(student_years: DataFrame) -> int:
    return student_years.agg(F.max("file_year")).first()[0]


def latest_term(results: DataFrame) -> tuple[int, int]:
    """The latest (file_year, term) with a term from 1 to 4."""
    row = (results.filter(F.col("term").between(1, 4))
           .agg(F.max(F.col("file_year") * 10 + F.col("term"))).first()[0])
    return row // 10, row % 10


# One-row SQL forms of the same defaults, for the DuckDB checks.
LATEST_ROLL_DAY_SQL = "(SELECT max(log_date) FROM period_log WHERE kind = 'roll')"
LATEST_YEAR_SQL = "(SELECT max(file_year) FROM student_years)"
LATEST_TERM_KEY_SQL = "(SELECT max(file_year * 10 + term) FROM results WHERE term BETWEEN 1 AND 4)"


def recent_school_days(period_log: DataFrame, days: int = 14) -> list[dt.date]:
    """Distinct roll dates in the ``days`` days up to the latest roll date."""
    last = latest_roll_day(period_log)
    rows = (period_log.filter((F.col("kind") == "roll")
                              & (F.col("log_date") > F.lit(last - dt.timedelta(days=days))))
            .select("log_date").distinct().collect())
    return sorted(r[0] for r in rows)


def school_day_time(period_log: DataFrame, hour: int = 13) -> dt.datetime:
    """``hour`` o'clock on the latest roll date: a moment in the middle of a school day."""
    d = latest_roll_day(period_log)
    return dt.datetime(d.year, d.month, d.day, hour)


RECENT_SCHOOL_DAYS_SQL = ("(SELECT DISTINCT log_date FROM period_log WHERE kind = 'roll' AND log_date > "
                          "(SELECT max(log_date) FROM period_log WHERE kind = 'roll') - INTERVAL 14 DAY)")
SCHOOL_DAY_TIME_SQL = f"(CAST({LATEST_ROLL_DAY_SQL} AS TIMESTAMP) + INTERVAL 13 HOUR)"
