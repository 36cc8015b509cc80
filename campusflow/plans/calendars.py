"""Calendars: date spines, academic calendar attributes, the in-session
calendar and interview slot labels.

Everything here is keyed by day. The number of days is bounded by the date
range, not by the size of the school, so the ordered windows over all days
(carrying a term or an on/off state forward) run over a few thousand rows at
any scale; the per-day inputs are reduced by distributed aggregation first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campusflow.functions import calendar as cal
from campusflow.operators.timeseries import date_spine
from campusflow.sources.tables import Tables


def school_day_spine(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
                     anchor: dt.date | None = None, days: int | None = None) -> DataFrame:
    """Dates from start to end (or the ``days`` days up to ``anchor``) with day numbers."""
    spine = date_spine(spark, start, end, anchor, days)
    return spine.select("day_date", cal.day_number("day_date").alias("day_number"))


def calendar_attributes(period_log: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Year, semester, day number and name, term and last completed term of
    every logged date, or of every ``day_date`` in ``days``, which should start
    with the log so that no marker is missed.

    The term is that of the latest '$T<n>_W<w>' marker on or before the date,
    else the calendar quarter.
    """
    if days is None:
        days = period_log.select(F.col("log_date").alias("day_date")).distinct()
    markers = (period_log.filter(F.col("kind") == "calendar")
               .select(F.col("log_date").alias("day_date"), cal.term_from_code("calendar_code").alias("t"))
               .filter(F.col("t").isNotNull())
               .groupBy("day_date").agg(F.max("t").alias("marker_term")))
    w = Window.orderBy("day_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = (days.join(markers, "day_date", "left")
               .withColumn("_term", F.last("marker_term", ignorenulls=True).over(w)))
    lt_year, lt_term = cal.last_completed_term("day_date")
    return carried.select(
        "day_date",
        F.year("day_date").cast("int").alias("file_year"),
        cal.semester("day_date").alias("semester"),
        cal.day_number("day_date").alias("day_number"),
        cal.day_name("day_date").alias("day_name"),
        F.coalesce(F.col("_term"), F.quarter("day_date")).cast("int").alias("term"),
        lt_year.alias("last_term_year"), lt_term.alias("last_term"))


def attendance_calendar(spark: SparkSession, period_log: DataFrame, start: dt.date, end: dt.date,
                        warm_up_months: int = 6) -> DataFrame:
    """Daily in-session flag from start to end.

    Calendar markers from ``warm_up_months`` before start onwards switch a
    state: a code containing '_D0' turns it off, any other code containing
    '_D' on, other codes leave it; off wins within one date. Before the first
    marker the state is NULL. Weekends read 0 without changing the state.
    """
    warm_start = F.add_months(F.lit(start), -warm_up_months)
    codes = (period_log.filter((F.col("kind") == "calendar") & F.col("calendar_code").isNotNull()
                               & F.col("log_date").between(warm_start, F.lit(end)))
             .groupBy(F.col("log_date").alias("day_date"))
             .agg(F.array_sort(F.collect_set("calendar_code")).alias("calendar_codes")))
    effect = (F.when(F.exists("calendar_codes", lambda c: c.contains("_D0")), F.lit(0))
              .when(F.exists("calendar_codes", lambda c: c.contains("_D")), F.lit(1)))
    warm = spark.range(1).select(warm_start.alias("s")).first()[0]
    spine = date_spine(spark, warm, end)
    w = Window.orderBy("day_date").rowsBetween(Window.unboundedPreceding, 0)
    days = (spine.join(codes, "day_date", "left")
            .withColumn("_effect", effect)
            .withColumn("_state", F.last("_effect", ignorenulls=True).over(w)))
    dn = cal.day_number("day_date")
    return (days.filter(F.col("day_date") >= F.lit(start))
            .select("day_date", dn.alias("day_number"),
                    F.coalesce("calendar_codes", F.array().cast("array<string>")).alias("calendar_codes"),
                    F.when(dn.isin(0, 6), F.lit(0)).otherwise(F.col("_state")).cast("int").alias("attendance")))


def slot_labels(slots: DataFrame, minutes: int = 8) -> DataFrame:
    """Minute-precision start and end of each slot with 12-hour labels."""
    start = F.date_trunc("minute", F.col("time_start")).cast("timestamp_ntz")
    end = F.timestamp_add("MINUTE", F.lit(minutes), start)
    return slots.select("slot_id", start.alias("start_min"), end.alias("end_min"),
                        cal.minute_label(start).alias("start_label"), cal.minute_label(end).alias("end_label"))


# ---------------------------------------------------------------- bindings


def _log_range(t: Tables) -> tuple[dt.date, dt.date]:
    r = t.period_log.agg(F.min("log_date"), F.max("log_date")).first()
    return r[0], r[1]


def school_day_spine_job(spark: SparkSession, root: str) -> DataFrame:
    """Every date from the first to the last logged date."""
    start, end = _log_range(Tables(spark, root))
    return school_day_spine(spark, start, end)


def academic_calendar_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    return calendar_attributes(Tables(spark, root).period_log)


def attendance_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """The in-session calendar over the whole logged range."""
    t = Tables(spark, root)
    start, end = _log_range(t)
    return attendance_calendar(spark, t.period_log, start, end)


def slot_time_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return slot_labels(Tables(spark, root).interview_slots)


# ---------------------------------------------------------------- DuckDB checks

SCHOOL_DAY_SPINE_SQL = """
SELECT CAST(d AS DATE) AS day_date, CAST(dayofweek(d) AS INT) AS day_number
FROM (SELECT unnest(generate_series((SELECT min(log_date) FROM period_log),
                                    (SELECT max(log_date) FROM period_log), INTERVAL 1 DAY)) AS d)
"""

ACADEMIC_CALENDAR_ATTRIBUTES_SQL = """
WITH days AS (SELECT DISTINCT log_date AS day_date FROM period_log),
marks AS (
  SELECT log_date, max(CAST(regexp_extract(calendar_code, '^\\$T([0-9]+)_W[0-9]+$', 1) AS INT)) AS t
  FROM period_log WHERE kind = 'calendar' AND regexp_matches(calendar_code, '^\\$T[0-9]+_W[0-9]+$')
  GROUP BY log_date
),
termed AS (
  SELECT d.day_date,
         (SELECT m.t FROM marks m WHERE m.log_date <= d.day_date ORDER BY m.log_date DESC LIMIT 1) AS t
  FROM days d
)
SELECT day_date, CAST(year(day_date) AS INT) AS file_year,
       CAST(CASE WHEN month(day_date) <= 6 THEN 1 ELSE 2 END AS INT) AS semester,
       CAST(dayofweek(day_date) AS INT) AS day_number, dayname(day_date) AS day_name,
       CAST(coalesce(t, quarter(day_date)) AS INT) AS term,
       CAST(CASE WHEN month(day_date) <= 4 THEN year(day_date) - 1 ELSE year(day_date) END AS INT) AS last_term_year,
       CAST(CASE WHEN month(day_date) <= 4 THEN 4 WHEN month(day_date) <= 6 THEN 1
                 WHEN month(day_date) <= 9 THEN 2 ELSE 3 END AS INT) AS last_term
FROM termed
"""

ATTENDANCE_CALENDAR_SQL = """
WITH bounds AS (SELECT min(log_date) AS s, max(log_date) AS e FROM period_log),
days AS (
  SELECT CAST(unnest(generate_series((SELECT s - INTERVAL 6 MONTH FROM bounds), (SELECT e FROM bounds),
                                     INTERVAL 1 DAY)) AS DATE) AS day_date
),
codes AS (
  SELECT log_date AS day_date, list_sort(list(DISTINCT calendar_code)) AS calendar_codes,
         CASE WHEN bool_or(contains(calendar_code, '_D0')) THEN 0
              WHEN bool_or(contains(calendar_code, '_D')) THEN 1 END AS effect
  FROM period_log, bounds
  WHERE kind = 'calendar' AND calendar_code IS NOT NULL AND log_date BETWEEN s - INTERVAL 6 MONTH AND e
  GROUP BY log_date
),
st AS (
  SELECT d.day_date, coalesce(c.calendar_codes, []) AS calendar_codes,
         (SELECT c2.effect FROM codes c2 WHERE c2.day_date <= d.day_date AND c2.effect IS NOT NULL
          ORDER BY c2.day_date DESC LIMIT 1) AS state
  FROM days d LEFT JOIN codes c USING (day_date)
)
SELECT day_date, CAST(dayofweek(day_date) AS INT) AS day_number, calendar_codes,
       CAST(CASE WHEN dayofweek(day_date) IN (0, 6) THEN 0 ELSE state END AS INT) AS attendance
FROM st WHERE day_date >= (SELECT s FROM bounds)
"""

SLOT_TIME_LABELS_SQL = """
SELECT slot_id, date_trunc('minute', time_start) AS start_min,
       date_trunc('minute', time_start) + INTERVAL 8 MINUTE AS end_min,
       strftime(date_trunc('minute', time_start), '%I:%M_%p') AS start_label,
       strftime(date_trunc('minute', time_start) + INTERVAL 8 MINUTE, '%I:%M_%p') AS end_label
FROM interview_slots
"""
