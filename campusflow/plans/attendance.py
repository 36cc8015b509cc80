"""How much of their timetable students attended.

Most students are on site on most days, so the periods they should attend are
counted per class and day, without looking at events. Only days on which a student
has an absence, sign-in or sign-out are taken apart into periods, and what was
missed is subtracted.

Memberships and year levels grow with the school, but are stored so compactly that Spark
would take them for small tables and copy them whole to every machine. Their joins ask for
a merge by key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import calendar as cal
from campusflow.operators.timeseries import date_spine
from campusflow.plans.calendars import attendance_calendar, calendar_attributes
from campusflow.plans.schedule import current_events, on_site, schedule_expansion, site_events
from campusflow.sources.tables import Tables

_CLASS = ["file_year", "file_semester", "class_code"]


def school_days(spark: SparkSession, period_log: DataFrame) -> DataFrame:
    """The in-session days of a log with year, semester, day number and term."""
    first, last = period_log.agg(F.min("log_date"), F.max("log_date")).first()
    if first is None:
        return spark.createDataFrame([], "class_date date, file_year int, file_semester int, day_number int, term int")
    open_days = attendance_calendar(spark, period_log, first, last).filter("attendance = 1").select("day_date")
    terms = calendar_attributes(period_log, date_spine(spark, first, last))
    return open_days.join(terms, "day_date").select(
        F.col("day_date").alias("class_date"), "file_year", F.col("semester").alias("file_semester"), "day_number", "term")


def attendance_rates(spark: SparkSession, timetable: DataFrame, student_classes: DataFrame, student_years: DataFrame,
                     absence_events: DataFrame, period_log: DataFrame) -> DataFrame:
    """Per student and term: class periods expected and attended, and their ratio.

    Expected are the periods held on school days, less cancelled ones, of classes
    that the student was in on that day; memberships that overlap count once.
    Students without any such period have no row.
    """
    days = school_days(spark, period_log)
    cancelled = (period_log.filter(F.col("kind") == "cancellation")
                 .select(F.col("log_date").alias("class_date"), "period_number", "class_code").distinct())
    held = (schedule_expansion(timetable, days).join(cancelled, ["class_date", "period_number", "class_code"], "left_anti")
            .withColumn("file_year", F.year("class_date")).withColumn("file_semester", cal.semester("class_date")))
    members = (student_classes.groupBy("student_id", *_CLASS)
               .agg(F.collect_set(F.struct("start_date", "stop_date")).alias("stays")).hint("merge"))
    enrolled = F.exists("stays", lambda s: (s["start_date"] <= F.col("class_date"))
                        & (s["stop_date"].isNull() | (s["stop_date"] > F.col("class_date"))))

    per_day = held.groupBy(*_CLASS, "class_date").agg(F.count_distinct("period_number").alias("periods"))
    expected = (members.join(per_day, _CLASS).filter(enrolled)
                .join(F.broadcast(days.select("class_date", "term")), "class_date")
                .groupBy("student_id", "file_year", "term").agg(F.sum("periods").alias("expected")))

    levels = student_years.groupBy("student_id", "file_year").agg(F.min("year_level").alias("year_level")).hint("merge")
    events = (site_events(absence_events).withColumn("file_year", F.year("class_date"))
              .withColumn("file_semester", cal.semester("class_date"))
              .join(levels, ["student_id", "file_year"], "left"))
    missed = (events.join(members, ["student_id", "file_year", "file_semester"]).filter(enrolled)
              .join(held, [*_CLASS, "class_date"])
              .groupBy("student_id", "file_year", "class_date", "class_code", "period_number")
              .agg(F.max(on_site()).alias("attended")).filter("not attended")
              .join(F.broadcast(days.select("class_date", "term")), "class_date")
              .groupBy("student_id", "file_year", "term").agg(F.count("*").alias("missed")))

    attended = F.col("expected") - F.coalesce("missed", F.lit(0))
    return expected.join(missed, ["student_id", "file_year", "term"], "left").select(
        "student_id", "file_year", "term", "expected", attended.alias("attended"), (attended / F.col("expected")).alias("rate"))


def student_attendance_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attendance_rates(spark, t.class_timetable, t.student_classes, t.student_years, t.absence_events, t.period_log)


STUDENT_ATTENDANCE_RATES_SQL = r"""
WITH spine AS (
  SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS d FROM period_log
), marks AS (
  SELECT log_date AS d,
         CASE WHEN bool_or(contains(calendar_code, '_D0')) THEN 0 WHEN bool_or(contains(calendar_code, '_D')) THEN 1 END AS effect,
         max(CASE WHEN regexp_matches(calendar_code, '^\$T[0-9]+_W[0-9]+$')
             THEN CAST(regexp_extract(calendar_code, '^\$T([0-9]+)_W', 1) AS INT) END) AS marked_term
  FROM period_log WHERE kind = 'calendar' AND calendar_code IS NOT NULL GROUP BY log_date
), states AS (
  SELECT d, last_value(effect IGNORE NULLS) OVER w AS state,
         coalesce(last_value(marked_term IGNORE NULLS) OVER w, quarter(d)) AS term
  FROM spine LEFT JOIN marks USING (d) WINDOW w AS (ORDER BY d ROWS UNBOUNDED PRECEDING)
), held AS (
  SELECT DISTINCT d, term, t.file_year, t.file_semester, t.period_number, t.class_code, t.time_from, t.time_to
  FROM states JOIN class_timetable t ON t.attendance_flag AND t.file_year = year(d)
    AND t.file_semester = CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AND t.day_number = dayofweek(d)
  WHERE state = 1 AND dayofweek(d) NOT IN (0, 6) AND NOT EXISTS (
    SELECT 1 FROM period_log p WHERE p.kind = 'cancellation' AND p.log_date = d
      AND p.period_number = t.period_number AND p.class_code = t.class_code)
), levels AS (
  SELECT student_id, file_year, min(year_level) AS year_level FROM student_years GROUP BY ALL
), per_event AS (
  SELECT s.student_id, h.file_year, h.term, h.d, h.period_number, h.class_code,
         e.event_type IS NULL OR (e.event_type <> 'AllDayAbsence' AND (coalesce(l.year_level <= 6, false) OR NOT coalesce(
           (e.event_type = 'SignIn' AND e.event_time > h.time_to) OR (e.event_type = 'SignOut' AND e.event_time < h.time_from),
           false))) AS present
  FROM held h
  JOIN student_classes s ON s.file_year = h.file_year AND s.file_semester = h.file_semester AND s.class_code = h.class_code
    AND s.start_date <= h.d AND (s.stop_date IS NULL OR s.stop_date > h.d)
  LEFT JOIN absence_events e ON e.student_id = s.student_id AND e.event_date = h.d AND e.superseded_by IS NULL
    AND e.event_type IN ('AllDayAbsence', 'SignIn', 'SignOut')
  LEFT JOIN levels l ON l.student_id = s.student_id AND l.file_year = h.file_year
), per_period AS (
  SELECT student_id, file_year, term, d, period_number, class_code, bool_or(present) AS present FROM per_event GROUP BY ALL
)
SELECT student_id, file_year, term, count(*) AS expected, count(*) FILTER (present) AS attended,
       count(*) FILTER (present) / count(*) AS rate
FROM per_period GROUP BY student_id, file_year, term
"""


def absence_conflicts(absence_events: DataFrame, boardings: DataFrame, student_years: DataFrame) -> DataFrame:
    """Students recorded absent all day who boarded a bus or signed in on that day, for their tutor to check.

    Boardings that a later file repeats count once. Events that a correction replaced don't count.
    """
    events = current_events(absence_events).withColumnRenamed("event_date", "day")
    absent = events.filter("event_type = 'AllDayAbsence'").select("student_id", "day").distinct()
    rides = (boardings.filter("student_id is not null").drop("file_date").distinct()
             .groupBy("student_id", F.to_date("boarding_ts").alias("day"))
             .agg(F.count("*").alias("n_boardings"), F.min("boarding_ts").alias("first_boarding")))
    sign_ins = (events.filter(F.col("event_type").isin("SignIn", "Late") & ~F.coalesce(F.col("in_out") == "Out", F.lit(False)))
                .groupBy("student_id", "day").agg(F.count("*").alias("n_sign_ins"), F.min("event_time").alias("first_sign_in")))
    tutors = student_years.groupBy("student_id", F.col("file_year").alias("year")).agg(F.min("tutor").alias("tutor"))
    found = (absent.join(rides, ["student_id", "day"], "left").join(sign_ins, ["student_id", "day"], "left")
             .filter("n_boardings is not null or n_sign_ins is not null").withColumn("year", F.year("day")))
    return found.join(tutors, ["student_id", "year"], "left").select(
        "student_id", F.col("day").alias("event_date"), "tutor", F.coalesce("n_boardings", F.lit(0)).alias("n_boardings"), "first_boarding",
        F.coalesce("n_sign_ins", F.lit(0)).alias("n_sign_ins"), "first_sign_in")


def absence_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return absence_conflicts(t.absence_events, t.bus_boardings, t.student_years)


ABSENCE_CONFLICTS_SQL = """
WITH e AS (SELECT * FROM absence_events WHERE superseded_by IS NULL),
b AS (SELECT DISTINCT student_id, name, trip, stop, boarding_ts, price FROM bus_boardings),
x AS (
  SELECT a.student_id, a.event_date,
    (SELECT count(*) FROM b WHERE b.student_id = a.student_id AND CAST(boarding_ts AS DATE) = a.event_date) AS n_boardings,
    (SELECT min(boarding_ts) FROM b WHERE b.student_id = a.student_id AND CAST(boarding_ts AS DATE) = a.event_date) AS first_boarding,
    (SELECT count(*) FROM e s WHERE s.student_id = a.student_id AND s.event_date = a.event_date AND s.event_type IN ('SignIn', 'Late') AND s.in_out IS DISTINCT FROM 'Out') AS n_sign_ins,
    (SELECT min(event_time) FROM e s WHERE s.student_id = a.student_id AND s.event_date = a.event_date AND s.event_type IN ('SignIn', 'Late') AND s.in_out IS DISTINCT FROM 'Out') AS first_sign_in
  FROM (SELECT DISTINCT student_id, event_date FROM e WHERE event_type = 'AllDayAbsence') a)
SELECT x.*, (SELECT min(tutor) FROM student_years y WHERE y.student_id = x.student_id AND y.file_year = year(x.event_date)) AS tutor
FROM x WHERE n_boardings > 0 OR n_sign_ins > 0
"""
