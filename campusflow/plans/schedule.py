"""Timetables on real dates: held class periods, class spans, who was on
site, missing rolls and roll reminders.

Dates come in small sets (a day, a fortnight, the school days of a log), so
the date side of each expansion is broadcast: it is bounded by the number of
days asked for. The large sides - memberships, events, the log - are
filtered by date and joined on their keys; aggregations that decide a class's
fate (any present student) combine map-side, so one huge class such as the
school-wide pastoral care group does not land on one task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from campusflow.functions import calendar as cal
from campusflow.plans import params
from campusflow.session import work_path
from campusflow.sources.tables import Tables

SPAN_COLUMNS = ["class_date", "class_code", "first_period", "last_period", "start_ts", "end_ts"]


def dates_frame(spark: SparkSession, dates: list[dt.date], name: str = "class_date") -> DataFrame:
    """The dates with their school year, semester and day number."""
    df = spark.createDataFrame([(d,) for d in sorted(set(dates))], f"{name} date")
    return df.select(name, F.year(name).cast("int").alias("file_year"),
                     cal.semester(name).alias("file_semester"), cal.day_number(name).alias("day_number"))


def held_periods(timetable: DataFrame, dates: DataFrame, name: str = "class_date",
                 attendance_only: bool = True) -> DataFrame:
    """Timetable rows held on each date, matched on year, semester and weekday.

    ``dates`` has ``name``, file_year, file_semester and day_number (see
    :func:`dates_frame`); it is broadcast, being bounded by the dates asked for.
    """
    tt = timetable.filter(F.col("attendance_flag")) if attendance_only else timetable
    return tt.join(F.broadcast(dates), ["file_year", "file_semester", "day_number"])


def schedule_expansion(timetable: DataFrame, dates: DataFrame) -> DataFrame:
    """Every class period held on each date, with its bell times."""
    held = held_periods(timetable, dates)
    return held.select("class_date", "period_number", "class_code", "staff_id", "room",
                       cal.at_seconds("class_date", "time_from").alias("start_ts"),
                       cal.at_seconds("class_date", "time_to").alias("end_ts")).distinct()


def class_spans(spark: SparkSession, timetable: DataFrame, day: dt.date, mode: str = "islands") -> DataFrame:
    """Each class's runs of consecutive timetabled periods on ``day``.

    ``islands`` gives one row per maximal run; ``envelope`` one row per class
    from its first to its last period. The start is the least bell start of
    the first period, the end the greatest bell end of the last period.
    """
    one_day = (F.col("class_code").isNotNull() & F.col("period_number").isNotNull()
               & (F.col("file_year") == day.year) & (F.col("file_semester") == (1 if day.month <= 6 else 2))
               & (F.col("day_number") == day.isoweekday() % 7))
    held = held_periods(timetable.filter(one_day), dates_frame(spark, [day]), attendance_only=False)
    per_period = (held.groupBy("class_date", "class_code", "period_number")
                  .agg(F.min("time_from").alias("tf"), F.max("time_to").alias("tt")))
    if mode == "islands":
        w = Window.partitionBy("class_date", "class_code").orderBy("period_number")
        per_period = per_period.withColumn("_run", F.col("period_number") - F.row_number().over(w))
        keys = ["class_date", "class_code", "_run"]
    elif mode == "envelope":
        keys = ["class_date", "class_code"]
    else:
        raise ValueError(mode)
    runs = per_period.groupBy(*keys).agg(
        F.min("period_number").alias("first_period"), F.max("period_number").alias("last_period"),
        F.min_by("tf", "period_number").alias("tf"), F.max_by("tt", "period_number").alias("tt"))
    return runs.select("class_date", "class_code", "first_period", "last_period",
                       cal.at_seconds("class_date", "tf").alias("start_ts"),
                       cal.at_seconds("class_date", "tt").alias("end_ts"))


def current_memberships(student_classes: DataFrame, day: dt.date | Column, check_start: bool = True) -> DataFrame:
    """Memberships in force on ``day``: started (NULL start kept) and not stopped."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    ok = F.col("stop_date").isNull() | (F.col("stop_date") > d)
    if check_start:
        ok = ok & (F.col("start_date").isNull() | (F.col("start_date") <= d))
    return student_classes.filter(ok)


def current_events(absence_events: DataFrame) -> DataFrame:
    """Absence events not superseded by a correction."""
    return absence_events.filter(F.col("superseded_by").isNull())


def _year_levels(student_years: DataFrame, year: int) -> DataFrame:
    return (student_years.filter(F.col("file_year") == year)
            .groupBy("student_id").agg(F.min("year_level").alias("year_level")))


def site_events(absence_events: DataFrame) -> DataFrame:
    """In-force events that tell whether a student is on site, by date and time."""
    return (current_events(absence_events)
            .filter(F.col("event_type").isin("AllDayAbsence", "SignIn", "SignOut"))
            .select("student_id", F.col("event_date").alias("class_date"), "event_type",
                    cal.at_seconds("event_date", "event_time").alias("event_ts")))


def on_site() -> Column:
    """Whether an event of :func:`site_events` leaves the student on site from start_ts to end_ts."""
    junior = F.coalesce(F.col("year_level") <= 6, F.lit(False))
    et = F.col("event_type")
    keeps = (et != "AllDayAbsence") & (
        junior | ~F.coalesce(((et == "SignIn") & (F.col("event_ts") > F.col("end_ts")))
                             | ((et == "SignOut") & (F.col("event_ts") < F.col("start_ts"))), F.lit(False)))
    return F.coalesce(keeps, F.lit(False))


def presence_by_period(spark: SparkSession, timetable: DataFrame, student_classes: DataFrame,
                       absence_events: DataFrame, student_years: DataFrame, day: dt.date) -> DataFrame:
    """Enrolled students on site for each class period held on ``day``.

    A student is present with no sign-in, sign-out or all-day event that day,
    or with at least one such event that is not an all-day absence and is
    neither a sign-in after the period's end nor a sign-out before its start.
    Students in year 6 or below are removed only by an all-day absence, and an
    event without a time removes nobody.
    """
    semester = 1 if day.month <= 6 else 2
    return students_on_site(
        schedule_expansion(timetable, dates_frame(spark, [day])),
        student_classes.filter((F.col("file_year") == day.year) & (F.col("file_semester") == semester)),
        absence_events.filter(F.col("event_date") == F.lit(day)), student_years.filter(F.col("file_year") == day.year))


def students_on_site(periods: DataFrame, student_classes: DataFrame, absence_events: DataFrame,
                     student_years: DataFrame) -> DataFrame:
    """The rule of :func:`presence_by_period` for any class periods (rows of
    :func:`schedule_expansion`), of many dates at once.

    Memberships and year levels are merged by key: their stored size is so small that Spark
    would otherwise copy them whole to every machine.
    """
    held = (periods.select("class_date", "period_number", "class_code", "start_ts", "end_ts").distinct()
            .withColumns({"file_year": F.year("class_date").cast("int"), "file_semester": cal.semester("class_date")}))
    members = (student_classes.select("student_id", "file_year", "file_semester", "class_code", "stop_date").distinct().hint("merge")
               .join(held, ["file_year", "file_semester", "class_code"])
               .filter(F.col("stop_date").isNull() | (F.col("stop_date") > F.col("class_date"))))
    levels = student_years.groupBy("student_id", "file_year").agg(F.min("year_level").alias("year_level")).hint("merge")
    joined = (members.join(site_events(absence_events), ["student_id", "class_date"], "left")
              .join(levels, ["student_id", "file_year"], "left"))
    return (joined.filter(F.col("event_type").isNull() | on_site())
            .select("class_date", "period_number", "class_code", "student_id").distinct())


def _excludes(event_type: Column, in_out: Column, event_ts: Column, start_ts: Column, end_ts: Column) -> Column:
    goes_out = (event_type.isin("SignOut", "ExpectedOut")
                | ((event_type == "ExcursionOutIn") & (in_out == "Out")))
    comes_in = (event_type.isin("SignIn", "ExpectedIn")
                | ((event_type == "ExcursionOutIn") & (in_out == "In")))
    return F.coalesce((event_type == "AllDayAbsence")
                      | (goes_out & (event_ts <= end_ts)) | (comes_in & (event_ts >= start_ts)), F.lit(False))


def missing_rolls(spark: SparkSession, timetable: DataFrame, student_classes: DataFrame,
                  absence_events: DataFrame, period_log: DataFrame, as_of: dt.datetime,
                  delay_minutes: int = 15) -> DataFrame:
    """Spans ended at least ``delay_minutes`` before ``as_of`` that were
    staffed, not cancelled, had a student present and have no roll.

    Presence is judged per class: one present enrolled student keeps the
    class. A student is present unless every one of their in-force events that
    day excludes them from the span.
    """
    day = as_of.date()
    deadline = as_of - dt.timedelta(minutes=delay_minutes)
    spans = class_spans(spark, timetable, day).filter(F.col("end_ts") <= F.lit(deadline))
    spans = spans.withColumn("file_year", F.lit(day.year)).withColumn("file_semester", F.lit(1 if day.month <= 6 else 2))
    in_span = (F.col("p") >= F.col("first_period")) & (F.col("p") <= F.col("last_period"))

    day_tt = (timetable.filter((F.col("file_year") == day.year) & (F.col("file_semester") == (1 if day.month <= 6 else 2))
                               & (F.col("day_number") == (day.isoweekday() % 7)))
              .select("class_code", F.col("period_number").alias("p"), "staff_id"))
    staffed = (spans.join(day_tt, "class_code").filter(in_span)
               .groupBy("class_code", "first_period")
               .agg(F.min("staff_id").alias("staff_id"),
                    F.max(F.coalesce(F.col("staff_id") != 0, F.lit(False))).alias("_staffed"))
               .filter("_staffed").drop("_staffed"))

    def logged(kind: str) -> DataFrame:
        rows = (period_log.filter((F.col("kind") == kind) & (F.col("log_date") == F.lit(day)))
                .select("class_code", F.col("period_number").alias("p")))
        return spans.join(rows, "class_code").filter(in_span).select("class_code", "first_period").distinct()

    enrolled = (current_memberships(student_classes, day, check_start=False)
                .join(spans.select("file_year", "file_semester", "class_code", "first_period", "start_ts", "end_ts"),
                      ["file_year", "file_semester", "class_code"])
                .select("class_code", "first_period", "start_ts", "end_ts", "student_id").distinct())
    events = (current_events(absence_events).filter(F.col("event_date") == F.lit(day))
              .select("student_id", "event_type", "in_out",
                      cal.at_seconds("event_date", "event_time").alias("event_ts")))
    with_events = enrolled.join(events, "student_id", "left")
    per_student = (with_events.groupBy("class_code", "first_period", "student_id")
                   .agg(F.count("event_type").alias("_n"),
                        F.sum(F.when(_excludes(F.col("event_type"), F.col("in_out"), F.col("event_ts"),
                                               F.col("start_ts"), F.col("end_ts")), 1).otherwise(0)).alias("_x")))
    present = (per_student.filter((F.col("_n") == 0) | (F.col("_x") < F.col("_n")))
               .select("class_code", "first_period").distinct())

    out = (spans.join(staffed, ["class_code", "first_period"])
           .join(present, ["class_code", "first_period"], "left_semi")
           .join(logged("cancellation"), ["class_code", "first_period"], "left_anti")
           .join(logged("roll"), ["class_code", "first_period"], "left_anti"))
    return out.select(*SPAN_COLUMNS, "staff_id")


def staff_lookup(people: DataFrame) -> DataFrame:
    """(code, person_id) of active staff, codes trimmed and upper-cased; the
    least person_id when two share a code."""
    return (people.filter(F.col("staff_active") & F.col("staff_code").isNotNull())
            .select(F.upper(F.trim("staff_code")).alias("code"), "person_id")
            .filter(F.col("code") != "")
            .groupBy("code").agg(F.min("person_id").alias("person_id")))


def norm_code(c: Column) -> Column:
    return F.upper(F.trim(c))


def resolve_staff(df: DataFrame, column: str, staff: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the active staff member whose code matches ``column``."""
    lk = staff.select(F.col("code").alias(f"_{name}_code"), F.col("person_id").alias(name))
    return (df.join(lk, norm_code(F.col(column)) == F.col(f"_{name}_code"), "left")
            .drop(f"_{name}_code"))


def staff_identity(period_log: DataFrame, people: DataFrame) -> DataFrame:
    """Relief rows with the absent and relief teacher resolved to active staff."""
    staff = staff_lookup(people)
    reliefs = period_log.filter(F.col("kind") == "relief")
    r = resolve_staff(reliefs, "teacher_code", staff, "teacher_staff_id")
    r = resolve_staff(r, "relief_teacher_code", staff, "relief_staff_id")
    return r


def pending_reminders(missing: DataFrame, period_log: DataFrame, people: DataFrame,
                      reminder_log: DataFrame | None = None) -> DataFrame:
    """Reminders for missing rolls, one per span period.

    Addressed to the relief teacher of that class and period, else the class
    teacher. Dropped: no recipient; a class teacher away that period with no
    relief; classes outside years 07-12; reminders already in ``reminder_log``
    (class_date, period_number, class_code, staff_id).
    """
    staff = staff_lookup(people)
    cands = missing.select(*SPAN_COLUMNS, F.col("staff_id").alias("class_staff_id"),
                           F.explode(F.sequence("first_period", "last_period")).alias("period_number"))
    reliefs = resolve_staff(period_log.filter(F.col("kind") == "relief"), "relief_teacher_code", staff, "relief_id")
    reliefs = (reliefs.filter(F.col("relief_id").isNotNull())
               .select(F.col("log_date").alias("class_date"), "class_code", "period_number", "relief_id").distinct())
    absences = resolve_staff(period_log.filter(F.col("kind") == "teacher_absence"), "teacher_code", staff, "absent_id")
    absences = (absences.filter(F.col("absent_id").isNotNull())
                .select(F.col("log_date").alias("class_date"), "period_number",
                        F.col("absent_id").alias("class_staff_id"), F.lit(True).alias("_away")).distinct())
    c = (cands.join(reliefs, ["class_date", "class_code", "period_number"], "left")
         .join(absences, ["class_date", "period_number", "class_staff_id"], "left"))
    c = c.withColumn("staff_id", F.coalesce("relief_id", "class_staff_id"))
    level = F.substring("class_code", 1, 2)
    keep = (F.col("staff_id").isNotNull()
            & ~(F.col("relief_id").isNull() & F.coalesce(F.col("_away"), F.lit(False)))
            & level.rlike("^(0[7-9]|1[0-2])$"))
    out = c.filter(keep).select("class_date", "period_number", "class_code", "staff_id", "start_ts", "end_ts").distinct()
    if reminder_log is not None:
        out = out.join(reminder_log.select("class_date", "period_number", "class_code", "staff_id"),
                       ["class_date", "period_number", "class_code", "staff_id"], "left_anti")
    return out


def issue_reminders(missing: DataFrame, period_log: DataFrame, people: DataFrame, log_path: str) -> DataFrame:
    """Pending reminders, appended to the reminder log below ``log_path``.

    Each run stores its own part of the log, so a second run over the same rolls
    finds them logged and returns none.
    """
    spark = missing.sparkSession
    schema = ("class_date date, period_number int, class_code string, staff_id long, start_ts timestamp, "
              "end_ts timestamp, run string")
    run = uuid.uuid4().hex
    spark.createDataFrame([], schema).write.mode("append").partitionBy("run").parquet(log_path)
    log = spark.read.schema(schema).option("recursiveFileLookup", "false").parquet(log_path)
    pending = pending_reminders(missing, period_log, people, log)
    pending.write.parquet(f"{log_path.rstrip('/')}/run={run}")
    return spark.read.schema(pending.schema).parquet(f"{log_path.rstrip('/')}/run={run}")


def events_in_spans(spark: SparkSession, timetable: DataFrame, student_classes: DataFrame,
                    absence_events: DataFrame, as_of: dt.datetime, delay_minutes: int = 15) -> DataFrame:
    """In-force timed events of enrolled students falling inside ended spans."""
    day = as_of.date()
    spans = (class_spans(spark, timetable, day)
             .filter(F.col("end_ts") <= F.lit(as_of - dt.timedelta(minutes=delay_minutes))))
    members = (current_memberships(student_classes, day)
               .filter((F.col("file_year") == day.year) & (F.col("file_semester") == (1 if day.month <= 6 else 2)))
               .select("class_code", "student_id").distinct())
    span_members = members.join(spans, "class_code")
    events = (current_events(absence_events)
              .filter((F.col("event_date") == F.lit(day)) & F.col("event_time").isNotNull())
              .select("event_seq", "student_id", cal.at_seconds("event_date", "event_time").alias("event_ts")))
    hits = span_members.join(events, "student_id").filter(F.col("event_ts").between(F.col("start_ts"), F.col("end_ts")))
    return hits.select("class_code", "first_period", "event_seq", "student_id").distinct()


def completion_rates(period_log: DataFrame, timetable: DataFrame) -> DataFrame:
    """Share of held class periods with a roll, per teacher, year and term.

    Expected periods are the timetable held on every logged date, with the
    date's term from the calendar markers. Teachers without an id form one group.
    """
    from campusflow.plans.calendars import calendar_attributes

    days = calendar_attributes(period_log).select(
        F.col("day_date").alias("class_date"), F.col("file_year"), F.col("semester").alias("file_semester"),
        "day_number", "term")
    expected = (held_periods(timetable, days)
                .select("staff_id", "file_year", "term", "class_date", "period_number", "class_code").distinct())
    rolls = (period_log.filter(F.col("kind") == "roll")
             .select(F.col("log_date").alias("class_date"), "period_number", "class_code",
                     F.lit(1).alias("_marked")).distinct())
    marked = expected.join(rolls, ["class_date", "period_number", "class_code"], "left")
    agg = marked.groupBy("staff_id", "file_year", "term").agg(
        F.count(F.lit(1)).alias("expected"), F.count("_marked").alias("marked"))
    return agg.withColumn("rate", F.col("marked") / F.col("expected"))


def school_level(year_level: Column) -> Column:
    return (F.when(year_level <= 6, "Junior").when(year_level <= 9, "Middle")
            .when(year_level <= 12, "Senior").otherwise("Other"))


def enrollment_status(student_classes: DataFrame, student_years: DataFrame, as_of: dt.date,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Active or Deleted per membership at ``as_of``.

    Senior classes (years 11-12) stopping in October-December stay Active
    from October to January; otherwise a stopped membership or a student who
    has left is Deleted. ``keep`` names further membership columns to return.
    """
    left = (student_years.filter(F.col("status") == "LEF")
            .select("student_id", "file_year", F.lit(True).alias("_left")).distinct())
    level = F.expr("try_cast(substring(class_code, 1, 2) AS INT)")
    carry = (level.isin(11, 12) & F.month("stop_date").between(10, 12) & F.lit(as_of.month in (10, 11, 12, 1)))
    deleted = (F.col("stop_date") <= F.lit(as_of)) | F.coalesce(F.col("_left"), F.lit(False))
    status = (F.when(F.coalesce(carry, F.lit(False)), "Active")
              .when(F.coalesce(deleted, F.lit(False)), "Deleted").otherwise("Active"))
    return (student_classes.join(left, ["student_id", "file_year"], "left")
            .select("student_id", "file_year", "file_semester", "class_code", *keep, status.alias("status")))


# ---------------------------------------------------------------- bindings


def _sem(d: dt.date) -> int:
    return 1 if d.month <= 6 else 2


def schedule_expansion_job(spark: SparkSession, root: str) -> DataFrame:
    """Held class periods over the school days of the last fortnight in the log."""
    t = Tables(spark, root)
    return schedule_expansion(t.class_timetable, dates_frame(spark, params.recent_school_days(t.period_log)))


def class_spans_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return class_spans(spark, t.class_timetable, params.latest_roll_day(t.period_log))


def class_spans_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return class_spans(spark, t.class_timetable, params.latest_roll_day(t.period_log), mode="envelope")


def current_class_memberships_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = params.latest_roll_day(t.period_log)
    return (current_memberships(t.student_classes, d)
            .select("student_id", "file_year", "file_semester", "class_code").distinct())


def current_absence_events_job(spark: SparkSession, root: str) -> DataFrame:
    return (current_events(Tables(spark, root).absence_events)
            .select("event_seq", "student_id", "event_date", "event_time", "event_type", "in_out").distinct())


def daily_absence_summary_job(spark: SparkSession, root: str) -> DataFrame:
    ev = current_absence_events_job(spark, root)
    return ev.groupBy("event_date", "event_type").agg(
        F.count_distinct("student_id").alias("n_students"), F.count(F.lit(1)).alias("n_events"))


def approx_daily_absentees_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct absent students per date from a HyperLogLog++ sketch (1% error)."""
    ev = current_absence_events_job(spark, root)
    return ev.groupBy("event_date").agg(F.approx_count_distinct("student_id", 0.01).alias("approx_students"))


def student_presence_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return presence_by_period(spark, t.class_timetable, t.student_classes, t.absence_events, t.student_years,
                              params.latest_roll_day(t.period_log))


def missing_class_rolls_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing rolls at 13:00 on the latest school day in the log."""
    t = Tables(spark, root)
    return missing_rolls(spark, t.class_timetable, t.student_classes, t.absence_events, t.period_log,
                         params.school_day_time(t.period_log))


def roll_reminders_pending_job(spark: SparkSession, root: str) -> DataFrame:
    """Reminders at 13:00 on the latest school day, written to a reminder log of their own."""
    t = Tables(spark, root)
    missing = missing_class_rolls_job(spark, root)
    return issue_reminders(missing, t.period_log, t.people, work_path(spark, "reminder_log"))


def events_within_class_spans_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return events_in_spans(spark, t.class_timetable, t.student_classes, t.absence_events,
                           params.school_day_time(t.period_log))


def roll_completion_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return completion_rates(t.period_log, t.class_timetable)


def staff_identity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staff_identity(t.period_log, t.people).select("log_seq", "teacher_staff_id", "relief_staff_id")


def school_level_classification_job(spark: SparkSession, root: str) -> DataFrame:
    sy = Tables(spark, root).student_years
    return sy.select("student_id", "file_year", school_level(F.col("year_level")).alias("school_level"))


def enrollment_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Status of every membership on the latest school day."""
    t = Tables(spark, root)
    return enrollment_status(t.student_classes, t.student_years, params.latest_roll_day(t.period_log))


def class_role_roster_job(spark: SparkSession, root: str) -> DataFrame:
    """Students and teachers per class in the semester of the latest school day."""
    t = Tables(spark, root)
    d = params.latest_roll_day(t.period_log)
    y, s = d.year, _sem(d)
    students = (t.student_classes.filter((F.col("file_year") == y) & (F.col("file_semester") == s))
                .select("class_code", F.col("student_id").alias("person_id"), F.lit("student").alias("role")))
    teachers = (t.class_timetable.filter((F.col("file_year") == y) & (F.col("file_semester") == s)
                                         & F.col("staff_id").isNotNull())
                .select("class_code", F.col("staff_id").alias("person_id"), F.lit("teacher").alias("role")))
    return students.unionByName(teachers).distinct()


# ---------------------------------------------------------------- DuckDB checks

_SEM = "CASE WHEN month({d}) <= 6 THEN 1 ELSE 2 END"
_DAY = params.LATEST_ROLL_DAY_SQL

SCHEDULE_EXPANSION_SQL = f"""
SELECT DISTINCT d.class_date, t.period_number, t.class_code, t.staff_id, t.room,
       CAST(d.class_date AS TIMESTAMP) + to_seconds(t.time_from) AS start_ts,
       CAST(d.class_date AS TIMESTAMP) + to_seconds(t.time_to) AS end_ts
FROM (SELECT log_date AS class_date FROM {params.RECENT_SCHOOL_DAYS_SQL}) d
JOIN class_timetable t ON t.file_year = year(d.class_date)
 AND t.file_semester = {_SEM.format(d='d.class_date')} AND t.day_number = dayofweek(d.class_date)
WHERE t.attendance_flag
"""


def _spans_sql(day_sql: str, envelope: bool = False) -> str:
    group = "class_date, class_code" if envelope else "class_date, class_code, g"
    return f"""
WITH dd AS (SELECT CAST({day_sql} AS DATE) AS class_date),
pp AS (
  SELECT dd.class_date, t.class_code, t.period_number, min(t.time_from) AS tf, max(t.time_to) AS tt
  FROM class_timetable t, dd
  WHERE t.file_year = year(dd.class_date) AND t.file_semester = {_SEM.format(d='dd.class_date')}
    AND t.day_number = dayofweek(dd.class_date) AND t.class_code IS NOT NULL AND t.period_number IS NOT NULL
  GROUP BY ALL
),
isl AS (SELECT *, period_number - row_number() OVER (PARTITION BY class_code ORDER BY period_number) AS g FROM pp)
SELECT class_date, class_code, min(period_number) AS first_period, max(period_number) AS last_period,
       CAST(class_date AS TIMESTAMP) + to_seconds(arg_min(tf, period_number)) AS start_ts,
       CAST(class_date AS TIMESTAMP) + to_seconds(arg_max(tt, period_number)) AS end_ts
FROM isl GROUP BY {group}
"""


CLASS_SPANS_DAILY_SQL = _spans_sql(_DAY)
CLASS_SPANS_ENVELOPE_SQL = _spans_sql(_DAY, envelope=True)

CURRENT_CLASS_MEMBERSHIPS_SQL = f"""
SELECT DISTINCT student_id, file_year, file_semester, class_code FROM student_classes
WHERE (start_date IS NULL OR start_date <= {_DAY}) AND (stop_date IS NULL OR stop_date > {_DAY})
"""

CURRENT_ABSENCE_EVENTS_SQL = """
SELECT DISTINCT event_seq, student_id, event_date, event_time, event_type, in_out
FROM absence_events WHERE superseded_by IS NULL
"""

DAILY_ABSENCE_SUMMARY_SQL = f"""
SELECT event_date, event_type, count(DISTINCT student_id) AS n_students, count(*) AS n_events
FROM ({CURRENT_ABSENCE_EVENTS_SQL}) GROUP BY ALL
"""

STUDENT_PRESENCE_BY_PERIOD_SQL = f"""
WITH dd AS (SELECT CAST({_DAY} AS DATE) AS d),
per AS (
  SELECT DISTINCT dd.d AS class_date, t.period_number, t.class_code,
         CAST(dd.d AS TIMESTAMP) + to_seconds(t.time_from) AS start_ts,
         CAST(dd.d AS TIMESTAMP) + to_seconds(t.time_to) AS end_ts
  FROM class_timetable t, dd
  WHERE t.attendance_flag AND t.file_year = year(dd.d) AND t.file_semester = {_SEM.format(d='dd.d')}
    AND t.day_number = dayofweek(dd.d)
),
mem AS (
  SELECT DISTINCT p.*, c.student_id FROM per p JOIN student_classes c
    ON c.file_year = year(p.class_date) AND c.file_semester = {_SEM.format(d='p.class_date')}
   AND c.class_code = p.class_code
  WHERE c.stop_date IS NULL OR c.stop_date > p.class_date
),
ev AS (
  SELECT student_id, event_type, CAST(event_date AS TIMESTAMP) + to_seconds(event_time) AS ts
  FROM absence_events, dd
  WHERE superseded_by IS NULL AND event_date = dd.d AND event_type IN ('AllDayAbsence', 'SignIn', 'SignOut')
),
lvl AS (SELECT student_id, min(year_level) AS year_level FROM student_years, dd
        WHERE file_year = year(dd.d) GROUP BY student_id)
SELECT DISTINCT m.class_date, m.period_number, m.class_code, m.student_id
FROM mem m LEFT JOIN lvl USING (student_id)
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.student_id = m.student_id)
   OR EXISTS (SELECT 1 FROM ev WHERE ev.student_id = m.student_id AND ev.event_type <> 'AllDayAbsence'
              AND (coalesce(lvl.year_level <= 6, false)
                   OR (NOT coalesce(ev.event_type = 'SignIn' AND ev.ts > m.end_ts, false)
                       AND NOT coalesce(ev.event_type = 'SignOut' AND ev.ts < m.start_ts, false))))
"""

_AS_OF = params.SCHOOL_DAY_TIME_SQL

MISSING_CLASS_ROLLS_SQL = f"""
WITH spans AS (
  SELECT * FROM ({_spans_sql('CAST(' + _AS_OF + ' AS DATE)')})
  WHERE end_ts <= {_AS_OF} - INTERVAL 15 MINUTE
),
tt AS (
  SELECT t.* FROM class_timetable t, (SELECT DISTINCT class_date FROM spans) s
  WHERE t.file_year = year(s.class_date) AND t.file_semester = {_SEM.format(d='s.class_date')}
    AND t.day_number = dayofweek(s.class_date)
),
staffed AS (
  SELECT s.class_code, s.first_period, min(t.staff_id) AS staff_id
  FROM spans s JOIN tt t ON t.class_code = s.class_code AND t.period_number BETWEEN s.first_period AND s.last_period
  GROUP BY ALL HAVING bool_or(coalesce(t.staff_id <> 0, false))
),
logged AS (
  SELECT DISTINCT l.kind, s.class_code, s.first_period FROM spans s JOIN period_log l
    ON l.log_date = s.class_date AND l.class_code = s.class_code
   AND l.period_number BETWEEN s.first_period AND s.last_period
  WHERE l.kind IN ('roll', 'cancellation')
),
enrolled AS (
  SELECT DISTINCT s.class_code, s.first_period, s.start_ts, s.end_ts, c.student_id
  FROM spans s JOIN student_classes c ON c.file_year = year(s.class_date)
   AND c.file_semester = {_SEM.format(d='s.class_date')} AND c.class_code = s.class_code
  WHERE c.stop_date IS NULL OR c.stop_date > s.class_date
),
ev AS (
  SELECT student_id, event_type, in_out, CAST(event_date AS TIMESTAMP) + to_seconds(event_time) AS ts
  FROM absence_events WHERE superseded_by IS NULL AND event_date = CAST({_AS_OF} AS DATE)
),
present AS (
  SELECT DISTINCT e.class_code, e.first_period FROM enrolled e
  WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.student_id = e.student_id)
     OR EXISTS (SELECT 1 FROM ev WHERE ev.student_id = e.student_id AND NOT coalesce(
          ev.event_type = 'AllDayAbsence'
          OR ((ev.event_type IN ('SignOut', 'ExpectedOut') OR (ev.event_type = 'ExcursionOutIn' AND ev.in_out = 'Out'))
              AND ev.ts <= e.end_ts)
          OR ((ev.event_type IN ('SignIn', 'ExpectedIn') OR (ev.event_type = 'ExcursionOutIn' AND ev.in_out = 'In'))
              AND ev.ts >= e.start_ts), false))
)
SELECT s.class_date, s.class_code, s.first_period, s.last_period, s.start_ts, s.end_ts, st.staff_id
FROM spans s JOIN staffed st USING (class_code, first_period)
WHERE (s.class_code, s.first_period) IN (SELECT (class_code, first_period) FROM present)
  AND (s.class_code, s.first_period) NOT IN (SELECT (class_code, first_period) FROM logged)
"""

_STAFF_SQL = """(SELECT upper(trim(staff_code)) AS code, min(person_id) AS person_id FROM people
  WHERE staff_active AND staff_code IS NOT NULL AND trim(staff_code) <> '' GROUP BY 1)"""

STAFF_IDENTITY_RESOLUTION_SQL = f"""
SELECT l.log_seq, a.person_id AS teacher_staff_id, r.person_id AS relief_staff_id
FROM period_log l
LEFT JOIN {_STAFF_SQL} a ON a.code = upper(trim(l.teacher_code))
LEFT JOIN {_STAFF_SQL} r ON r.code = upper(trim(l.relief_teacher_code))
WHERE l.kind = 'relief'
"""

ROLL_REMINDERS_PENDING_SQL = f"""
WITH m AS ({MISSING_CLASS_ROLLS_SQL}),
c AS (SELECT m.*, unnest(range(m.first_period, m.last_period + 1)) AS period_number FROM m),
rel AS (
  SELECT DISTINCT l.log_date, l.class_code, l.period_number, s.person_id AS relief_id
  FROM period_log l JOIN {_STAFF_SQL} s ON s.code = upper(trim(l.relief_teacher_code)) WHERE l.kind = 'relief'
),
away AS (
  SELECT DISTINCT l.log_date, l.period_number, s.person_id AS absent_id
  FROM period_log l JOIN {_STAFF_SQL} s ON s.code = upper(trim(l.teacher_code)) WHERE l.kind = 'teacher_absence'
),
x AS (
  SELECT c.*, rel.relief_id, coalesce(rel.relief_id, c.staff_id) AS recipient,
         EXISTS (SELECT 1 FROM away a WHERE a.log_date = c.class_date AND a.period_number = c.period_number
                 AND a.absent_id = c.staff_id) AS is_away
  FROM c LEFT JOIN rel ON rel.log_date = c.class_date AND rel.class_code = c.class_code
   AND rel.period_number = c.period_number
)
SELECT DISTINCT class_date, CAST(period_number AS INT) AS period_number, class_code, recipient AS staff_id,
       start_ts, end_ts
FROM x
WHERE recipient IS NOT NULL AND NOT (relief_id IS NULL AND is_away)
  AND regexp_matches(substring(class_code, 1, 2), '^(0[7-9]|1[0-2])$')
"""

EVENTS_WITHIN_CLASS_SPANS_SQL = f"""
WITH spans AS (
  SELECT * FROM ({_spans_sql('CAST(' + _AS_OF + ' AS DATE)')})
  WHERE end_ts <= {_AS_OF} - INTERVAL 15 MINUTE
),
mem AS (
  SELECT DISTINCT s.class_code, s.first_period, s.start_ts, s.end_ts, c.student_id
  FROM spans s JOIN student_classes c ON c.file_year = year(s.class_date)
   AND c.file_semester = {_SEM.format(d='s.class_date')} AND c.class_code = s.class_code
  WHERE (c.start_date IS NULL OR c.start_date <= s.class_date) AND (c.stop_date IS NULL OR c.stop_date > s.class_date)
)
SELECT DISTINCT m.class_code, m.first_period, e.event_seq, e.student_id
FROM mem m JOIN absence_events e ON e.student_id = m.student_id
WHERE e.superseded_by IS NULL AND e.event_time IS NOT NULL AND e.event_date = CAST({_AS_OF} AS DATE)
  AND CAST(e.event_date AS TIMESTAMP) + to_seconds(e.event_time) BETWEEN m.start_ts AND m.end_ts
"""

SCHOOL_LEVEL_CLASSIFICATION_SQL = """
SELECT student_id, file_year, CASE WHEN year_level <= 6 THEN 'Junior' WHEN year_level <= 9 THEN 'Middle'
  WHEN year_level <= 12 THEN 'Senior' ELSE 'Other' END AS school_level FROM student_years
"""

ENROLLMENT_STATUS_SQL = f"""
SELECT c.student_id, c.file_year, c.file_semester, c.class_code,
  CASE WHEN coalesce(TRY_CAST(substring(c.class_code, 1, 2) AS INT) IN (11, 12)
                     AND month(c.stop_date) BETWEEN 10 AND 12 AND month({_DAY}) IN (10, 11, 12, 1), false) THEN 'Active'
       WHEN coalesce(c.stop_date <= {_DAY}, false)
         OR EXISTS (SELECT 1 FROM student_years y WHERE y.student_id = c.student_id AND y.file_year = c.file_year
                    AND y.status = 'LEF') THEN 'Deleted'
       ELSE 'Active' END AS status
FROM student_classes c
"""

CLASS_ROLE_ROSTER_SQL = f"""
SELECT DISTINCT class_code, student_id AS person_id, 'student' AS role FROM student_classes
WHERE file_year = year({_DAY}) AND file_semester = {_SEM.format(d=_DAY)}
UNION
SELECT DISTINCT class_code, staff_id, 'teacher' FROM class_timetable
WHERE file_year = year({_DAY}) AND file_semester = {_SEM.format(d=_DAY)} AND staff_id IS NOT NULL
"""

ROLL_COMPLETION_RATES_SQL = f"""
WITH days AS (SELECT DISTINCT log_date AS d FROM period_log),
marks AS (
  SELECT log_date, max(CAST(regexp_extract(calendar_code, '^\\$T([0-9]+)_W[0-9]+$', 1) AS INT)) AS t
  FROM period_log WHERE kind = 'calendar' AND regexp_matches(calendar_code, '^\\$T[0-9]+_W[0-9]+$')
  GROUP BY log_date
),
termed AS (
  SELECT d, coalesce((SELECT m.t FROM marks m WHERE m.log_date <= days.d ORDER BY m.log_date DESC LIMIT 1),
                     quarter(d)) AS term FROM days
),
exp AS (
  SELECT DISTINCT t.staff_id, CAST(year(x.d) AS INT) AS file_year, CAST(x.term AS INT) AS term, x.d,
         t.period_number, t.class_code
  FROM termed x JOIN class_timetable t ON t.file_year = year(x.d) AND t.file_semester = {_SEM.format(d='x.d')}
   AND t.day_number = dayofweek(x.d)
  WHERE t.attendance_flag
),
rolls AS (SELECT DISTINCT log_date, period_number, class_code FROM period_log WHERE kind = 'roll')
SELECT staff_id, file_year, term, count(*) AS expected, count(r.log_date) AS marked,
       count(r.log_date) / count(*) AS rate
FROM exp e LEFT JOIN rolls r ON r.log_date = e.d AND r.period_number = e.period_number AND r.class_code = e.class_code
GROUP BY ALL
"""


def match_either_teacher(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Whether each candidate's (date, period, class) is in the log under its
    class teacher or its relief teacher. The two ids are exploded into rows
    and matched by equality, so the join stays an equi-join; NULL ids never match."""
    ids = (candidates.select("log_seq", "log_date", "period_number", "class_code",
                             F.explode(F.array_distinct(F.array("teacher_staff_id", "relief_staff_id"))).alias("staff_id"))
           .filter(F.col("staff_id").isNotNull()))
    hits = ids.join(log.select("log_date", "period_number", "class_code", "staff_id").distinct(),
                    ["log_date", "period_number", "class_code", "staff_id"], "left_semi").select("log_seq").distinct()
    return (candidates.select("log_seq").distinct().join(hits.withColumn("matched", F.lit(True)), "log_seq", "left")
            .select("log_seq", F.coalesce("matched", F.lit(False)).alias("matched")))
