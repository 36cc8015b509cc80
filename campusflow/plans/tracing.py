"""Parts of contact tracing: the bus feed and who travelled together, class periods
that share a room or a teacher, changes made by hand, and the parents' report.
Whole cases are traced in :mod:`campusflow.plans.cases`.

The seed's slots are few (one person over a few dates), so they are
deduplicated and broadcast before being matched against the timetable,
memberships and boardings; the big sides are only filtered and joined.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import contact as ct
from campusflow.operators.maintenance import apply_overrides
from campusflow.plans import households, params
from campusflow.plans.schedule import current_events, current_memberships
from campusflow.session import work_path
from campusflow.sources.delimited import conform_to, csv_writer
from campusflow.sources.tables import Tables

BUS_SCHEMA = ("student_id bigint, name string, trip string, stop string, boarding_ts timestamp_ntz,"
              " price decimal(10,2)")


class FeedIncomplete(RuntimeError):
    """A required date is missing from a feed."""


def coverage_gaps(boardings: DataFrame, required: DataFrame, date_col: str = "required_date") -> DataFrame:
    """Required dates with no boarding on that date."""
    covered = (boardings.filter(F.col("boarding_ts").isNotNull())
               .select(F.to_date("boarding_ts").alias(date_col)).distinct())
    return required.select(date_col).distinct().join(covered, date_col, "left_anti")


def load_bus_file(boardings: DataFrame, file_date: dt.date, required: list[dt.date]) -> DataFrame:
    """The operator's file for ``file_date`` against the fixed schema, checked
    to cover every required date, re-exported repeats collapsed.

    Raises :class:`FeedIncomplete` when a required date has no boarding.
    """
    spark = boardings.sparkSession
    rows = conform_to(boardings.filter(F.col("file_date") == F.lit(file_date)), BUS_SCHEMA)
    need = spark.createDataFrame([(d,) for d in required], "required_date date")
    gaps = coverage_gaps(rows, need).limit(1).collect()
    if gaps:
        raise FeedIncomplete(f"bus file {file_date} has no boardings on {gaps[0][0]}")
    return rows.distinct().withColumn("boarding_date", F.to_date("boarding_ts"))


def co_travellers(boardings: DataFrame, seed: int, dates: list[dt.date]) -> DataFrame:
    """Other known riders of the seed's (trip, day) pairs on the given dates."""
    on_dates = boardings.withColumn("travel_date", F.to_date("boarding_ts")).filter(
        F.col("travel_date").isin(list(dates)))
    seed_trips = (on_dates.filter(F.col("student_id") == seed).select("trip", "travel_date").distinct())
    riders = on_dates.filter(F.col("student_id").isNotNull() & (F.col("student_id") != seed))
    return (riders.join(seed_trips, ["trip", "travel_date"])
            .select("student_id", "trip", "travel_date").distinct())


SLOT_KEYS = ["file_year", "file_semester", "day_number", "period_number"]


def shared_slots(seed: DataFrame, timetable: DataFrame) -> DataFrame:
    """Seed slots plus classes in the same slot and room, or with the same
    teacher in that slot. One hop; 'seed' wins over 'room' over 'teacher'."""
    seed_rows = timetable.join(seed.select(*SLOT_KEYS, "class_code").distinct(), SLOT_KEYS + ["class_code"])
    rooms = (seed_rows.select(*SLOT_KEYS, F.upper(F.trim("room")).alias("_room"))
             .filter(F.col("_room").isNotNull() & (F.col("_room") != "")).distinct())
    staff = seed_rows.filter(F.col("staff_id").isNotNull()).select(*SLOT_KEYS, "staff_id").distinct()
    tt = timetable.select(*SLOT_KEYS, "class_code", F.upper(F.trim("room")).alias("_room"), "staff_id")
    by_room = tt.join(rooms, SLOT_KEYS + ["_room"]).select(*SLOT_KEYS, "class_code", F.lit(2).alias("_p"))
    by_staff = tt.join(staff, SLOT_KEYS + ["staff_id"]).select(*SLOT_KEYS, "class_code", F.lit(3).alias("_p"))
    seeds = seed.select(*SLOT_KEYS, "class_code", F.lit(1).alias("_p"))
    allrows = seeds.unionByName(by_room).unionByName(by_staff)
    best = allrows.groupBy(*SLOT_KEYS, "class_code").agg(F.min("_p").alias("_p"))
    return best.select(*SLOT_KEYS, "class_code",
                       F.element_at(F.array(F.lit("seed"), F.lit("room"), F.lit("teacher")), F.col("_p")).alias("via"))


def manual_overrides(student_classes: DataFrame, boardings: DataFrame, absence_events: DataFrame,
                     day: dt.date) -> tuple[DataFrame, DataFrame]:
    """(adjusted contacts, audit rows) for ``day``: class members adjusted by
    bus riders added and all-day absentees removed."""
    members = current_memberships(student_classes, day).select("student_id").distinct()
    adds = (boardings.filter((F.to_date("boarding_ts") == F.lit(day)) & F.col("student_id").isNotNull())
            .select("student_id"))
    removes = (current_events(absence_events)
               .filter((F.col("event_date") == F.lit(day)) & (F.col("event_type") == "AllDayAbsence"))
               .select("student_id"))
    adjusted, audit = apply_overrides(members, adds, removes, "student_id")
    return (adjusted.withColumn("contact_date", F.lit(day)),
            audit.select("student_id", F.lit(day).alias("contact_date"), "action"))


def parent_mailing_list(contacts: DataFrame, people: DataFrame, student_years: DataFrame, year: int,
                        students: DataFrame | None = None) -> DataFrame:
    """(contact_id, mail_email, child_names) for parents with an email."""
    c = contacts if students is None else contacts.join(students, "student_id", "left_semi")
    names = households.name_lists(c, people, student_years, year)
    mails = households.email_selection(people).withColumnRenamed("person_id", "contact_id")
    return (names.join(mails, "contact_id").filter(F.col("mail_email").isNotNull())
            .select("contact_id", "mail_email", "child_names"))


def write_csv_report(df: DataFrame, path: str, order: list[str]) -> str:
    """One sorted CSV file with a header (see :func:`csv_writer`), written by one task."""
    csv_writer(df.repartition(1).sortWithinPartitions(*order)).csv(path)
    return path


def csv_text(rows: list[tuple], header: list[str]) -> str:
    """The same CSV rendering in plain Python, for checking a written file."""
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue()


# ---------------------------------------------------------------- bindings


def _latest_bus_day(b: DataFrame) -> dt.date:
    return b.agg(F.max(F.to_date("boarding_ts"))).first()[0]


def bus_file_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The file of the latest boarding day, required to cover that day.

    Files hold their day's boardings plus repeats of the day before, so the
    newest file may hold repeats only; the latest boarding day's file is the
    last complete one.
    """
    b = Tables(spark, root).bus_boardings
    f = _latest_bus_day(b)
    return load_bus_file(b, f, [f])


def _required_days(b: DataFrame) -> DataFrame:
    """Every date of the feed, from its first to its last boarding."""
    r = b.agg(F.min(F.to_date("boarding_ts")), F.max(F.to_date("boarding_ts"))).first()
    start = r[0]
    return b.sparkSession.range((r[1] - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("required_date"))


def bus_feed_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    b = Tables(spark, root).bus_boardings
    return coverage_gaps(b, _required_days(b)).select(F.col("required_date").alias("missing_date"))


def busiest_rider(b: DataFrame, dates: list[dt.date]) -> int:
    r = (b.filter(F.to_date("boarding_ts").isin(dates) & F.col("student_id").isNotNull())
         .groupBy("student_id").count().orderBy(F.desc("count"), "student_id").first())
    return r[0]


def recent_bus_days(b: DataFrame, days: int = 14) -> list[dt.date]:
    last = _latest_bus_day(b)
    rows = (b.select(F.to_date("boarding_ts").alias("d")).filter(F.col("d") > F.lit(last - dt.timedelta(days=days)))
            .distinct().collect())
    return sorted(r[0] for r in rows)


def bus_co_travellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Co-travellers of the most frequent rider over the feed's last fortnight."""
    b = Tables(spark, root).bus_boardings
    days = recent_bus_days(b)
    return co_travellers(b, busiest_rider(b, days), days)


def seed_class(timetable: DataFrame, year: int, semester: int) -> str:
    """The first class code (other than pastoral care) timetabled in a semester."""
    return (timetable.filter((F.col("file_year") == year) & (F.col("file_semester") == semester)
                             & (F.col("class_code") != "PCARE"))
            .agg(F.min("class_code")).first()[0])


def shared_room_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    """Slots sharing a room or teacher with one class's weekly slots."""
    t = Tables(spark, root)
    d = params.latest_roll_day(t.period_log)
    sem = 1 if d.month <= 6 else 2
    code = seed_class(t.class_timetable, d.year, sem)
    seed = t.class_timetable.filter((F.col("file_year") == d.year) & (F.col("file_semester") == sem)
                                    & (F.col("class_code") == code)).select(*SLOT_KEYS, "class_code")
    return shared_slots(seed, t.class_timetable)


def contact_manual_overrides_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    day = _latest_bus_day(t.bus_boardings)
    adjusted, audit = manual_overrides(t.student_classes, t.bus_boardings, t.absence_events, day)
    adjusted.write.mode("overwrite").parquet(work_path(spark, "adjusted_contacts"))
    return audit


def contact_report_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = parent_mailing_list(t.contacts, t.people, t.student_years, params.latest_year(t.student_years))
    rows = rows.cache()
    write_csv_report(rows, work_path(spark, "contact_report"), ["child_names", "contact_id"])
    return rows


# ---------------------------------------------------------------- DuckDB checks

BUS_FILE_LOAD_SQL = """
SELECT DISTINCT student_id, name, trip, stop, boarding_ts, price, CAST(boarding_ts AS DATE) AS boarding_date
FROM bus_boardings WHERE file_date = (SELECT max(CAST(boarding_ts AS DATE)) FROM bus_boardings)
"""

BUS_FEED_COVERAGE_GAPS_SQL = """
WITH r AS (SELECT max(CAST(boarding_ts AS DATE)) AS e, min(CAST(boarding_ts AS DATE)) AS s FROM bus_boardings),
req AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM r)
SELECT d AS missing_date FROM req
WHERE d NOT IN (SELECT CAST(boarding_ts AS DATE) FROM bus_boardings WHERE boarding_ts IS NOT NULL)
"""

BUS_CO_TRAVELLERS_SQL = """
WITH b AS (SELECT *, CAST(boarding_ts AS DATE) AS travel_date FROM bus_boardings),
days AS (SELECT DISTINCT travel_date FROM b WHERE travel_date > (SELECT max(travel_date) FROM b) - INTERVAL 14 DAY),
seed AS (SELECT student_id FROM b WHERE travel_date IN (SELECT travel_date FROM days) AND student_id IS NOT NULL
         GROUP BY student_id ORDER BY count(*) DESC, student_id LIMIT 1),
trips AS (SELECT DISTINCT trip, travel_date FROM b WHERE student_id = (SELECT student_id FROM seed)
          AND travel_date IN (SELECT travel_date FROM days))
SELECT DISTINCT b.student_id, b.trip, b.travel_date FROM b JOIN trips USING (trip, travel_date)
WHERE b.student_id IS NOT NULL AND b.student_id <> (SELECT student_id FROM seed)
"""

_SEED_SQL = f"""
WITH d AS (SELECT {params.LATEST_ROLL_DAY_SQL} AS d),
ys AS (SELECT year(d) AS y, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS s FROM d),
code AS (SELECT min(class_code) AS c FROM class_timetable, ys WHERE file_year = y AND file_semester = s
         AND class_code <> 'PCARE'),
seed AS (SELECT DISTINCT file_year, file_semester, day_number, period_number, class_code FROM class_timetable, ys, code
         WHERE file_year = y AND file_semester = s AND class_code = c)
"""

SHARED_ROOM_CONTACTS_SQL = _SEED_SQL + """
, seedrows AS (SELECT t.* FROM class_timetable t JOIN seed USING (file_year, file_semester, day_number, period_number, class_code)),
cand AS (
  SELECT file_year, file_semester, day_number, period_number, class_code, 1 AS p FROM seed
  UNION ALL
  SELECT t.file_year, t.file_semester, t.day_number, t.period_number, t.class_code, 2 FROM class_timetable t
  JOIN seedrows s USING (file_year, file_semester, day_number, period_number)
  WHERE trim(s.room) <> '' AND upper(trim(t.room)) = upper(trim(s.room))
  UNION ALL
  SELECT t.file_year, t.file_semester, t.day_number, t.period_number, t.class_code, 3 FROM class_timetable t
  JOIN seedrows s USING (file_year, file_semester, day_number, period_number)
  WHERE t.staff_id = s.staff_id
)
SELECT file_year, file_semester, day_number, period_number, class_code,
       ['seed', 'room', 'teacher'][min(p)] AS via
FROM cand GROUP BY ALL
"""

CONTACT_MANUAL_OVERRIDES_SQL = """
WITH d AS (SELECT max(CAST(boarding_ts AS DATE)) AS d FROM bus_boardings),
c AS (SELECT DISTINCT student_id FROM student_classes, d WHERE (start_date IS NULL OR start_date <= d.d)
      AND (stop_date IS NULL OR stop_date > d.d)),
a AS (SELECT DISTINCT student_id FROM bus_boardings, d WHERE CAST(boarding_ts AS DATE) = d.d AND student_id IS NOT NULL),
r AS (SELECT DISTINCT student_id FROM absence_events, d WHERE event_date = d.d AND event_type = 'AllDayAbsence'
      AND superseded_by IS NULL)
SELECT student_id, (SELECT d FROM d) AS contact_date, 'added' AS action FROM a WHERE student_id NOT IN (SELECT student_id FROM c)
UNION ALL
SELECT student_id, (SELECT d FROM d), 'removed' FROM r
WHERE student_id IN (SELECT student_id FROM c) AND student_id NOT IN (SELECT student_id FROM a)
"""
