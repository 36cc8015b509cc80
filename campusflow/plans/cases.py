"""Tracing of registered positive cases: who was on site with them, and whom to notify.

A case is a student, a teacher or a whole year level. All cases and their dates are
traced in one plan: the class periods a case touched come first, and presence is
worked out once for each of them, however many cases share it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import contact as ct
from campusflow.operators.maintenance import append_once
from campusflow.plans import households
from campusflow.plans.schedule import schedule_expansion, students_on_site
from campusflow.session import work_path
from campusflow.sources.delimited import write_csv_per_key
from campusflow.sources.tables import Tables

SLOT = ["case_id", "class_date", "period_number", "class_code"]
CONTACT = ["case_id", "contact_date", "student_id"]


@dataclass(frozen=True)
class TraceRules:
    """How far a trace reaches. ``exempt_classes`` are supervised study rooms, in which
    students of ``exempt_year_level`` sit apart."""

    days_before: int = 2
    isolation_days: int = 10
    left_statuses: tuple[str, ...] = ("LEF", "EXT")
    exempt_classes: str = "(?is)foc.*stud"
    exempt_year_level: int = 12


def case_dates(cases: DataFrame, rules: TraceRules = TraceRules()) -> DataFrame:
    """Each case once for every date it is traced on, with the date's place in the timetable."""
    day = F.explode(F.sequence(F.date_sub("test_date", rules.days_before), F.col("test_date"))).alias("class_date")
    return (cases.select("case_id", "person_id", "year_level", "test_date", day)
            .withColumns({"file_year": F.year("class_date").cast("int"), "file_semester": cal.semester("class_date"),
                          "day_number": cal.day_number("class_date")}))


def case_slots(dated: DataFrame, t: Tables, held: DataFrame) -> DataFrame:
    """The class periods each case touched, and those in the same room at the time.

    A student touches the periods they were on site for, a teacher those of the classes
    they are responsible for, and a year level those of the classes meant for it.
    """
    people = dated.select(F.col("person_id").alias("student_id")).distinct()
    attended = students_on_site(held, t.student_classes.join(people, "student_id", "left_semi"),
                                t.absence_events.join(people, "student_id", "left_semi"), t.student_years)
    by_student = dated.join(attended.withColumnRenamed("student_id", "person_id"), ["person_id", "class_date"]).select(*SLOT)
    classes = t.subject_classes.select("class_code", "file_year", "file_semester", "staff_id", "normal_year_level").distinct()
    term = ["file_year", "file_semester"]
    taught = dated.join(classes.withColumnRenamed("staff_id", "person_id"), ["person_id", *term])
    level = dated.filter("person_id is null").join(classes.withColumnRenamed("normal_year_level", "year_level"), ["year_level", *term])
    by_class = (taught.select("case_id", "class_date", "class_code").unionByName(level.select("case_id", "class_date", "class_code"))
                .join(held.select("class_date", "period_number", "class_code"), ["class_date", "class_code"]).select(*SLOT))
    seeds = by_student.unionByName(by_class).distinct()
    rooms = (held.select("class_date", "period_number", "class_code", F.upper(F.trim("room")).alias("room"))
             .filter("room <> ''").distinct())
    at = ["class_date", "period_number"]
    shared = seeds.join(rooms, [*at, "class_code"]).select("case_id", *at, "room").distinct().join(rooms, [*at, "room"])
    return seeds.unionByName(shared.select(*SLOT)).distinct()


def bus_contacts(dated: DataFrame, boardings: DataFrame) -> DataFrame:
    """Students who rode a trip of a case's person on one of its dates."""
    rides = (boardings.filter("student_id is not null")
             .select("student_id", "trip", F.to_date("boarding_ts").alias("class_date")).distinct())
    trips = dated.join(rides.withColumnRenamed("student_id", "person_id"), ["person_id", "class_date"])
    return (trips.select("case_id", "trip", "class_date").distinct().join(rides, ["trip", "class_date"])
            .select("case_id", F.col("class_date").alias("contact_date"), "student_id"))


def trace_cases(cases: DataFrame, t: Tables, rules: TraceRules = TraceRules(), added: DataFrame | None = None,
                removed: DataFrame | None = None, register: DataFrame | None = None) -> DataFrame:
    """(case_id, contact_date, student_id): the students to notify for each of ``cases``.

    ``added`` and ``removed`` are class periods put in or taken out by hand (case_id,
    class_date, period_number, class_code). Students who tested positive themselves up to
    ``isolation_days`` before the case, according to ``register`` (default: ``cases``), are
    isolated already and left out, and so is the case's own person.
    """
    dated = case_dates(cases, rules)
    days = dated.select("class_date", "file_year", "file_semester", "day_number").distinct()
    held = schedule_expansion(t.class_timetable, days)
    slots = case_slots(dated, t, held)
    if removed is not None:
        slots = slots.join(removed.select(*SLOT), SLOT, "left_anti")
    if added is not None:
        slots = slots.unionByName(added.select(*SLOT)).distinct()
    period = SLOT[1:]
    present = students_on_site(held.join(slots.select(*period).distinct(), period, "left_semi"),
                               t.student_classes, t.absence_events, t.student_years)
    enrolled = (t.student_years.filter(~F.col("status").isin(*rules.left_statuses))
                .groupBy("student_id", "file_year").agg(F.max(F.col("year_level") == rules.exempt_year_level).alias("senior")))
    exempt = (t.subject_classes.filter(F.col("description").rlike(rules.exempt_classes))
              .select("class_code", "file_year", "file_semester").distinct().withColumn("exempt", F.lit(True)))
    present = (present.withColumns({"file_year": F.year("class_date").cast("int"), "file_semester": cal.semester("class_date")})
               .join(enrolled, ["student_id", "file_year"]).join(exempt, ["class_code", "file_year", "file_semester"], "left")
               .filter(~(F.coalesce("exempt", F.lit(False)) & F.coalesce("senior", F.lit(False)))))
    in_class = slots.join(present, period).select("case_id", F.col("class_date").alias("contact_date"), "student_id")
    found = in_class.unionByName(bus_contacts(dated, t.bus_boardings)).distinct()
    found = found.join(cases.select("case_id", "person_id", "test_date"), "case_id").filter(
        F.col("person_id").isNull() | (F.col("person_id") != F.col("student_id")))
    tested = ((cases if register is None else register).filter("person_id is not null")
              .select(F.col("person_id").alias("tested_id"), F.col("test_date").alias("tested_on")).distinct())
    isolated = ((F.col("student_id") == F.col("tested_id"))
                & F.datediff("test_date", "tested_on").between(0, rules.isolation_days))
    return found.join(tested, isolated, "left_anti").select(*CONTACT)


def on_site_report(contacts: DataFrame, student_years: DataFrame, people: DataFrame) -> DataFrame:
    """The contacts with name, year level, house and tutor group in the year of the contact."""
    years = student_years.groupBy("student_id", "file_year").agg(
        F.max(F.struct("year_level", "house", "tutor")).alias("y")).select("student_id", "file_year", "y.*")
    names = people.select(F.col("person_id").alias("student_id"), F.trim("surname").alias("surname"),
                          F.trim(F.coalesce("preferred", "given1")).alias("name"))
    return (contacts.withColumn("file_year", F.year("contact_date").cast("int"))
            .join(years, ["student_id", "file_year"], "left").join(names, "student_id", "left")
            .select("case_id", "contact_date", "student_id", "surname", "name", "year_level", "house", "tutor"))


def parents_to_notify(contacts: DataFrame, t: Tables) -> DataFrame:
    """One row per case and email address: the parents reached there, and their children among the contacts.

    Parents who asked for no mail, live abroad or have no address are left out.
    """
    traced = contacts.select("case_id", "student_id").distinct()
    mailable = t.contacts.filter(F.col("normal_mail_flag") & (F.col("contact_type") != "SCT"))
    reached = households.household_expansion(traced.select("student_id").distinct(), mailable, t.people)
    domestic = households.address_countries(t.people).select("person_id")
    name = F.nullif(F.trim(F.coalesce("preferred", "given1")), F.lit(""))
    parents = (t.people.join(domestic, "person_id", "left_semi")
               .select("person_id", name.alias("parent"), F.lower(F.trim(ct.notification_email(
                   F.col("default_email_code"), F.col("email"), F.col("occup_email")))).alias("contact_email"))
               .filter("contact_email <> ''"))
    students = t.people.select(F.col("person_id").alias("student_id"), name.alias("student"))
    pairs = reached.join(parents, "person_id").join(students, "student_id", "left")
    names = [F.array_sort(F.collect_set(c)).alias(c) for c in ("parent", "student")]
    return (traced.join(pairs, "student_id").groupBy("case_id", "contact_email").agg(*names)
            .select("case_id", "contact_email", ct.natural_list(F.col("parent")).alias("parent_names"),
                    ct.natural_list(F.col("student")).alias("student_names")))


def record_trace(contacts: DataFrame, t: Tables, folder: str) -> DataFrame:
    """Log the contacts below ``folder`` and write each case's list; returns the contacts new to the log.

    A rerun adds nothing to the log. The lists are written anew, to a folder of their own each time.
    """
    new = append_once(contacts, f"{folder}/contact_log", CONTACT, by="contact_date")
    write_csv_per_key(on_site_report(contacts, t.student_years, t.people), work_path(contacts.sparkSession, "on_site_contacts"),
                      "case_id", ["contact_date", "surname", "name", "student_id"])
    return new


# ---------------------------------------------------------------- bindings


def _traced(contacts: DataFrame) -> DataFrame:
    """The contacts, worked out once and stored in the shared checkpoint folder."""
    path = work_path(contacts.sparkSession, "traced_contacts")
    contacts.write.parquet(path)
    return contacts.sparkSession.read.schema(contacts.schema).parquet(path)


def positive_case_contacts_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trace every registered case. Give the same ``folder`` each time to keep one contact log."""
    t = Tables(spark, root)
    contacts = _traced(trace_cases(t.positive_cases, t))
    record_trace(contacts, t, folder or work_path(spark, "tracing"))
    return contacts


def trace_mailing_job(spark: SparkSession, root: str) -> DataFrame:
    """The parents to notify for every registered case, also written as one CSV report per case."""
    t = Tables(spark, root)
    mailing = _traced(parents_to_notify(trace_cases(t.positive_cases, t), t))
    write_csv_per_key(mailing, work_path(spark, "notification_lists"), "case_id", ["student_names", "parent_names", "contact_email"])
    return mailing


def latest_case_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trace the case that was registered last: log the case and its contacts, write the list of
    contacts and the parents' mailing list, and return the contacts with their names."""
    t = Tables(spark, root)
    folder = folder or work_path(spark, "tracing")
    last = t.positive_cases.orderBy(F.desc("entered_ts"), F.desc("case_id")).limit(1)
    contacts = _traced(trace_cases(last, t, register=t.positive_cases))
    append_once(last, f"{folder}/case_log", ["case_id", "person_id", "year_level", "test_date"], by="test_date")
    record_trace(contacts, t, folder)
    write_csv_per_key(parents_to_notify(contacts, t), work_path(spark, "notification_lists"), "case_id",
                      ["student_names", "parent_names", "contact_email"])
    return on_site_report(contacts, t.student_years, t.people)


# ---------------------------------------------------------------- DuckDB checks

CASE_CONTACTS_SQL = """
WITH cd AS (
  SELECT case_id, person_id, year_level, test_date, CAST(unnest(generate_series(test_date - INTERVAL 2 DAY, test_date, INTERVAL 1 DAY)) AS DATE) AS d
  FROM positive_cases),
held AS (
  SELECT DISTINCT x.d, x.y, x.s, t.period_number AS p, t.class_code AS c, nullif(upper(trim(t.room)), '') AS room, t.time_from, t.time_to
  FROM (SELECT DISTINCT d, year(d) AS y, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS s FROM cd) x
  JOIN class_timetable t ON t.file_year = x.y AND t.file_semester = x.s AND t.day_number = dayofweek(x.d) WHERE t.attendance_flag),
ev AS (SELECT student_id, event_date AS d, event_type AS e, event_time AS s FROM absence_events
       WHERE superseded_by IS NULL AND event_type IN ('AllDayAbsence', 'SignIn', 'SignOut')),
here AS (
  SELECT DISTINCT h.d, h.y, h.s, h.p, h.c, m.student_id
  FROM held h JOIN student_classes m ON m.file_year = h.y AND m.file_semester = h.s AND m.class_code = h.c AND (m.stop_date IS NULL OR m.stop_date > h.d)
  LEFT JOIN ev ON ev.student_id = m.student_id AND ev.d = h.d
  LEFT JOIN (SELECT student_id, file_year, min(year_level) AS l FROM student_years GROUP BY ALL) y ON y.student_id = m.student_id AND y.file_year = h.y
  WHERE ev.e IS NULL OR (ev.e <> 'AllDayAbsence' AND (coalesce(y.l <= 6, false)
    OR NOT coalesce((ev.e = 'SignIn' AND ev.s > h.time_to) OR (ev.e = 'SignOut' AND ev.s < h.time_from), false)))),
seed AS (
  SELECT cd.case_id, h.d, h.p, h.c FROM cd JOIN here h ON h.d = cd.d AND h.student_id = cd.person_id
  UNION
  SELECT cd.case_id, h.d, h.p, h.c FROM cd JOIN held h ON h.d = cd.d
  JOIN subject_classes k ON k.class_code = h.c AND k.file_year = h.y AND k.file_semester = h.s
  WHERE k.staff_id = cd.person_id OR (cd.person_id IS NULL AND k.normal_year_level = cd.year_level)),
slot AS (
  SELECT * FROM seed
  UNION
  SELECT s.case_id, s.d, s.p, b.c FROM seed s JOIN held a ON a.d = s.d AND a.p = s.p AND a.c = s.c JOIN held b ON b.d = s.d AND b.p = s.p AND b.room = a.room),
contact AS (
  SELECT s.case_id, h.d, h.student_id FROM slot s JOIN here h ON h.d = s.d AND h.p = s.p AND h.c = s.c
  JOIN student_years y ON y.student_id = h.student_id AND y.file_year = h.y AND y.status NOT IN ('LEF', 'EXT')
  WHERE NOT (y.year_level = 12 AND EXISTS (SELECT 1 FROM subject_classes k WHERE k.class_code = h.c AND k.file_year = h.y
             AND k.file_semester = h.s AND k.description ILIKE '%foc%stud%'))
  UNION
  SELECT cd.case_id, cd.d, o.student_id FROM cd JOIN bus_boardings b ON b.student_id = cd.person_id AND CAST(b.boarding_ts AS DATE) = cd.d
  JOIN bus_boardings o ON o.trip = b.trip AND CAST(o.boarding_ts AS DATE) = cd.d WHERE o.student_id IS NOT NULL)
SELECT c.case_id, c.d AS contact_date, c.student_id FROM contact c JOIN positive_cases p USING (case_id)
WHERE c.student_id IS DISTINCT FROM p.person_id
  AND NOT EXISTS (SELECT 1 FROM positive_cases o WHERE o.person_id = c.student_id AND p.test_date - o.test_date BETWEEN 0 AND 10)
"""

TRACE_MAILING_SQL = f"""
WITH traced AS (SELECT DISTINCT case_id, student_id FROM ({CASE_CONTACTS_SQL})),
alive AS (SELECT * FROM people WHERE deceased_flag IS NOT TRUE),
first AS (SELECT DISTINCT k.student_id, k.contact_id AS person_id FROM contacts k WHERE (k.lives_with_flag OR k.parent_flag)
          AND k.normal_mail_flag AND k.contact_type <> 'SCT' AND k.contact_id NOT IN (SELECT person_id FROM people WHERE deceased_flag)),
family AS (SELECT * FROM first UNION
           SELECT f.student_id, s.person_id FROM first f JOIN people p USING (person_id) JOIN alive s ON s.person_id = p.spouse_id),
named AS (
  SELECT p.person_id, nullif(trim(coalesce(p.preferred, p.given1)), '') AS name,
         lower(trim(CASE WHEN p.default_email_code = 'O' OR trim(p.email) = '' THEN p.occup_email ELSE p.email END)) AS email,
         CASE WHEN p.address IS NOT NULL AND p.address.valid_flag THEN p.address.country_code
              WHEN s.address IS NOT NULL AND s.address.valid_flag THEN s.address.country_code END AS country
  FROM people p LEFT JOIN people s ON s.person_id = p.spouse_id),
lists AS (
  SELECT t.case_id, r.email, list_sort(list(DISTINCT r.name) FILTER (r.name IS NOT NULL)) AS a, list_sort(list(DISTINCT c.name) FILTER (c.name IS NOT NULL)) AS b
  FROM traced t JOIN family f USING (student_id) JOIN named r ON r.person_id = f.person_id LEFT JOIN named c ON c.person_id = t.student_id
  WHERE r.email <> '' AND coalesce(upper(trim(r.country)), '') IN ('', 'AU') GROUP BY ALL)
SELECT case_id, email AS contact_email,
       CASE WHEN len(a) > 1 THEN array_to_string(a[:-2], ', ') || ' and ' || a[-1] ELSE a[1] END AS parent_names,
       CASE WHEN len(b) > 1 THEN array_to_string(b[:-2], ', ') || ' and ' || b[-1] ELSE b[1] END AS student_names
FROM lists
"""
