"""Daily organiser feed: substitute (relief) teachers per class period.

The organiser files are parsed on the executors. Loading works on a set of
days in one job - the latest file received on each day, that day's branch of
it - so a backfill over years is one distributed pass, and the single-day
load is the same plan with one day. Staff are looked up by normalised code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import codes
from campusflow.plans.relief_store import KEEP_DAYS, log_emails, store_reliefs, stored_reliefs
from campusflow.plans.schedule import norm_code, staff_lookup
from campusflow.session import work_path
from campusflow.sources import xml
from campusflow.sources.tables import Tables

RELIEF_COLUMNS = ["relief_date", "period_number", "class_code", "absent_code", "relief_code",
                  "relief_staff_id", "relief_name", "relief_email"]


def shred_reliefs(import_files: DataFrame, day: dt.date) -> DataFrame:
    """Replacements listed for ``day`` in every organiser file, one row per
    distinct replacement within a file, text as stored."""
    return xml.replacements(xml.organiser_files(import_files), F.lit(day)).distinct()


def shred_emergency_teachers(import_files: DataFrame) -> DataFrame:
    return xml.emergency_teachers(xml.organiser_files(import_files)).distinct()


def align_period_codes(shredded: DataFrame) -> DataFrame:
    pn = codes.period_number(F.col("period_code"))
    return shredded.select("file_id", "class_code", "period_code", pn.alias("period_number"),
                           codes.period_code(pn).alias("back_code"))


def latest_files(files: DataFrame) -> DataFrame:
    """The last organiser file received on each day (tie: greatest file_id), with ``received_day``.

    They are chosen by id and time, so the other files' contents are never read into a shuffle.
    """
    last = (files.groupBy(F.to_date("received_ts").alias("received_day"))
            .agg(F.max(F.struct("received_ts", "file_id"))["file_id"].alias("file_id")))
    return files.join(last, "file_id")


def load_reliefs(import_files: DataFrame, timetable: DataFrame, people: DataFrame,
                 days: list[dt.date] | None = None) -> DataFrame:
    """Resolved relief rows for each day (all days with an organiser file by default).

    Per day: the latest file received that day, its branch for that day;
    rows with a blank relief code or no timetable match dropped; the absent
    teacher's other classes in the same period added with the same relief
    teacher; relief teachers resolved to active staff, else to the file's
    emergency teachers; unresolved rows dropped.
    """
    files = xml.organiser_files(import_files)
    if days is not None:
        files = files.filter(F.to_date("received_ts").isin(list(days)))
    files = latest_files(files)
    reps = xml.replacements(files, F.col("received_day"))
    reps = reps.select("file_id", "relief_date", codes.period_number(F.col("period_code")).alias("period_number"),
                       "class_code", norm_code(F.col("reference_teacher_code")).alias("absent_code"),
                       norm_code(F.col("replacement_teacher_code")).alias("relief_code")).filter(F.col("relief_code") != "")
    day_keys = reps.select("relief_date").distinct().select(
        "relief_date", F.year("relief_date").cast("int").alias("file_year"),
        cal.semester("relief_date").alias("file_semester"), cal.day_number("relief_date").alias("day_number"))
    held = (timetable.join(F.broadcast(day_keys), ["file_year", "file_semester", "day_number"])
            .select("relief_date", "period_number", "class_code", "staff_id").distinct())
    valid = reps.join(held.select("relief_date", "period_number", "class_code").distinct(),
                      ["relief_date", "period_number", "class_code"], "left_semi")
    staff = staff_lookup(people)
    absent = (valid.join(staff.select(F.col("code").alias("absent_code"), F.col("person_id").alias("_absent_id")),
                         "absent_code"))
    others = (absent.join(held.withColumnRenamed("class_code", "_other").withColumnRenamed("staff_id", "_absent_id"),
                          ["relief_date", "period_number", "_absent_id"])
              .select("file_id", "relief_date", "period_number", F.col("_other").alias("class_code"),
                      "absent_code", "relief_code"))
    rows = valid.unionByName(others)
    person = people.select(F.col("person_id").alias("relief_staff_id"),
                           F.concat_ws(" ", F.trim(F.coalesce("preferred", "given1")), F.trim("surname")).alias("_sname"),
                           F.coalesce(F.nullif("occup_email", F.lit("")), F.col("email")).alias("_semail"))
    emergency = (xml.emergency_teachers(files).select(
        "file_id", norm_code(F.col("code")).alias("relief_code"),
        F.struct(F.concat_ws(" ", "first_name", "last_name").alias("_ename"), F.col("email").alias("_eemail")).alias("e"))
        .groupBy("file_id", "relief_code").agg(F.min("e").alias("e")).select("file_id", "relief_code", "e.*"))
    resolved = (rows.join(staff.select(F.col("code").alias("relief_code"), F.col("person_id").alias("relief_staff_id")),
                          "relief_code", "left")
                .join(person, "relief_staff_id", "left")
                .join(emergency, ["file_id", "relief_code"], "left")
                .filter(F.col("relief_staff_id").isNotNull() | F.col("_ename").isNotNull()))
    out = resolved.select(
        "relief_date", "period_number", "class_code", "absent_code", "relief_code", "relief_staff_id",
        F.when(F.col("relief_staff_id").isNotNull(), F.col("_sname")).otherwise(F.col("_ename")).alias("relief_name"),
        F.when(F.col("relief_staff_id").isNotNull(), F.col("_semail")).otherwise(F.col("_eemail")).alias("relief_email"))
    return (out.groupBy("relief_date", "period_number", "class_code", "relief_code")
            .agg(F.min("absent_code").alias("absent_code"), F.min("relief_staff_id").alias("relief_staff_id"),
                 F.min("relief_name").alias("relief_name"), F.min("relief_email").alias("relief_email"))
            .select(*RELIEF_COLUMNS))


MEDICAL_FIELD = "MedicareNumber"
APPLICATION_FIELDS = {"MedicareNumber": "medicare_number", "PreviousSchool": "previous_school",
                      "DietaryNeeds": "dietary_needs", "SiblingAtSchool": "sibling_at_school"}


def _nodes_named(name: str) -> F.Column:
    return F.filter(F.coalesce(F.col("doc.CustomFields.Node"), F.array()), lambda n: n["FieldName"] == name)


def application_fields(import_files: DataFrame) -> DataFrame:
    """One row per application with its named custom fields; an application
    repeating any of them is flagged and gets no field values."""
    docs = xml.application_documents(import_files)
    repeated = None
    for f in APPLICATION_FIELDS:
        r = F.size(_nodes_named(f)) > 1
        repeated = r if repeated is None else repeated | r
    cols = [F.when(~F.col("repeated_field"), F.try_element_at(_nodes_named(f), F.lit(1))["FieldData"]).alias(c)
            for f, c in APPLICATION_FIELDS.items()]
    return (docs.withColumn("repeated_field", repeated)
            .select("file_id", F.col("doc.FutureId").try_cast("bigint").alias("future_id"),
                    F.col("doc.Student.Given1").alias("given1"), F.col("doc.Student.Surname").alias("surname"),
                    F.try_to_date(F.col("doc.Student.Birthdate"), "dd/MM/yyyy").alias("birth_date"),
                    *cols, "repeated_field"))


def medical_numbers(import_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) Medicare numbers per application.

    Accepted: applications with exactly one node, value trimmed ('' kept).
    Rejected: applications with two or more nodes.
    """
    docs = xml.application_documents(import_files).withColumn("_nodes", _nodes_named(MEDICAL_FIELD))
    base = docs.select("file_id", "received_ts", F.col("doc.FutureId").try_cast("bigint").alias("future_id"), "_nodes")
    accepted = (base.filter(F.size("_nodes") == 1)
                .select("file_id", "received_ts", "future_id",
                        F.trim(F.coalesce(F.try_element_at(F.col("_nodes"), F.lit(1))["FieldData"], F.lit(""))).alias("medicare_no")))
    rejected = base.filter(F.size("_nodes") >= 2).select("file_id", "future_id", F.size("_nodes").alias("nodes"))
    return accepted, rejected


def upsert_medical(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """Next medical table: the latest accepted value per future student, old
    rows kept for students without a new value."""
    w = Window.partitionBy("future_id").orderBy(F.desc("received_ts"), F.desc("file_id"))
    latest = (accepted.filter(F.col("future_id").isNotNull()).withColumn("_r", F.row_number().over(w))
              .filter("_r = 1").select("future_id", "medicare_no"))
    return target.join(latest, "future_id", "left_anti").unionByName(latest)


def match_emergency_names(teachers: DataFrame, people: DataFrame) -> DataFrame:
    """Emergency teachers matched to people by name, ignoring case and accents.

    A short list of teachers can match very many people, so the list is dealt out over all
    tasks, and matches are compared only once they are spread by teacher.
    """
    tasks = int(teachers.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def key(c: str) -> F.Column:
        return F.collate(F.trim(F.col(c)), "UNICODE_CI_AI")

    t = teachers.select("file_id", "code", key("first_name").alias("_f"), key("last_name").alias("_l")).repartition(tasks)
    p = people.select("person_id", key("given1").alias("_f"), key("surname").alias("_l"))
    return t.join(p, ["_f", "_l"]).select("file_id", "code", "person_id").repartition("file_id", "code").distinct()


# ---------------------------------------------------------------- bindings


def latest_organiser_day(import_files: DataFrame) -> dt.date:
    return (import_files.filter(F.col("file_kind") == "organiser")
            .agg(F.max(F.to_date("received_ts"))).first()[0])


def relief_xml_shred_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shred_reliefs(t.import_files, latest_organiser_day(t.import_files))


def emergency_teachers_shred_job(spark: SparkSession, root: str) -> DataFrame:
    return shred_emergency_teachers(Tables(spark, root).import_files)


def period_code_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    return align_period_codes(relief_xml_shred_job(spark, root))


def application_fields_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return application_fields(Tables(spark, root).import_files)


def emergency_teacher_name_match_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_emergency_names(shred_emergency_teachers(t.import_files), t.people)


def _load_day(t: Tables, folder: str) -> dt.date:
    """Store the latest organiser day's reliefs, and return the day."""
    day = latest_organiser_day(t.import_files)
    days = t.spark.createDataFrame([(day,)], "relief_date date")
    store_reliefs(load_reliefs(t.import_files, t.class_timetable, t.people, [day]), folder, days, dt.datetime.now(), day)
    return day


def daily_reliefs_load_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The latest organiser day's reliefs, stored below ``store`` and logged for mailing once.

    Give the same folder each day to keep a history; by default a new one is used.
    """
    folder = store or work_path(spark, "daily_reliefs")
    day = _load_day(Tables(spark, root), folder)
    today = stored_reliefs(spark, folder).filter(F.col("relief_date") == F.lit(day))
    log_emails(today, folder, day)
    return today.select(*RELIEF_COLUMNS)


def daily_reliefs_retention_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored reliefs after loading the latest day.

    A new store is first filled from the organiser files received within the
    retention limit; later runs parse the latest day's file only.
    """
    t, folder = Tables(spark, root), store or work_path(spark, "daily_reliefs")
    day = latest_organiser_day(t.import_files)
    if stored_reliefs(spark, folder).isEmpty():
        received = F.to_date("received_ts")
        earlier = t.import_files.filter((F.col("file_kind") == "organiser") & (received < F.lit(day))
                                        & (received > F.lit(day - dt.timedelta(days=KEEP_DAYS))))
        store_reliefs(load_reliefs(earlier, t.class_timetable, t.people), folder,
                      earlier.select(received.alias("relief_date")), dt.datetime.now(), day)
    _load_day(t, folder)
    return stored_reliefs(spark, folder).select("relief_date", "period_number", "class_code", "relief_code",
                                                     "relief_staff_id")


def relief_email_log_append_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The latest day's reliefs that were not mailed yet, now in the log below ``store``."""
    t = Tables(spark, root)
    day = latest_organiser_day(t.import_files)
    today = load_reliefs(t.import_files, t.class_timetable, t.people, [day])
    return log_emails(today, store or work_path(spark, "daily_reliefs"), day)


def medical_number_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Medicare numbers upserted into an empty medical table; rejected
    applications are written beside the snapshot."""
    t = Tables(spark, root)
    accepted, rejected = medical_numbers(t.import_files)
    empty = spark.createDataFrame([], "future_id bigint, medicare_no string")
    path = work_path(spark, "medical_details")
    upsert_medical(empty, accepted).write.mode("overwrite").parquet(path + "/snapshot")
    rejected.write.mode("overwrite").parquet(path + "/rejected")
    return spark.read.parquet(path + "/snapshot")


# ---------------------------------------------------------------- checks in SQL

EMERGENCY_TEACHER_NAME_MATCH_SQL = """
WITH t AS (
  SELECT DISTINCT file_id,
    coalesce(regexp_extract(e, '<FirstName>(.*?)</FirstName>', 1), '') AS first_name,
    coalesce(regexp_extract(e, '<LastName>(.*?)</LastName>', 1), '') AS last_name,
    coalesce(regexp_extract(e, '<Code>(.*?)</Code>', 1), '') AS code
  FROM (SELECT file_id, unnest(regexp_extract_all(content, '<EmergencyTeacher>.*?</EmergencyTeacher>')) AS e
        FROM import_files WHERE file_kind = 'organiser')
)
SELECT DISTINCT t.file_id, t.code, p.person_id FROM t JOIN people p
  ON strip_accents(lower(trim(replace(t.first_name, '&amp;', '&')))) = strip_accents(lower(trim(p.given1)))
 AND strip_accents(lower(trim(replace(t.last_name, '&amp;', '&')))) = strip_accents(lower(trim(p.surname)))
"""
