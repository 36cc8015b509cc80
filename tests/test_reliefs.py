"""Organiser and application XML feeds, checked against a plain XML parser."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.operators.maintenance import delete_where, exclude_values
from campusflow.plans import reliefs
from campusflow.sources import xml
from tests.oracle import assert_same_rows, duckdb_rows
from tests.plans import plan_lines

NS = "{urn:example:daily-organiser:v3}"


def _local(tag: str) -> str:
    return tag.split("}", 1)[-1]


def _child_text(el, name: str) -> str:
    for c in el:
        if _local(c.tag) == name:
            return c.text or ""
    return ""


def _organisers(root: str):
    _, rows = duckdb_rows(root, "SELECT file_id, content FROM import_files WHERE file_kind = 'organiser'")
    return [(fid, ET.fromstring(content)) for fid, content in rows]


def test_relief_shred_matches_parser(spark, sf_mid):
    df = reliefs.relief_xml_shred_job(spark, sf_mid)
    day = df.select("relief_date").first()[0]
    want = set()
    for fid, doc in _organisers(sf_mid):
        for d in doc.iter():
            if _local(d.tag) == "Date" and _child_text(d, "DateString") == f"{day.day}/{day.month:02d}/{day.year}":
                for r in d.iter():
                    if _local(r.tag) == "PeriodReplacement":
                        want.add((fid, _child_text(r, "PeriodCode"), _child_text(r, "ClassCode"),
                                  _child_text(r, "ReferenceTeacherCode"), _child_text(r, "ReplacementTeacherCode")))
    got = [(r.file_id, r.period_code, r.class_code, r.reference_teacher_code, r.replacement_teacher_code)
           for r in df.collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_emergency_teachers_match_parser(spark, sf_mid):
    want = set()
    for fid, doc in _organisers(sf_mid):
        for e in doc.iter():
            if _local(e.tag) == "EmergencyTeacher":
                want.add((fid, _child_text(e, "FirstName"), _child_text(e, "LastName"),
                          _child_text(e, "Email"), _child_text(e, "Code")))
    got = [tuple(r) for r in reliefs.emergency_teachers_shred_job(spark, sf_mid).collect()]
    assert Counter(got) == Counter(want)


def test_application_fields_match_parser(spark, sf_mid):
    _, rows = duckdb_rows(sf_mid, "SELECT file_id, content FROM import_files WHERE file_kind = 'application'")
    got = {r.file_id: r for r in reliefs.application_fields_extract_job(spark, sf_mid).collect()}
    assert len(got) == len(rows) > 0
    for fid, content in rows:
        doc = ET.fromstring(content)
        nodes = [(_child_text(n, "FieldName"), _child_text(n, "FieldData")) for n in doc.iter() if _local(n.tag) == "Node"]
        counts = Counter(n for n, _ in nodes)
        repeated = any(counts[f] > 1 for f in reliefs.APPLICATION_FIELDS)
        r = got[fid]
        assert r.repeated_field == repeated
        assert r.future_id == int(_child_text(doc, "FutureId"))
        for f, col in reliefs.APPLICATION_FIELDS.items():
            want = None if repeated or counts[f] == 0 else dict(nodes)[f]
            assert getattr(r, col) == want


def test_period_code_law(spark, sf_mid):
    df = reliefs.period_code_alignment_job(spark, sf_mid)
    bad = df.filter(F.col("period_number").isNotNull()
                    & (F.col("back_code") != F.upper(F.trim("period_code")).cast("string"))
                    & ~(F.upper(F.trim("period_code")).rlike("^0[0-9]+$")))
    assert df.count() > 0 and bad.count() == 0


def test_emergency_name_match(spark, sf_mid):
    assert_same_rows(reliefs.emergency_teacher_name_match_job(spark, sf_mid), sf_mid,
                     reliefs.EMERGENCY_TEACHER_NAME_MATCH_SQL)


def test_daily_load_rules(spark, sf_mid):
    rows = reliefs.daily_reliefs_load_job(spark, sf_mid).collect()
    assert rows
    assert all(r.relief_code and r.relief_code == r.relief_code.strip().upper() for r in rows)
    assert all(r.relief_staff_id is not None or r.relief_name for r in rows)
    keys = [(r.period_number, r.class_code, r.relief_code) for r in rows]
    assert len(keys) == len(set(keys))


def test_retention_and_email_log(spark, sf_mid):
    hist = reliefs.daily_reliefs_retention_job(spark, sf_mid)
    day = reliefs.latest_organiser_day(spark.read.parquet(f"{sf_mid}/import_files.parquet"))
    ages = hist.select(F.datediff(F.lit(day), "relief_date").alias("age")).agg(F.max("age"), F.min("age")).first()
    assert ages[0] < 365 and ages[1] >= 0
    new = reliefs.relief_email_log_append_job(spark, sf_mid)
    assert new.count() == new.distinct().count() > 0


def test_second_run_adds_nothing(spark, sf_mid, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(reliefs.daily_reliefs_load_job(spark, sf_mid, store).collect(), key=str)
    assert first and sorted(reliefs.daily_reliefs_load_job(spark, sf_mid, store).collect(), key=str) == first
    assert spark.read.parquet(f"{store}/email_log").count() == len({(r.class_code, r.relief_code) for r in first})
    assert reliefs.relief_email_log_append_job(spark, sf_mid, store).count() == 0


def test_medical_upsert(spark, sf_mid):
    out = reliefs.medical_number_upsert_job(spark, sf_mid)
    assert out.count() == out.select("future_id").distinct().count() > 0


@pytest.mark.parametrize("as_of_days", [364, 365])
def test_retention_boundary(spark, tmp_path, as_of_days):
    day, store = dt.date(2024, 6, 3), str(tmp_path / "store")
    old = day - dt.timedelta(days=as_of_days)

    def save(rows, days, hour):
        reliefs.store_reliefs(spark.createDataFrame(rows, "relief_date date, period_number int, class_code string, relief_code string"),
                              store, spark.createDataFrame([(d,) for d in days], "relief_date date"), dt.datetime(2024, 6, 3, hour), day)

    save([(old, 2, "07A", "X"), (day, 3, "07B", "Y")], [old, day], 7)
    save([(day, 4, "07C", "Z")], [day], 8)
    kept = {(r.relief_date, r.class_code) for r in reliefs.stored_reliefs(spark, store).collect()}
    assert kept == {(day, "07C")} | ({(old, "07A")} if as_of_days == 364 else set())
    versions = spark.read.parquet(f"{store}/versions")
    listed = {r.relief_date: r.load for r in versions.filter("version = 2").collect()}
    assert set(listed) == {d for d, _ in kept}
    if as_of_days == 364:  # the untouched day keeps its files
        assert listed[old] == versions.filter("version = 1").filter(F.col("relief_date") == F.lit(old)).first().load
    save([], [day], 9)
    assert day not in {r.relief_date for r in reliefs.stored_reliefs(spark, store).collect()}


def test_only_the_days_own_branch_is_parsed(spark):
    # Made-up documents: two branches for one day, a self-closing list, an element with an attribute, none for the day.
    def date(day, code, attribute=""):
        return (f"<Date{attribute}><DateString>{day}</DateString><PeriodReplacements><PeriodReplacement><PeriodCode>1</PeriodCode>"
                f"<ClassCode>{code}</ClassCode></PeriodReplacement></PeriodReplacements></Date>")

    bodies = [date("3/06/2024", "A&amp;1") + date("13/06/2024", "B") + date("3/06/2024", "C"),
              date("3/06/2024", "D", ' n="1"') + date("4/06/2024", "E"), date("4/06/2024", "F"), ""]
    files = spark.createDataFrame([(i, f'<?xml version="1.0"?><D xmlns="urn:x"><EmergencyTeachers/><Dates>{b}</Dates></D>')
                                   for i, b in enumerate(bodies)], "file_id long, content string")
    got = [(r.file_id, r.class_code) for r in xml.replacements(files, F.lit(dt.date(2024, 6, 3))).collect()]
    assert sorted(got) == [(0, "A&1"), (0, "C"), (1, "D")]
    assert xml.emergency_teachers(files).count() == 0
    broken = files.unionByName(spark.createDataFrame([(9, "<D><Dates>"), (10, None)], files.schema))
    assert {r.file_id for r in xml.unreadable(broken).collect()} == {9, 10}


def test_deleting_and_excluding_with_missing_values(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, code string")

    def ids(df):
        return {r.id for r in df.collect()}

    assert ids(delete_where(rows, F.col("code") == "a")) == {2, 3}
    for excluded, left in (([], {1, 2, 3}), (["a"], {2}), (["a", "a", "z"], {2}), (["a", None], set()), ([None], set())):
        assert ids(exclude_values(rows, "code", spark.createDataFrame([(v,) for v in excluded], "v string"))) == left


def test_email_log_holds_missing_codes_once(spark, tmp_path):
    day, store = dt.date(2024, 6, 3), str(tmp_path / "store")
    rows = spark.createDataFrame([(day, None, "X"), (day, None, "X"), (day, "07A", "X")],
                                 "relief_date date, class_code string, relief_code string")
    assert reliefs.log_emails(rows, store, day).count() == 2
    assert reliefs.log_emails(rows, store, day).count() == 0


def test_many_people_of_one_name(spark):
    """A name shared by many: each match comes once, and none is compared before they are spread by teacher."""
    teachers = spark.createDataFrame([(1, "Lea", "Ng", "a@x", "LN"), (1, "LÉA", "Ng ", "b@x", "LN"), (2, "Lea", "Ng", "a@x", "LN")],
                                     "file_id long, first_name string, last_name string, email string, code string")
    people = spark.range(500).selectExpr("id % 400 as person_id", "'lea' as given1", "'NG' as surname")
    got = reliefs.match_emergency_names(teachers, people)
    assert sorted(map(tuple, got.collect())) == [(f, "LN", p) for f in (1, 2) for p in range(400)]
    steps = [step for _, step in plan_lines(reliefs.match_emergency_names(teachers, people))]
    join = next(i for i, s in enumerate(steps) if "Join" in s)
    spread = next(i for i, s in enumerate(steps) if s.startswith("Exchange hashpartitioning(file_id"))
    assert spread < join and not any("Aggregate" in s for s in steps[spread:join])
