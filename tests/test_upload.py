"""The learning-platform upload and absence conflicts."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest

from campusflow.plans import attendance, upload
from campusflow.sources.tables import Tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
@pytest.mark.parametrize("job, sql", [(upload.learning_platform_upload_job, upload.LEARNING_PLATFORM_UPLOAD_SQL),
                                      (attendance.absence_conflicts_job, attendance.ABSENCE_CONFLICTS_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_courses_and_terms(spark):
    codes = {"08ART01": ("08ART01_24_S2", "S2_2024"), "11tok1": ("11TOK_24", "2Y_2024"), "11IBMAT": ("11IBMAT_24", "2Y_2024"),
             "12IBMAT": ("12IBMAT_24", "2Y_2023"), "12TOK": ("12TOK_24", "2Y_2023"), "12ENG": ("12ENG_24", "FY_2024")}
    df = spark.createDataFrame([(c,) for c in codes], "class_code string").select("class_code", *upload.course_columns(2024, 2))
    assert {r[0]: (r[1], r[2]) for r in df.collect()} == codes


def test_files_refer_to_each_other_and_exclusions_hold(spark, sf_small, tmp_path):
    t, day = Tables(spark, sf_small), dt.date(2024, 5, 1)
    members = upload.upload_members(t, 2024, 1, day).cache()
    upload.write_upload(members, t.people, str(tmp_path / "out"))

    def rows(name):
        return [r for f in glob.glob(f"{tmp_path}/out/{name}/part-*.csv") for r in csv.DictReader(open(f, encoding="utf-8", newline=""))]

    enrolments = rows("enrolments")
    assert enrolments and {e["user_id"] for e in enrolments} == {u["user_id"] for u in rows("users")}
    assert {(e["course_id"], e["term_id"]) for e in enrolments} == {(c["course_id"], c["term_id"]) for c in rows("courses")}
    code = members.first().class_code
    for excluded, gone in (([code], {code}), ([code, None], {r.class_code for r in members.collect()})):
        left = upload.upload_members(t, 2024, 1, day, spark.createDataFrame([(c,) for c in excluded], "class_code string"))
        assert {r.class_code for r in left.collect()} == {r.class_code for r in members.collect()} - gone
