"""Households and contacts."""

from __future__ import annotations

import datetime as dt

import pytest

from campusflow.functions import contact as ct
from campusflow.plans import households as hh
from tests.oracle import assert_same_rows

CASES = [
    (hh.email_selection_job, hh.EMAIL_SELECTION_SQL),
    (hh.mailing_labels_job, hh.MAILING_LABELS_SQL),
    (hh.natural_name_lists_job, hh.NATURAL_NAME_LISTS_SQL),
    (hh.children_id_lists_job, hh.CHILDREN_ID_LISTS_SQL),
    (hh.constituency_flags_job, hh.CONSTITUENCY_FLAGS_SQL),
    (hh.household_expansion_job, hh.HOUSEHOLD_EXPANSION_SQL),
    (hh.address_country_resolution_job, hh.ADDRESS_COUNTRY_RESOLUTION_SQL),
    (hh.parent_observer_feed_job, hh.PARENT_OBSERVER_FEED_SQL),
    (hh.call_priority_clean_job, hh.CALL_PRIORITY_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert assert_same_rows(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_natural_lists(spark):
    df = spark.createDataFrame([(["A"],), (["A", "B"],), (["A", "B", "C"],)], "names array<string>")
    got = [r[0] for r in df.select(ct.natural_list(df.names)).collect()]
    assert got == ["A", "A and B", "A, B and C"]


def test_household_components_brute_force(spark, sf_mid):
    from collections import defaultdict

    out = {r.person_id: (r.household_id, r.size) for r in hh.household_components_job(spark, sf_mid).collect()}
    from tests.oracle import duckdb_rows
    _, edges = duckdb_rows(sf_mid, "SELECT student_id, contact_id FROM contacts UNION ALL "
                                   "SELECT person_id, spouse_id FROM people WHERE spouse_id IS NOT NULL")
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen = {}
    for start in adj:
        if start in seen:
            continue
        comp, stack = {start}, [start]
        while stack:
            for n in adj[stack.pop()]:
                if n not in comp:
                    comp.add(n)
                    stack.append(n)
        for n in comp:
            seen[n] = (min(comp), len(comp))
    assert out == seen


PERSON = ("person_id long, spouse_id long, spouse_flag boolean, deceased_flag boolean, constituencies array<string>, "
          "alumni_last_year_level int, future_status string, email string, occup_email string, default_email_code string, "
          "address struct<address_id: long, address1: string>")


def test_each_segment(spark):
    # Householders 1 to 9, made up for the test, each with the reason for their segment.
    def person(i, codes=(), level=None, status=None, spouse=None, second=False, dead=None, street="1 High St"):
        return (i, spouse, second, dead, list(codes), level, status, f"{i}@home", None, "H", (i, street))

    people = [person(1, ["PC"], spouse=11), person(11, ["OS", "@PC"], 12, spouse=1, second=True), person(2, ["@PC", "OS"], 8),
              person(3, ["@PF", "OS"], 9), person(4), person(5), person(6, ["OS"], 12), person(7, ["OS"], 8),
              person(8, ["PC"], street=" "), person(9, ["PC"], dead=True), person(20, status="ENR"), person(21, status="REG"), person(30)]
    links = [(20, 4), (21, 4), (21, 5), (30, 1), (31, 11), (30, 11), (32, 1)]
    got = hh.mailing_segments(spark.createDataFrame(people, PERSON), spark.createDataFrame(links, "student_id long, contact_id long"),
                              spark.createDataFrame([(31, 2024), (30, 2024), (32, 2023)], "student_id long, file_year int"), 2024)
    assert {r.householder_id: r.segment for r in got.collect()} == {1: "CPOS", 2: "CP", 3: "FPOS", 4: "FPENR", 5: "FPREG", 6: "OS"}
    first = got.filter("householder_id = 1").first()
    assert (first.spouse_id, first.spouse_email, first.children) == (11, "11@home", "30,31")


def test_call_sheet_rows(spark):
    people = spark.createDataFrame([(10, 11, None), (11, 10, False), (12, 13, True), (13, 12, None), (14, 15, None), (15, 14, True)],
                                   "person_id long, spouse_id long, deceased_flag boolean")
    links = spark.createDataFrame([(1, 10, "Mother", " 2", "555-1"), (1, 11, "Father", "1\t", "555-2"), (2, 14, "Aunt", " 1 ", "555-4"),
                                   (2, 14, "Aunt", "1", "555-3")], "student_id long, contact_id long, relationship string, call_priority string, phone string")
    at = dt.datetime(2024, 3, 1, 15, 30)
    slots = spark.createDataFrame([(i, "2024T1", at, 90, s, c) for i, (s, c) in enumerate([(1, 10), (1, 12), (2, 14), (3, 10), (None, None), (1, None)])],
                                  "slot_id long, cycle_code string, time_start timestamp_ntz, staff_id long, student_id long, contact_id long")
    got = {r.slot_id: tuple(r)[5:] for r in hh.interview_call_sheet(slots, people, links).collect()}
    none = (None,) * 5
    assert got == {0: (10, "Mother", 11, "Father", "555-2"),  # only the spouse has priority 1
                   1: none, 4: none, 5: none,  # a deceased contact, no booking, no contact
                   2: (14, "Aunt", None, None, "555-3"), 3: (10, "No relationship", 11, "No relationship", None)}


def test_grid_and_last_finish(spark):
    def at(hour, minute):
        return dt.datetime(2024, 3, 1, hour, minute)

    rows = [(90, at(15, 30), 1), (90, at(15, 38), 2), (90, at(15, 38), 3), (90, at(19, 54), 4), (91, at(15, 31), 5), (92, at(15, 30), None)]
    slots = spark.createDataFrame([("c", dt.date(2024, 3, 1), *r) for r in rows] + [("old", dt.date(2024, 3, 1), 93, at(15, 30), 9)],
                                  "cycle_code string, session_date date, staff_id long, time_start timestamp_ntz, student_id long")
    got = hh.interview_grid(slots, "c", dt.date(2024, 3, 1)).collect()
    assert [r.staff_id for r in got] == [90, 91]
    assert {k: v for k, v in got[0].asDict().items() if k.startswith("slot") and v} == {"slot_1": 1, "slot_2": 3, "slot_34": 4}
    assert got[0].last_finish == at(20, 2) and got[1].last_finish == at(15, 39)  # 15:31 is no slot of the grid
    assert not any(v for k, v in got[1].asDict().items() if k.startswith("slot"))
