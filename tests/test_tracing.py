"""Contact tracing: bus feed, co-travellers, shared slots, overrides, report."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from campusflow.operators.maintenance import append_numbered, insert_missing, upsert
from campusflow.plans import tracing
from tests.oracle import assert_same_rows

CASES = [
    (tracing.bus_file_load_job, tracing.BUS_FILE_LOAD_SQL),
    (tracing.bus_feed_coverage_gaps_job, tracing.BUS_FEED_COVERAGE_GAPS_SQL),
    (tracing.bus_co_travellers_job, tracing.BUS_CO_TRAVELLERS_SQL),
    (tracing.shared_room_contacts_job, tracing.SHARED_ROOM_CONTACTS_SQL),
    (tracing.contact_manual_overrides_job, tracing.CONTACT_MANUAL_OVERRIDES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_bus_file_fails_on_missing_date(spark, sf_mid):
    b = spark.read.parquet(f"{sf_mid}/bus_boardings.parquet")
    f = b.agg({"file_date": "max"}).first()[0]
    with pytest.raises(tracing.FeedIncomplete):
        tracing.load_bus_file(b, f, [f, f + dt.timedelta(days=30)])


def test_csv_report_round_trip(spark, tmp_path):
    # Made-up names with commas and quotes for the test.
    rows = [(2, "b@x", 'Ann, "Al" and Bo'), (1, "a@x", "Cy"), (3, "c@x", "Ann"), (4, " d@x ", " Di"), (5, "", "Ed")]
    df = spark.createDataFrame(rows, "contact_id long, mail_email string, child_names string")
    out = tracing.write_csv_report(df, str(tmp_path / "r"), ["child_names", "contact_id"])
    files = glob.glob(out + "/part-*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    assert text == tracing.csv_text(ordered, ["contact_id", "mail_email", "child_names"])


def test_upsert_null_overwrites_and_inserts(spark):
    tgt = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, e string, o string")
    src = spark.createDataFrame([(1, None, "z"), (3, "c", "w")], "k long, e string, o string")
    got = {r.k: (r.e, r.o) for r in upsert(tgt, src, ["k"], ["e"]).collect()}
    assert got == {1: (None, "x"), 2: ("b", "y"), 3: ("c", "w")}
    again = {r.k: (r.e, r.o) for r in upsert(upsert(tgt, src, ["k"], ["e"]), src, ["k"], ["e"]).collect()}
    assert again == got


def test_insert_missing_is_null_safe_and_numbered(spark):
    log = spark.createDataFrame([(dt.date(2024, 1, 1), None, 5, 7)], "d date, i long, s long, seq long")
    src = spark.createDataFrame([(dt.date(2024, 1, 1), None, 5), (dt.date(2024, 1, 2), None, 5),
                                 (dt.date(2024, 1, 3), 9, 6)], "d date, i long, s long").repartition(3)
    new = insert_missing(log, src, ["d", "i", "s"])
    assert new.count() == 2
    numbered = append_numbered(log, new, "seq")
    assert sorted(r.seq for r in numbered.collect()) == [8, 9]
