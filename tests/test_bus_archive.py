"""Loading the bus archive from real files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from campusflow.plans.bus_archive import load_bus_archive

HEADER = "student_id,name,trip,stop,boarding_ts,price\n"


@pytest.fixture
def archive(tmp_path):
    """Three files, made up for the test: ordinary and broken records, only a header, and a file without a date in its name."""
    (tmp_path / "in").mkdir()
    good = ['1,"Lee, Ann",Hill,Gate,2024-03-01 08:00:00,1.50', '1,"Lee, Ann",Hill,Gate,2024-03-01 08:00:00,1.50',
            ',"O""Hara, Bo"," Hill ","Gate\nNorth",2024-03-02 08:30:00,2.00', '3,,Hill,,2024-03-01 07:00:00.5,0.10']
    bad = ["4,Cy,Hill", "x5,Cy,Hill,Gate,2024-03-01 08:00:00,1.50", "6,Cy,Hill,Gate,soon,1.50", "7,Cy,Hill,Gate,2024-03-01 08:00:00,1.505",
           "8,Cy,Hill,Gate,2024-03-01 08:00:00,", "9,Cy,Hill,Gate,2024-03-01 08:00:00,1.50,more"]
    (tmp_path / "in/BusExport_2024.03.01.csv").write_text(HEADER + "\n".join([*good, *bad]) + "\n", encoding="utf-8", newline="")
    (tmp_path / "in/BusExport_2024.03.02.csv").write_text(HEADER)
    (tmp_path / "in/other.csv").write_text(HEADER + good[0] + "\n")
    return tmp_path


def test_every_record_is_loaded_or_rejected(spark, archive):
    report = {r.file_date: r for r in load_bus_archive(spark, str(archive / "in"), str(archive / "out")).collect()}
    assert set(report) == {dt.date(2024, 3, 1), dt.date(2024, 3, 2), None}
    assert tuple(report[dt.date(2024, 3, 1)])[1:] == (
        10, 4, 6, 2, Decimal("5.10"), dt.datetime(2024, 3, 1, 7, 0, 0, 500000), dt.datetime(2024, 3, 2, 8, 30))
    assert tuple(report[dt.date(2024, 3, 2)])[1:] == (0, 0, 0, 0, None, None, None)

    loaded = spark.read.parquet(str(archive / "out/boardings")).filter("file_date is not null")
    texts = {(r.student_id, r.name, r.trip, r.stop) for r in loaded.collect()}
    assert texts == {(1, "Lee, Ann", "Hill", "Gate"), (None, 'O"Hara, Bo', " Hill ", "Gate\nNorth"), (3, "", "Hill", "")}
    assert {r[0] for r in loaded.select("boarding_date").collect()} == {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}

    rejected = spark.read.parquet(str(archive / "out/rejected")).collect()
    assert {r.file for r in rejected} == {"BusExport_2024.03.01.csv"} and len(rejected) == 6
    assert {r.record.split(",")[0] for r in rejected} == {"4", "x5", "6", "7", "8", "9"}
