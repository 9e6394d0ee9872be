"""Summaries per day, withdrawn landing days, pseudonyms, and text deliveries."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from linework.plans import delivery, pseudonyms, spelling, summaries, withdrawal
from linework.sources import tables
from linework.sources.importing import import_text_files, imported_lines
from linework.sources.text import scan_whitespace_records
from linework.sources.versioned import VersionedStore
from tests.helpers import export_files, rows, single_file
from tests.sqlcheck import assert_matches_sql, duckdb_rows


def test_weekly_answers_from_summaries(spark, sf001, tmp_path):
    """Counts and means are exact, percentiles within one percent of the ranks, devices within ten percent."""
    store = VersionedStore(spark, str(tmp_path / "summaries"))
    readings, devices = tables.reading_file(spark, sf001), tables.device_file(spark, sf001)
    early = F.col("landed") < F.lit("2025-04-20").cast("timestamp_ntz")
    for part in (readings.where(early), readings.where(~early), readings.where(early)):
        summaries.add_readings(part, devices, store)
    assert store.last_version() == 1  # the repeated delivery added nothing
    found = {(r["week"], r["type"]): r for r in summaries.range_stats(store, summaries.week_of(F.col("day")), "week").collect()}
    _, exact = duckdb_rows(summaries.EXACT_WEEKLY_STATS_SQL, sf001)
    assert len(found) == len(exact) > 50
    for week, type_, count, mean, different, values in exact:
        row = found[week, type_]
        assert row["readings"] == count and row["avg_value"] == pytest.approx(mean)
        assert abs(row["devices"] - different) <= 0.1 * different
        for share, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(rank - share * count) for rank in ranks) <= 0.01 * count + 1


def test_withdrawing_a_day_twice_and_delivering_it_again(spark, sf0001, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "days"))
    readings, devices = tables.reading_file(spark, sf0001), tables.device_file(spark, sf0001)
    day = readings.agg(F.to_date(F.max("landed"))).first()[0]
    withdrawal.store_landing_days(readings, devices, store)
    means = lambda: sorted((r["date"], r["type"], r["readings"], round(r["avg_value"], 6)) for r in withdrawal.stored_daily_means(store).collect())
    before = means()
    for _ in range(2):
        withdrawal.withdraw_landing_day(day, store)
        assert_matches_sql(withdrawal.stored_daily_means(store), withdrawal.WITHDRAW_LANDING_DAY_SQL, sf0001)
    assert means() != before
    withdrawal.store_landing_days(readings.where(F.to_date("landed") == F.lit(day)), devices, store)
    assert means() == before
    withdrawal.withdraw_landing_day(datetime.date(1999, 1, 1), store)
    assert means() == before


def test_pseudonyms_last_and_depend_on_the_key(spark):
    # Made-up employees; the first two lines are one person.
    emp = export_files(spark, ["7,Ann,100,10", " 7 ,Ann B, +5 ,010", "8,Bo,1.5,20,x", "9,Cy"])
    dept = single_file(spark, ["10,SALES,X", "20,LAB,Y"])
    of = lambda key: [tuple(r) for r in pseudonyms.payroll_without_names(emp, dept, key).orderBy("salary").collect()]
    first, again, other = of(b"k" * 16), of(b"k" * 16), of(b"q" * 16)
    assert first == again and not {p for p, *_ in first} & {p for p, *_ in other}
    assert {(d, s) for _, d, s in first} == {("SALES", 100), (None, 5), ("LAB", None), (None, None)}
    assert len({p for p, *_ in first}) == 3
    with pytest.raises(ValueError, match="16 bytes"):
        of(b"short")


def test_spellings_one_letter_apart(spark):
    # Made-up names.
    names = ["Sales Nord", "SALES-NORD", "Salës Nort", "Sale Nord", "Lab 1", "Lab 2", "Lab", "Lub", "--", "..", "Depot1", "Depot2", "Depott1"]
    dept = single_file(spark, [f"{i},{name},X" for i, name in enumerate(names)])
    emp = export_files(spark, [f"{i},E,{10 ** (i % 5)},{i}" for i in range(len(names))])
    found = {frozenset(r[:2]) for r in map(tuple, spelling.dept_spelling_splits(emp, dept).collect())}
    assert found == {frozenset(p) for p in [
        ("Sales Nord", "SALES-NORD"), ("Sales Nord", "Salës Nort"), ("SALES-NORD", "Salës Nort"), ("Sales Nord", "Sale Nord"),
        ("SALES-NORD", "Sale Nord"), ("Depot1", "Depott1")]}


def test_text_files_become_line_tables(spark, tmp_path):
    """CR LF or LF, with or without an end at the last line; a re-sent file lies in another landing folder."""
    (tmp_path / "dept.txt").write_bytes(b"10,SALES,X\r\n20,LAB,\r\n")
    (tmp_path / "device.txt").write_bytes(b"007 A s1\n8 B s2")
    (tmp_path / "emp").mkdir()
    (tmp_path / "emp" / "e 1.csv").write_bytes(b"1,Ann,5,10\n2,Bo,x,99 \n\n3,Cy")
    for landed in ("2025-04-01 10:00:00", "2025-04-02 10:00:00.5"):
        folder = tmp_path / "readings" / f"landed={landed}" / "gw"
        folder.mkdir(parents=True)
        (folder / "r.txt").write_bytes(b"7 \\N 1.5\t\n9 2025-01-01 err\nshort\n")
    paths = [str(tmp_path / name) for name in ("dept.txt", "emp", "device.txt", "readings")]
    import_text_files(spark, *paths, str(tmp_path / "out"))
    found = {(r["source"], str(r["landed"]), r["line_no"]): (r["file"], r["line"]) for r in imported_lines(spark, str(tmp_path / "out")).collect()}
    assert found["dept", "None", 2] == ("dept.txt", "20,LAB,") and found["device", "None", 2] == ("device.txt", "8 B s2")
    assert [found["emp", "None", i] for i in (2, 3, 4)] == [("e 1.csv", "2,Bo,x,99 "), ("e 1.csv", ""), ("e 1.csv", "3,Cy")]
    assert found["reading", "2025-04-01 10:00:00", 1][1] == "7 \\N 1.5\t"
    assert found["reading", "2025-04-01 10:00:00", 1] == found["reading", "2025-04-02 10:00:00.500000", 1]
    assert found["reading", "2025-04-01 10:00:00", 1][0] == "gw/r.txt"
    assert len(found) == 14
    checks = sorted(rows(delivery.delivery_check(spark, *paths).drop("file")))
    assert checks == [("emp", 4, 2, 1, 1), ("reading", 6, 2, 2, 2)]
    assert scan_whitespace_records(spark, paths[3], numbered=False).where("line_no is null").count() == 6
