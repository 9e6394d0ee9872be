"""The nightly run, the repair of odd dates, payroll by last line, and reading only the wanted days."""

from __future__ import annotations

import pytest

from linework.plans import levels, nightly, repair, reports, salary
from linework.sources.partitioned import read_by_day
from linework.sources.versioned import VersionedStore
from tests.helpers import export_files, reading_files, rows, single_file
from tests.test_fixtures import DEPT, DEVICE, EMP, READING
from tests.test_plans import plan


def test_a_failed_night_keeps_the_last_good_reports(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "nightly"))
    inputs = single_file(spark, DEPT), single_file(spark, DEVICE), reading_files(spark, READING)
    first = sorted(rows(nightly.run_nightly(export_files(spark, EMP), *inputs, store)))
    assert [r[0] for r in first] == ["daily_avg_by_type", "dept_salary_total", "undated_total_by_type"]
    broken = single_file(spark, DEPT), single_file(spark, DEVICE), reading_files(spark, [*READING, "5 \\N 1", "no-id \\N 1"])
    with pytest.raises(Exception, match="device id"):  # the salary report of this run is written by then
        nightly.run_nightly(export_files(spark, [*EMP, "9,New,1000,10"]), *broken, store)
    assert sorted(rows(nightly.control_rows(store))) == first
    lines = [r["line"] for r in nightly.published_lines(store, "dept_salary_total").orderBy("pos").collect()]
    assert lines == ["ALPHA\t70", "BETA\t50"]
    assert sorted(rows(nightly.run_nightly(export_files(spark, EMP), *inputs, store))) == first


def test_readable_dates_return_to_their_day_once(spark, tmp_path):
    # Made-up readings: three readable spellings, three unreadable ones, and rows with other faults.
    odd = ["2025-3-7", "07/03/2025", "2025-03-07T09:30", "2025-2-30", "7/3/2025", "March"]
    lines = reading_files(spark, [*(f"{i} {date} 1.5" for i, date in enumerate(odd, 1)), "8 2025-03-07 2", "9 x", "9 \\N y"])
    table = f"{tmp_path}/clean"
    rejected = reports.reading_quarantine(lines, f"{tmp_path}/rejected", table)
    for run in ("first", "again"):
        out = repair.repair_odd_dates(rejected, table, f"{tmp_path}/{run}").orderBy("did").collect()
        assert [str(r["day"]) for r in out] == ["2025-03-07"] * 3 + ["None"] * 3
        assert [r["date"] for r in out] == odd
        assert sorted((r["did"], str(r["day"])) for r in read_by_day(spark, table).collect()) == [
            (i, "2025-03-07") for i in (1, 2, 3, 8)]
        assert sorted(r["line_no"] for r in spark.read.parquet(f"{tmp_path}/{run}").collect()) == [4, 5, 6, 8, 9]


def test_only_the_last_line_of_an_employee_counts(spark):
    dept = single_file(spark, ["10,Sales,Rome", "20,Sales,Oslo"])
    old = export_files(spark, ["1,Ann,10,10", "2,Bo,20,10", "3,Cy,30,10", "2,Bo,25,20"], "a.csv")
    new = export_files(spark, [" 1 ,Ann,15,20", "3,Cy,99,77", "", ",,,"], "b.csv")
    both = old.unionByName(new)
    assert rows(salary.current_payroll_by_dept(both, dept)) == [("Sales", 2, 40)]
    assert rows(salary.current_payroll_by_dept(both.unionByName(new), dept)) == [("Sales", 2, 40)]


def test_a_range_of_days_reads_only_their_folders(spark, tmp_path):
    table = f"{tmp_path}/by-day"
    reports.reading_table_by_day(reading_files(spark, ["1 2025-04-01 2", "1 2025-04-02 4", "1 2025-04-03 8", "1 \\N 9"]), table)
    means = reports.daily_avg_for_days(single_file(spark, ["1 A x"]), table, "2025-04-01", "2025-04-02")
    assert sorted((str(r["day"]), r["avg_value"]) for r in means.collect()) == [("2025-04-01", 2.0), ("2025-04-02", 4.0)]
    filters = next(line for line in plan(means).splitlines() if "PartitionFilters" in line)
    assert "day" in filters and "2025-04-01" in filters


def test_a_level_shift_is_dated_to_its_first_day(spark):
    values = [5 + day % 3 + (40 if day >= 15 else 0) for day in range(25)]
    lines = [f"1 2025-03-{day + 1:02d} {value}" for day, value in enumerate(values)] + ["2 2025-03-01 5"] * 30
    lines += [f"3 2025-03-{day + 1:02d} 7" for day in range(25)]
    found = levels.device_level_shifts(reading_files(spark, lines)).collect()
    assert [(r["did"], str(r["shift_day"]), r["readings_before"], r["readings_after"]) for r in found] == [
        (1, "2025-03-16", 15, 10)]
