"""Hand-traced inputs with dirty rows: the three report jobs and the lines that must fail."""

from __future__ import annotations

import pytest

from linework.plans import devices, salary
from tests.helpers import export_files, reading_files, rows, single_file

DEPT = ["10,ALPHA,X", "10,LATER,X", "20,SHORT,", " 20 , BETA ,X", "30,ALPHA,X,Y", "", "40,NOSTAFF,X",
        "50,UNPAID,X"]
EMP = ["1,a,100,10", "2,b, +50 , 20 ", "3,c,-30,30,extra", "4,d,,50", "5,e,oops,99", "6,f,7,010"]

DEVICE = ["0 ZERO x", "1 A x", "2\tA  x y", "3 B x", "4 SHORT ", "5 IDLE x", "9 C x", "10 C x", "999 D x",
          "1000 OVER x"]
READING = ["0 \\N 100", "1 \\N 1.5", "2 \\N 2.25", "003 \\N 4", "3 \\N oops", "4 \\N 8", "999 \\N 16",
           "1000 \\N 100", "1 2020-01-01 1", "1 2020-01-01 2", "2 2020-01-01 6", "3 2020-01-02 5 extra",
           "4 2020-01-02 7", "9 2020-01-02 1e1", "10 2020-01-02 100", "0 2020-01-02 100", "3 2020-01-03 \\N",
           "x y"]


def test_salary_report(spark):
    out = salary.dept_salary_total(export_files(spark, EMP), single_file(spark, DEPT))
    # First line wins for 10, "20,SHORT," is short, 10 and 30 share ALPHA, "010" matches nothing,
    # "oops" is never parsed because department 99 is unknown.
    assert rows(out) == [("ALPHA", 70), ("BETA", 50)]


def test_department_lookup(spark):
    out = salary.dept_lookup(single_file(spark, DEPT)).orderBy("deptno")
    assert rows(out) == [("10", "ALPHA", 1), ("20", "BETA", 4), ("30", "ALPHA", 5), ("40", "NOSTAFF", 7),
                         ("50", "UNPAID", 8)]


def test_undated_totals(spark):
    out = devices.undated_total_by_type(single_file(spark, DEVICE), reading_files(spark, READING))
    assert rows(out) == [("unknown", 8.0), ("IDLE", 0.0), ("D", 16.0), ("C", 0.0), ("B", 4.0), ("A", 3.75)]


def test_daily_means(spark):
    out = devices.daily_avg_by_type(single_file(spark, DEVICE), reading_files(spark, READING))
    assert rows(out) == [("2020-01-02", "", 7.0), ("2020-01-02", "B", 5.0), ("2020-01-02", "C", 10.0),
                         ("2020-01-01", "A", 3.0)]


@pytest.mark.parametrize("line", ["7,g, ,10", "7,g,1.5,10", "7,g,99999999999999999999,10"])
def test_counted_bad_salary_fails(spark, line):
    report = salary.dept_salary_total(export_files(spark, EMP + [line]), single_file(spark, DEPT))
    with pytest.raises(Exception, match="salary"):
        report.collect()


def test_uncounted_bad_salary_is_ignored(spark):
    report = salary.dept_salary_total(export_files(spark, EMP + ["7,g,n/a,77", "8,h,1.5e3, 99"]),
                                      single_file(spark, DEPT))
    assert rows(report) == [("ALPHA", 70), ("BETA", 50)]


@pytest.mark.parametrize("line", ["id type name", " 1 A x"])
def test_bad_device_id_fails(spark, line):
    report = devices.undated_total_by_type(single_file(spark, DEVICE + [line]), reading_files(spark, READING))
    with pytest.raises(Exception, match="device id"):
        report.collect()


def test_overflowing_reading_id_fails(spark):
    readings = reading_files(spark, READING + ["2147483648 2020-01-01 1"])
    for report in (devices.undated_total_by_type, devices.daily_avg_by_type):
        with pytest.raises(Exception, match="device id"):
            report(single_file(spark, DEVICE), readings).collect()


@pytest.mark.parametrize("line", ["", "7,g,100,"])
def test_short_employee_line_fails_unless_skipped(spark, line):
    emp = export_files(spark, EMP + [line])
    skipped = salary.dept_salary_total(emp, single_file(spark, DEPT), fail_on_short=False)
    assert rows(skipped) == [("ALPHA", 70), ("BETA", 50)]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        salary.dept_salary_total(emp, single_file(spark, DEPT)).collect()
