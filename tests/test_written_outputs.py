"""Jobs that write folders: rejected lines beside clean ones, and each file line once."""

from __future__ import annotations

from linework.plans import readings, reports, salary
from linework.plans.quality import resent_files
from linework.sources.partitioned import read_by_day
from tests.helpers import LANDED, export_files, reading_files, single_file
from tests.test_plans import plan


def test_rejected_and_clean_readings_add_up_to_the_input(spark, tmp_path):
    # Lines made up for the test: two clean, one each short, empty, without a number and with an odd date.
    lines = reading_files(spark, ["1 2020-01-01 5", r"2 \N 7.5", "3 2020-01-01", "", "4 2020-01-01 x", "5 2020-13-01 1"])
    rejected = reports.reading_quarantine(lines.unionAll(lines), f"{tmp_path}/rejected", f"{tmp_path}/clean")
    reasons = sorted((r["line_no"], r["reason"]) for r in rejected.collect())
    assert reasons == sorted([(3, "short"), (4, "short"), (5, "bad_value"), (6, "odd_date")] * 2)
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()) == [3, 3, 4, 4, 5, 5, 6, 6]
    assert sorted(r["did"] for r in read_by_day(spark, f"{tmp_path}/clean").collect()) == [1, 1, 2, 2]


def test_employee_lines_left_out_are_written_with_reasons(spark, tmp_path):
    emp = export_files(spark, ["1,Ann,10,10", "2,Bo,,10", "3,Cy,5,99", "4"])
    reports.emp_quarantine(emp, single_file(spark, ["10,Sales,Rome"]), f"{tmp_path}/out")
    stored = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted((r["line_no"], r["reason"]) for r in stored) == [(2, "no_salary"), (3, "unknown_dept"), (4, "unknown_dept")]


def test_lines_are_stored_once_at_their_first_landing(spark, tmp_path):
    later = LANDED.replace(day=9)
    lines = reading_files(spark, ["a", "a"], landed=later).unionAll(reading_files(spark, ["a", "a"]))
    reports.reading_lines_deduped(lines, f"{tmp_path}/out")
    stored = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted((r["line_no"], r["landed"]) for r in stored) == [(1, LANDED), (2, LANDED)]


def test_resent_files_are_those_with_two_landing_times(spark):
    twice = reading_files(spark, ["a", "b"]).unionAll(reading_files(spark, ["a", "b"], landed=LANDED.replace(day=9)))
    once = reading_files(spark, ["c"], file="telemetry/g2.txt")
    found = resent_files(twice.unionAll(once).unionAll(once)).collect()
    assert [(r["landings"], r["lines"], r["stored_rows"]) for r in found] == [(2, 2, 4)]


def test_rollups_expand_sums_not_lines(spark):
    emp, dept = export_files(spark, ["1,Ann,10,10"]), single_file(spark, ["10,Sales,Rome"])
    devices, lines = single_file(spark, ["1,pump"]), reading_files(spark, ["1 2020-01-01 5"])
    for rollup in (salary.salary_by_location(emp, dept), readings.type_date_rollup(devices, lines)):
        text = plan(rollup)
        assert "partial_" in text[text.index("Expand"):]
