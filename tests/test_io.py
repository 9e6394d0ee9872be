"""Text sources, the report sink and readback, positions and the command line."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linework.cli import run
from linework.operators.order import with_position
from linework.plans.delivery import checked
from linework.sources import partitioned
from linework.sources.report import read_report, read_report_lines, write_report
from linework.sources.text import read_text_lines
from tests.helpers import reading_files
from tests.test_fixtures import DEPT, DEVICE, EMP, READING


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_lines_are_numbered_per_file(spark, tmp_path):
    _write(tmp_path / "a.txt", [f"a{i}" for i in range(1, 2001)])
    _write(tmp_path / "b.txt", ["b1", "", "b3"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), []).append((r.line_no, r.line))
    assert sorted(by_file["a.txt"]) == [(i, f"a{i}") for i in range(1, 2001)]
    assert sorted(by_file["b.txt"]) == [(1, "b1"), (2, ""), (3, "b3")]


def test_positions_follow_global_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = with_position(df.repartition(7), [("k", "desc")]).collect()
    assert sorted((r.pos, r.k) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


def test_report_round_trip_keeps_names_whole(spark, tmp_path):
    # Made-up names with inner tabs, accents and spaces.
    rows = [("A\tB", 5), ("Ölfeld  Süd", -3), ("", 0), ("z", 9)]
    df = spark.createDataFrame(rows, "dname STRING, total_salary BIGINT").orderBy("dname")
    out = str(tmp_path / "report")
    write_report(df, out)
    back = read_report(spark, out, [("dname", "string"), ("total_salary", "bigint")]).orderBy("pos").collect()
    assert [(r.pos, r.dname, r.total_salary) for r in back] == [
        (i + 1, d, t) for i, (d, t) in enumerate(sorted(rows))
    ]
    with pytest.raises(Exception):
        write_report(df, out)
    write_report(df, out, mode="overwrite")
    lines = [r.line for r in read_report_lines(spark, out).orderBy("pos").collect()]
    assert lines == ["\t0", "A\tB\t5", "z\t9", "Ölfeld  Süd\t-3"]


def test_command_line_runs_the_three_reports_from_text(spark, tmp_path):
    _write(tmp_path / "dept.txt", DEPT)
    _write(tmp_path / "emp.txt", EMP)
    _write(tmp_path / "device.txt", DEVICE)
    _write(tmp_path / "readings.txt", READING)
    out = run(spark, ["salary", "--emp", str(tmp_path / "emp.txt"), "--dept", str(tmp_path / "dept.txt"),
                      "--out", str(tmp_path / "app")])
    assert [r.line for r in read_report_lines(spark, out).orderBy("pos").collect()] == ["ALPHA\t70", "BETA\t50"]
    out = run(spark, ["undated-totals", "--devices", str(tmp_path / "device.txt"), "--readings",
                      str(tmp_path / "readings.txt"), "--out", str(tmp_path / "undated")])
    assert [r.line for r in read_report_lines(spark, out).orderBy("pos").collect()] == [
        "unknown\t8.0", "IDLE\t0.0", "D\t16.0", "C\t0.0", "B\t4.0", "A\t3.75"]
    out = run(spark, ["daily-means", "--devices", str(tmp_path / "device.txt"), "--readings",
                      str(tmp_path / "readings.txt"), "--out", str(tmp_path / "daily")])
    assert [r.line for r in read_report_lines(spark, out).orderBy("pos").collect()] == [
        "2020-01-02\t\t7.0", "2020-01-02\tB\t5.0", "2020-01-02\tC\t10.0", "2020-01-01\tA\t3.0"]
    with pytest.raises(Exception):
        run(spark, ["salary", "--emp", str(tmp_path / "emp.txt"), "--dept", str(tmp_path / "dept.txt"),
                    "--out", str(tmp_path / "app")])


def test_daily_report_lines_obey_their_laws(spark, sf0001, tmp_path):
    from linework import jobs

    lines = jobs.daily_avg_report_lines(spark, sf0001).orderBy("pos").collect()
    report = jobs.daily_avg_by_type(spark, sf0001).collect()
    assert [r.pos for r in lines] == list(range(1, len(report) + 1))
    for line, row in zip(lines, report):
        parts = line.line.split("\t")
        assert len(parts) == 3 and parts[:2] == [row.date, row.type]
        assert abs(float(parts[2]) - row.avg_value) <= 1e-9 * abs(row.avg_value)


def test_report_readback_equals_report(spark, odd):
    from linework import jobs

    back = jobs.report_readback(spark, odd).orderBy("pos").collect()
    assert [(r.dname, r.total_salary) for r in back] == [
        tuple(r) for r in jobs.dept_salary_total(spark, odd).collect()
    ]


def test_undated_report_lines_follow_the_report(spark, odd):
    from linework import jobs

    lines = jobs.undated_report_lines(spark, odd).orderBy("pos").collect()
    report = jobs.undated_total_by_type(spark, odd).collect()
    assert [r.pos for r in lines] == list(range(1, len(report) + 1))
    for line, row in zip(lines, report):
        name, total = line.line.split("\t")
        assert name == row.type and abs(float(total) - row.total_value) <= 1e-9 * max(1.0, abs(row.total_value))


def test_unnumbered_text_lines_keep_every_line(spark, tmp_path):
    _write(tmp_path / "a.txt", ["x 1", "", "y 2"])
    got = read_text_lines(spark, str(tmp_path / "a.txt"), with_landed=True, numbered=False).collect()
    assert sorted(r.line for r in got) == ["", "x 1", "y 2"]
    assert all(r.line_no is None and r.landed is not None for r in got)


def test_single_file_report_keeps_order(spark, tmp_path):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("k")).repartition(9).orderBy(F.desc("k"))
    out = tmp_path / "one"
    write_report(df, str(out), single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(out / parts[0], encoding="utf-8") as fh:
        assert [int(x) for x in fh.read().split()] == list(range(2999, -1, -1))


def test_later_deliveries_add_to_a_day_and_reruns_replace_their_own_rows(spark, tmp_path):
    path = str(tmp_path / "by-day")
    first = reading_files(spark, ["1 2025-03-04 1.5", "2 \\N 2.5"])
    later = reading_files(spark, ["3 2025-03-04 3.5", "4 \\N 4.5"], file="telemetry/g2.txt")
    for lines, delivery in ((first, "a"), (later, "b"), (later, "b")):
        partitioned.write_by_day(partitioned.readings_by_day(lines), path, delivery)
    assert sorted(r["did"] for r in partitioned.read_by_day(spark, path).collect()) == [1, 2, 3, 4]


def test_lines_are_numbered_without_shuffling_them(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ny\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")  # as if there were very many files
    try:
        lines = read_text_lines(spark, str(tmp_path))
        assert "SortMergeJoin" not in lines._jdf.queryExecution().sparkPlan().toString()
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "x"), (2, "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_delivery_check_looks_up_a_key_once_per_file(spark, tmp_path):
    known = spark.createDataFrame([("1",)], "key STRING")
    records = spark.createDataFrame([(f"{tmp_path}/a.txt", 1, ["1", "x", "5"])] * 3 + [(f"{tmp_path}/a.txt", 1, ["2", "x", "?"])] * 2,
                                    "file STRING, line_no BIGINT, fields ARRAY<STRING>")
    counts = checked(records, known, "reading", str(tmp_path), {"amount": 3, "key": 1}, 3, F.col("key"))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [file" in plan and any("Aggregate" in line and ", key#" in line for line in plan.splitlines())
    assert [tuple(r) for r in counts.collect()] == [("reading", "a.txt", 5, 0, 2, 2)]
