"""Each table operator on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.functions import comma_fields, iso_day, lenient_double, strict_integer, trim_controls, whitespace_fields
from linework.operators import aggregate, clean, dedup, order, union
from linework.sources.text import scan_lookup_table
from tests.helpers import rows


def test_splitting_drops_only_trailing_empty_fields(spark):
    # Made-up lines: trailing delimiters, inner empty fields, a leading blank, tabs.
    df = spark.createDataFrame([("a,,b,,",), ("20,NAME,",), ("",), (",,,",), (" x , y ",), (None,)], "l STRING")
    got = [r[0] for r in df.select(comma_fields("l")).collect()]
    assert got == [["a", "", "b"], ["20", "NAME"], [], [], [" x ", " y "], None]
    ws = spark.createDataFrame([("1\tA  x y ",), (" 1 A",), ("",), ("x",), ("a \t",)], "l STRING")
    got = [r[0] for r in ws.select(whitespace_fields("l")).collect()]
    assert got == [["1", "A", "x", "y"], ["", "1", "A"], [], ["x"], ["a"]]


def test_trim_and_number_parsing(spark):
    df = spark.createDataFrame([("\t 42\x01 ",), ("+7",), ("007",), ("1.5",), ("2.15e1",), ("1,25",), ("-",),
                                ("NaN",), (".5",), ("5.",), ("1e",)], "v STRING")
    got = df.select(trim_controls(F.col("v")).alias("t"), lenient_double(F.col("v")).alias("d")).collect()
    assert got[0].t == "42"
    assert [r.d for r in got[1:]] == [7.0, 7.0, 1.5, 21.5, None, None, None, 0.5, 5.0, None]
    ints = spark.createDataFrame([("+7",), ("007",), ("-3",), (None,)], "v STRING")
    assert [r[0] for r in ints.select(strict_integer(F.col("v"))).collect()] == [7, 7, -3, None]
    for bad in ("1.5", "x", "2147483648", ""):
        with pytest.raises(Exception, match="not a int"):
            spark.createDataFrame([(bad,)], "v STRING").select(strict_integer(F.col("v"))).collect()


def test_iso_days(spark):
    df = spark.createDataFrame([("2025-03-07",), ("2025-02-30",), ("2025-3-7",), ("07/03/2025",),
                                ("2025-03-07T00:00",), (None,)], "d STRING")
    got = [r[0] for r in df.select(iso_day(F.col("d"))).collect()]
    assert [str(d) if d else None for d in got] == ["2025-03-07", None, None, None, None, None]


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(["1", " a ", "x"], "\\N", " 5", 0), (["2", "b"], "2025-01-01", "", 5),
                                (["999", "c", "y", "z"], None, "x", 10)],
                               "fields ARRAY<STRING>, date STRING, sal STRING, id INT")
    assert rows(clean.project_trimmed_fields(df, {"k": 1, "name": 2}).orderBy("k")) == [
        ("1", "a"), ("2", "b"), ("999", "c")]
    assert clean.filter_min_fields(df, 3).count() == 2
    with pytest.raises(Exception, match="fewer than 3 fields"):
        clean.filter_min_fields(df, 3, on_short="fail").collect()
    assert [r.id for r in clean.filter_id_range(df, "id", 0, 10).collect()] == [5]
    assert [r.date for r in clean.filter_null_date(df, "date").orderBy("id").collect()] == ["\\N", None]
    assert [r.date for r in clean.filter_not_null_date(df, "date").collect()] == ["2025-01-01"]
    assert clean.filter_nonempty(df, "sal").count() == 2
    with pytest.raises(Exception, match="not a bigint"):
        clean.cast_strict_integer(df, "sal", "bigint").collect()
    assert [r.sal for r in clean.cast_lenient_double(df, "sal").orderBy("id").collect()] == [5.0, None, None]
    filled = clean.fill_unmatched_label(df.select(F.col("date").alias("type")), "type", "unknown")
    assert sorted(r.type for r in filled.collect()) == ["2025-01-01", "\\N", "unknown"]


def test_dedup_keeps_first_or_last_in_file_order(spark):
    df = spark.createDataFrame([(1, "10", "A"), (2, "10", "B"), (3, "20", "C"), (4, "10", "D")],
                               "line_no BIGINT, k STRING, v STRING")
    assert rows(dedup.dedup_first_wins(df, ["k"], "line_no", ["v"]).orderBy("k")) == [("10", "A"), ("20", "C")]
    assert rows(dedup.dedup_last_wins(df, ["k"], "line_no", ["v"]).orderBy("k")) == [("10", "D"), ("20", "C")]


def test_aggregations(spark):
    df = spark.createDataFrame([("A", 1, 1.5, 10), ("A", 1, None, 20), ("A", 2, 2.0, 30), ("B", 3, None, 40)],
                               "t STRING, d INT, v DOUBLE, s BIGINT")
    assert rows(aggregate.agg_sum_long(df, ["t"], "s").orderBy("t")) == [("A", 60), ("B", 40)]
    assert rows(aggregate.agg_sum_two_level(df, ["d"], ["t"], "v").orderBy("t")) == [("A", 3.5), ("B", 0.0)]
    assert rows(aggregate.agg_avg_composite_key(df, ["t", "d"], "v").orderBy("t", "d")) == [
        ("A", 1, 1.5), ("A", 2, 2.0), ("B", 3, None)]


def test_sorts_compare_by_code_point(spark):
    df = spark.createDataFrame([("unknown", "2020-01-02"), ("Z", "2020-01-01"), ("É", "2020-01-02"),
                                ("a", "2020-01-01")], "t STRING, d STRING")
    assert [r.t for r in order.sort_key_asc(df, "t").collect()] == ["Z", "a", "unknown", "É"]
    assert [r.t for r in order.sort_key_desc(df, "t").collect()] == ["É", "unknown", "a", "Z"]
    mixed = order.sort_mixed_direction(df, [("d", "desc"), ("t", "asc")]).collect()
    assert [(r.d, r.t) for r in mixed] == [("2020-01-02", "unknown"), ("2020-01-02", "É"),
                                           ("2020-01-01", "Z"), ("2020-01-01", "a")]


def test_tagged_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "T"), (1, "T")], "id INT, type STRING")
    b = spark.createDataFrame([(1, "2020-01-01")], "id INT, date STRING")
    got = sorted(rows(union.union_tagged_sources({"device": a, "reading": b})), key=repr)
    assert got == sorted([("device", 1, "T", None), ("device", 1, "T", None), ("reading", 1, None, "2020-01-01")],
                         key=repr)


def test_lookup_table_from_text(spark, tmp_path):
    (tmp_path / "dept.txt").write_text("10,ALPHA,X\n10,LATER,X\n20,SHORT,\n 20 , BETA ,X\n\n", encoding="utf-8")
    first = scan_lookup_table(spark, str(tmp_path / "dept.txt"), 1, 2)
    assert sorted((r.key, r.value, r.seq.line_no) for r in first.collect()) == [("10", "ALPHA", 1), ("20", "BETA", 4)]
    last = scan_lookup_table(spark, str(tmp_path / "dept.txt"), 1, 2, keep="last")
    assert sorted((r.key, r.value) for r in last.collect()) == [("10", "LATER"), ("20", "BETA")]


def test_record_scans_from_text(spark, tmp_path):
    from linework.operators.clean import filter_min_fields
    from linework.sources.text import scan_comma_records, scan_whitespace_records

    (tmp_path / "emp.csv").write_text('1,"a,b",100,10\n2,b,,20,,\n\n', encoding="utf-8")
    (tmp_path / "r.txt").write_text("7 \\N 1.5\n8\t2020-01-01  2 x \nshort\n", encoding="utf-8")
    commas = sorted((r.line_no, r.fields) for r in scan_comma_records(spark, str(tmp_path / "emp.csv")).collect())
    assert commas == [(1, ["1", '"a', 'b"', "100", "10"]), (2, ["2", "b", "", "20"]), (3, [])]
    spaces = scan_whitespace_records(spark, str(tmp_path / "r.txt"), with_landed=True)
    assert sorted((r.line_no, r.fields) for r in filter_min_fields(spaces, 3).collect()) == [
        (1, ["7", "\\N", "1.5"]), (2, ["8", "2020-01-01", "2", "x"])]
    assert spaces.where(F.col("landed").isNull()).count() == 0
