"""Physical plans: broadcasts, map-side aggregation, bounded top-k, single parsing, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework import jobs
from linework.operators.lookup import join_broadcast_inner, sized_broadcast
from linework.operators.records import reading_records
from linework.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salary_report_broadcasts_departments_and_sums_map_side(spark, sf0001):
    text = plan(jobs.dept_salary_total(spark, sf0001))
    assert "BroadcastHashJoin" in text
    assert "partial_sum" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_device_reports_have_no_python_and_broadcast_the_registry(spark, sf0001):
    for job in (jobs.daily_avg_by_type, jobs.daily_avg_by_type_all_devices, jobs.daily_stats_by_type):
        text = plan(job(spark, sf0001))
        assert "BroadcastHashJoin" in text and "partial_" in text
        assert "EvalPython" not in text


def test_undated_totals_join_per_device_sums(spark, sf0001):
    text = plan(jobs.undated_total_by_type(spark, sf0001))
    # Readings are summed per device before the full outer join.
    assert text.index("FullOuter") < text.rindex("partial_sum")


def test_top_earners_limit_rows_before_the_shuffle(spark, sf0001):
    text = plan(jobs.top_earners_by_dept(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_do_not_repeat_the_split(spark, sf0001):
    readings = reading_records(tables.reading_file(spark, sf0001), keep=())
    text = plan(readings.where((F.col("did") > 0) & (F.col("did") < 10) & F.col("date").isNull()))
    filters = [line for line in text.splitlines() if "Filter (" in line]
    assert filters and not any("split(" in line for line in filters)
    assert "Generate inline" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(jobs.daily_avg_by_device(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in text


def test_oversized_dimension_is_not_broadcast(spark):
    facts = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    dim = spark.range(0, 10).select(F.col("id").alias("k"), F.lit("x" * 50).alias("name"))
    assert "BroadcastHashJoin" in plan(join_broadcast_inner(facts, dim, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_broadcast_inner(facts, dim, "k", limit_bytes=100)
        assert "BroadcastHashJoin" not in plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_measured_size_decides(spark):
    dim = spark.range(0, 100).select(F.col("id").alias("k"), F.lit("abcd").alias("s"))
    assert "broadcast" in str(sized_broadcast(dim, 10_000)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(sized_broadcast(dim, 100)._jdf.queryExecution().logical()).lower()


@pytest.mark.parametrize("job", ["dept_salary_total", "undated_total_by_type", "daily_avg_by_type",
                                 "daily_stats_by_type", "top_earners_by_dept", "value_median_by_type"])
def test_answers_do_not_depend_on_partitioning(spark, odd, job):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            rows = getattr(jobs, job)(spark, odd).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        results.append(sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows),
                              key=repr))
    assert results[0] == results[1]
