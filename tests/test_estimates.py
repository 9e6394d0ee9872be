"""Estimates checked against exact answers computed from the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from linework import jobs
from linework.operators.quantiles import exact_quantiles
from linework.operators.robust import sigma_clip
from linework.plans.readings import typed_values
from linework.sources import tables


def test_distinct_devices_within_bound(spark, odd):
    approx = jobs.approx_daily_device_count_by_type(spark, odd).toPandas()
    exact = jobs.daily_device_count_by_type(spark, odd).toPandas()
    both = approx.merge(exact, on=["date", "type"], suffixes=("", "_exact"))
    assert len(both) == len(approx) == len(exact)
    assert (both["readings"] == both["readings_exact"]).all()
    small = both["devices_exact"] < 100
    assert (both.loc[small, "devices"] == both.loc[small, "devices_exact"]).all()
    assert ((both["devices"] - both["devices_exact"]).abs() <= 0.1 * both["devices_exact"]).all()


def _values_by_type(spark, data_dir):
    values = typed_values(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))
    return values.select("type", "value").toPandas().groupby("type")["value"].apply(np.sort).to_dict()


def _rank_ok(sorted_values, q, p):
    n = len(sorted_values)
    ranks = np.nonzero(sorted_values == q)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_value_quantiles_rank_bound(spark, odd):
    truth = _values_by_type(spark, odd)
    for row in jobs.approx_value_quantiles_by_type(spark, odd).collect():
        vals = truth[row.type]
        assert row.readings == len(vals)
        for p, q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, q, p), (row.type, p, q)


def test_salary_quantiles_rank_bound(spark, odd):
    from linework.plans.salary import counted_lines

    counted = counted_lines(tables.emp_file(spark, odd), tables.dept_file(spark, odd)).toPandas()
    truth = counted.groupby("dname")["salary"].apply(np.sort).to_dict()
    for row in jobs.approx_salary_quantiles_by_dept(spark, odd).collect():
        vals = truth[row.dname]
        assert row.lines == len(vals)
        assert _rank_ok(vals, row.p50, 0.5) and _rank_ok(vals, row.p90, 0.9)


def test_heavy_devices_bounds(spark, odd):
    valid = jobs.reading_records(spark, odd).where(F.col("value").isNotNull())
    counts = valid.groupBy("did").count().toPandas().set_index("did")["count"]
    n = counts.sum()
    got = jobs.approx_heavy_devices(spark, odd).toPandas().set_index("did")["est_readings"]
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert not (set(got.index) & set(counts[counts < 0.009 * n].index))
    assert ((got - counts[got.index]).abs() <= 0.001 * n).all()


def test_sample_size_and_repeatability(spark, odd):
    first = jobs.reading_sample_by_type(spark, odd)
    again = jobs.reading_sample_by_type(spark, odd)
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, again.collect()), key=repr)
    population = typed_values(tables.device_file(spark, odd), tables.reading_file(spark, odd),
                              keep=("file", "line_no", "landed"))
    sizes = population.groupBy("type").count().toPandas().set_index("type")["count"]
    got = first.groupBy("type").count().toPandas().set_index("type")["count"]
    for t, n in sizes.items():
        k = got.get(t, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2, (t, k, n)
    # Each sampled row is a population row, taken at most as often as it occurs.
    pop = population.select("type", "file", "line_no", "landed", "did", "date", "value").groupBy(
        "type", "file", "line_no", "landed", "did", "date", "value").count().withColumnRenamed("count", "n")
    taken = first.groupBy(*first.columns).count().alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}")) for c in first.columns]
    joined = taken.join(pop.alias("p"), same, "left")
    assert joined.where(F.col("p.n").isNull() | (F.col("t.count") > F.col("p.n"))).count() == 0


def _clip_by_hand(values, k=3.0, max_rounds=20):
    current = np.asarray(values, dtype=float)
    rounds = 0
    total = len(current)
    while rounds < max_rounds:
        rounds += 1
        mean, sd = current.mean(), current.std()
        kept = current[np.abs(current - mean) <= k * sd]
        dropped_now = len(current) - len(kept)
        current = kept
        if dropped_now == 0:
            break
    return current.mean(), current.std(), len(current), total - len(current), rounds


def test_sigma_clip_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    # Made-up values: one big, heavy-tailed group, a constant group and a tiny group.
    big = np.concatenate([rng.normal(10, 2, 5000), rng.standard_cauchy(300) * 50])
    data = [("big", float(v)) for v in big] + [("flat", 3.0)] * 20 + [("tiny", 1.0), ("tiny", 2.0)]
    df = spark.createDataFrame(pd.DataFrame(data, columns=["g", "v"]))
    got = {r.g: r for r in sigma_clip(df, "g", "v").collect()}
    for g, vals in pd.DataFrame(data, columns=["g", "v"]).groupby("g")["v"]:
        mean, sd, kept, dropped, rounds = _clip_by_hand(vals.to_numpy())
        r = got[g]
        assert (r.kept, r.dropped, r.rounds) == (kept, dropped, rounds)
        assert math.isclose(r.mean, mean, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.sd, sd, rel_tol=1e-7, abs_tol=1e-9)


def test_exact_quantiles_on_skewed_groups(spark):
    rng = np.random.default_rng(3)
    # Made-up values: a hot group with many repeats and a long tail, and small groups.
    hot = np.concatenate([np.full(3000, 7.5), rng.exponential(3.0, 20000), rng.normal(0, 1e-9, 50)])
    data = [("hot", float(v)) for v in hot] + [("one", 4.0)] + [("two", 1.0), ("two", 3.0)]
    pdf = pd.DataFrame(data, columns=["g", "v"])
    got = exact_quantiles(spark.createDataFrame(pdf), "g", "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"],
                          buckets=16, small=64).collect()
    for r in got:
        vals = pdf[pdf.g == r.g]["v"].to_numpy()
        assert r.n == len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert math.isclose(r[name], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_sigma_clip_on_the_tables_matches_brute_force(spark, odd):
    from linework import jobs

    values = typed_values(tables.device_file(spark, odd), tables.reading_file(spark, odd)).select("type", "value")
    got = {r.type: r for r in jobs.sigma_clipped_mean_by_type(spark, odd).collect()}
    for t, vals in values.toPandas().groupby("type")["value"]:
        mean, sd, kept, dropped, rounds = _clip_by_hand(vals.to_numpy())
        r = got[t]
        assert (r.kept, r.dropped, r.rounds) == (kept, dropped, rounds)
        assert math.isclose(r.mean, mean, rel_tol=1e-9)
        assert math.isclose(r.sd, sd, rel_tol=1e-6, abs_tol=1e-12)
