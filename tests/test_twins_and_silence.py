"""Devices that move together, and the forecast of silent devices."""

from __future__ import annotations

import datetime
from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from linework import jobs
from linework.plans.silence import device_silence_forecast
from linework.plans.twins import DEVICE_TWINS_SQL, device_twins, pair_likeness
from linework.sources import tables
from tests.helpers import reading_files, single_file
from tests.sqlcheck import assert_matches_sql


def test_twins_equal_every_pair_compared(spark, sf001):
    assert assert_matches_sql(jobs.device_twins(spark, sf001), DEVICE_TWINS_SQL, sf001) > 100


def test_small_blocks_find_the_same_twins(spark, sf001):
    lines = tables.device_file(spark, sf001), tables.reading_file(spark, sf001)
    whole, small = (device_twins(*lines, block=n).orderBy("did").collect() for n in (2048, 7))
    assert [r[:4] for r in small] == [r[:4] for r in whole]


def test_likeness_of_moves_with_gaps_spikes_and_level_stretches():
    random = np.random.default_rng(4)
    a, b = random.normal(size=(12, 60)), random.normal(size=(9, 60))
    a[random.random(a.shape) < 0.3] = np.nan
    b[random.random(b.shape) < 0.3] = np.nan
    a[0, 1:] = 2.0  # level but for one day
    a[1, 0] = 1e9   # the other moves are tiny beside this one
    b[0, 0] = np.nan
    likeness, days = pair_likeness(a, b, 20)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            common = ~np.isnan(x) & ~np.isnan(y)
            assert days[i, j] == common.sum()
            if common.sum() < 20 or np.ptp(x[common]) <= 1e-9:
                assert likeness[i, j] == -np.inf
            else:
                assert abs(likeness[i, j] - np.corrcoef(x[common], y[common])[0, 1]) < 1e-8
    assert likeness[0, 0] == -np.inf


def test_no_twins_without_readings(spark):
    assert device_twins(single_file(spark, ["1 A x"]), reading_files(spark, [])).isEmpty()


def test_silence_forecast_beats_the_common_share_and_knows_no_later_rows(spark, sf001):
    lines, as_of = tables.reading_file(spark, sf001), datetime.date(2025, 5, 12)
    forecast = {r["did"]: r for r in device_silence_forecast(lines, as_of).collect()}
    chance, silent = (np.array([r[c] for r in forecast.values()], float) for c in ("p_silent", "silent"))
    assert ((chance - silent)**2).mean() < 0.9 * silent.var()
    known = lines.where(F.col("landed") < F.lit(str(as_of)).cast("timestamp_ntz"))
    assert {r["did"]: r["p_silent"] for r in device_silence_forecast(known, as_of).collect()} == {
        did: r["p_silent"] for did, r in forecast.items()}


def test_which_devices_are_forecast_and_silent(spark):
    day = datetime.datetime(2025, 3, 31)  # a made-up feed; the forecast starts here
    sent = [(-1, "1 2025-03-30 1"), (2, "1 2025-04-02 x"), (-1, "2 2025-03-03 1"), (-1, "3 2025-03-02 1"),
            (1, "4 2025-03-30 1"), (-1, "5 2025-03-29 1"), (9, "5 2025-04-06 1"), (-1, "6 2025-03-29 1"),
            (-1, "6 2025-04-01 1"), (-1, "7 2025-03-29 1"), (3, "7 \\N 1"), (3, "7 2025-02-30 1"), (-1, "short")]
    lines = reduce(lambda a, b: a.unionByName(b),
                   [reading_files(spark, [line], landed=day + datetime.timedelta(days=n)) for n, line in sent])
    got = {r["did"]: r for r in device_silence_forecast(lines).collect()}
    assert {did: r["silent"] for did, r in got.items()} == {1: False, 2: True, 5: False, 6: False, 7: True}
    assert got[6]["p_silent"] == 0.0 and all(0 <= r["p_silent"] <= 1 for r in got.values())
    assert device_silence_forecast(reading_files(spark, [])).isEmpty()
