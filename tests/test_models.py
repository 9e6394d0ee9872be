"""Learned views: shapes, held-out accuracy and basic sanity on the test tables."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from linework import jobs
from linework.plans import models
from linework.sources import tables
from tests.helpers import LANDED, reading_files, single_file


def test_type_guess_beats_chance_on_held_out_devices(spark, sf001):
    accuracy = models.type_guess_accuracy(tables.device_file(spark, sf001), tables.reading_file(spark, sf001))
    counts = [r["devices"] for r in jobs.device_type_counts(spark, sf001).collect()]
    assert accuracy > 3 * max(counts) / sum(counts)  # three times as often right as always naming the commonest type


def test_orphan_guesses_cover_every_orphan(spark, odd):
    guesses = jobs.orphan_device_type_guess(spark, odd)
    orphans = jobs.orphan_reading_ids(spark, odd).where(F.col("valid") > 0)
    assert guesses.select("did").distinct().count() == guesses.count() == orphans.count()
    assert guesses.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_forecast_covers_seven_days_per_type(spark, odd):
    out = jobs.daily_avg_forecast_by_type(spark, odd).collect()
    last = jobs.moving_avg_7d_by_type(spark, odd).agg(F.max("day")).first()[0]
    days = {r.day for r in out}
    assert days == {last + datetime.timedelta(days=i) for i in range(1, 8)}
    per_type = {}
    for r in out:
        per_type.setdefault(r.type, 0)
        per_type[r.type] += 1
        assert r.low <= r.forecast <= r.high
    assert set(per_type.values()) == {7}


def test_clusters_assign_every_device(spark, odd):
    out = jobs.device_profile_clusters(spark, odd)
    profiles = models.device_profiles(tables.reading_file(spark, odd))
    assert out.count() == profiles.count()
    assert out.where(F.col("cluster").isNull()).count() == 0


def made_up_readings(spark, devices, days=20):
    """One reading a day per device of {did: (level, noise)}; values run evenly from level - noise to level + noise."""
    return reading_files(spark, [
        f"{did} 2025-03-{day + 1:02d} {level + noise * (day % 5 - 2) / 2 * (1 + did % 3 / 10)}"
        for did, (level, noise) in devices.items() for day in range(days)
    ])


def test_clusters_reveal_mislabelled_and_failing_devices(spark):
    levels = {"LOW": 1.0, "MID": 30.0, "HIGH": 900.0}
    devices = {i: (levels[name] * (1 + i % 7 / 100), levels[name] / 20)
               for j, name in enumerate(levels) for i in range(j * 40 + 1, j * 40 + 41)}
    registry = single_file(spark, [f"{i} {list(levels)[(i - 1) // 40]} x" for i in devices])
    devices[5] = devices[100]  # registered as LOW, reads like HIGH
    devices[50] = (30.0, 25.0)  # still around its level, but far too noisy
    out = models.device_profile_clusters(registry, made_up_readings(spark, devices)).collect()
    assert [r["did"] for r in out if r["type_mismatch"]] == [5]
    assert [r["did"] for r in out if r["far_from_cluster"]] == [50]
    assert all(r["cluster_type"] == r["type"] for r in out if r["did"] != 5)


def test_most_devices_share_a_cluster_with_their_type(spark, sf001):
    out = jobs.device_profile_clusters(spark, sf001).where(F.col("type").isNotNull())
    assert out.agg(F.avg((F.col("type") == F.col("cluster_type")).cast("double"))).first()[0] > 0.7


def test_anomalies_of_new_devices_are_judged_by_their_type(spark):
    registry = single_file(spark, [f"{i} PUMP x" for i in range(1, 12)])
    trained = made_up_readings(spark, {i: (10.0 + i / 10, 0.5) for i in range(1, 11)})
    later = LANDED + datetime.timedelta(days=1)
    new = reading_files(spark, ["1 2025-04-01 10.2", "1 2025-04-01 90", "11 2025-04-01 10.9", "11 2025-04-01 90", "99 2025-04-01 5"],
                        landed=later)
    scored = models.reading_anomaly_model(registry, trained.unionByName(new), train_share=0.5).collect()
    got = sorted((r["did"], r["value"], r["learned_from"], r["anomalous"]) for r in scored if r["did"] != 99)
    assert got == [(1, 10.2, "device", False), (1, 90.0, "device", True), (11, 10.9, "type", False), (11, 90.0, "type", True)]
    assert [(r["learned_from"], r["score"]) for r in scored if r["did"] == 99] == [(None, None)]


def test_anomaly_scores_only_later_landings(spark, odd):
    scored = jobs.reading_anomaly_model(spark, odd)
    assert scored.where(F.col("anomalous") & (F.col("score") <= 4)).count() == 0
    share = scored.agg(F.avg(F.col("anomalous").cast("double"))).first()[0]
    assert 0 <= share < 0.1


def test_holdout_accuracy_per_type(spark, sf001):
    out = jobs.type_guess_holdout_accuracy(spark, sf001).collect()
    assert out and all(0 <= r.correct <= r.held_out and 0.0 <= r.accuracy <= 1.0 for r in out)
    total = sum(r.held_out for r in out)
    overall = sum(r.correct for r in out) / total
    direct = models.type_guess_accuracy(tables.device_file(spark, sf001), tables.reading_file(spark, sf001))
    assert abs(overall - direct) < 1e-9
