"""Streaming and incremental jobs over small landing folders built here, with restarts."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from linework.plans import incremental
from linework.plans.quality import split_quarantine
from linework.sources.versioned import VersionedStore
from linework.streaming import daily_means, first_seen, hourly, ingest, undated
from linework.streaming.landing import LANDING_SCHEMA, landing_stream, run_batches
from tests.helpers import export_files, reading_files, rows, single_file
from tests.test_fixtures import DEPT, EMP

DEVICES = ["1 A x", "2 B x", "3 A x", "7 HOT x"]

T0 = datetime.datetime(2025, 3, 10, 9, 0, 0)


def _landing(hours: float, file: str, lines: list[str]):
    landed = T0 + datetime.timedelta(hours=hours)
    return [(file, i + 1, landed, line) for i, line in enumerate(lines)]


# Made-up landings in order: (hours after T0, file, lines). The third landing holds a row
# dated far back (late), the fourth re-sends the first file, the last one has junk rows.
LANDINGS = [
    (0.0, "t/a.txt", ["1 2025-03-09 1.0", "2 2025-03-09 2.0", "7 \\N 5", "9 2025-03-09 4"]),
    (1.5, "t/b.txt", ["1 2025-03-10 3.0", "7 2025-03-12 10", "3 2025-03-10 oops"]),
    (2.2, "t/c.txt", ["1 2025-03-08 100", "2 2025-03-09 6.0", "7 2025-03-09 8", "7 2025-03-09 8"]),
    (5.0, "t/a.txt", ["1 2025-03-09 1.0", "2 2025-03-09 2.0", "7 \\N 5", "9 2025-03-09 4"]),
    (26.0, "t/d.txt", ["x y", "", "1 09/03/2025 2", "3 2025-03-13 1e1", "12 \\N n/a"]),
]


def _stage(spark, root):
    """Write each landing as its own Parquet file with the landing time as modification time."""
    for seq, (hours, file, lines) in enumerate(LANDINGS):
        folder = os.path.join(root, f"landing-{seq:03d}")
        df = spark.createDataFrame(_landing(hours, file, lines),
                                   "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, line STRING")
        df.coalesce(1).write.parquet(folder)
        stamp = (T0 + datetime.timedelta(hours=hours)).replace(tzinfo=datetime.timezone.utc).timestamp()
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (stamp, stamp))
    return root


def _all_rows(spark):
    out = []
    for hours, file, lines in LANDINGS:
        out += _landing(hours, file, lines)
    return spark.createDataFrame(out, "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, line STRING")


def test_daily_means_lateness_and_emission(spark, tmp_path):
    landing = _stage(spark, str(tmp_path / "landing"))
    devices = single_file(spark, DEVICES)
    store = daily_means.run_daily_means(spark, landing, devices, str(tmp_path / "state"), str(tmp_path / "ckpt"),
                                        files_per_trigger=2)
    got = {(r.date, r.type): (r.readings, r.avg_value) for r in daily_means.daily_means(store).collect()}
    # Before the third landing the latest date is 2025-03-12, so 2025-03-08 is late and
    # 2025-03-09 (three days before) is not.
    assert got == {
        ("2025-03-09", "A"): (2, 1.0),
        ("2025-03-09", "B"): (3, 10.0 / 3),
        ("2025-03-09", ""): (2, 4.0),
        ("2025-03-09", "HOT"): (2, 8.0),
        ("2025-03-10", "A"): (1, 3.0),
        ("2025-03-12", "HOT"): (1, 10.0),
        ("2025-03-13", "A"): (1, 10.0),
    }
    assert rows(daily_means.late_counts(store)) == [(datetime.date(2025, 3, 10), "2025-03-08", 1)]
    assert [r["date"] for r in daily_means.late_rows(store).collect()] == ["2025-03-08"]
    emitted = {(r.date, r.type) for r in daily_means.emitted_means(store).collect()}
    assert emitted == {k for k in got if k[0] < "2025-03-10"}


def test_daily_means_restart_does_not_double_count(spark, tmp_path):
    landing = _stage(spark, str(tmp_path / "landing"))
    devices = single_file(spark, DEVICES)
    args = (spark, landing, devices, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    daily_means.run_daily_means(*args, files_per_trigger=1)
    store = daily_means.run_daily_means(*args, files_per_trigger=1)
    fresh = daily_means.run_daily_means(spark, landing, devices, str(tmp_path / "s2"), str(tmp_path / "c2"),
                                        files_per_trigger=5)
    assert sorted(rows(daily_means.daily_means(store))) == sorted(rows(daily_means.daily_means(fresh)))


def test_daily_means_parse_each_line_once(spark, tmp_path, monkeypatch):
    parse, parsed = daily_means.reading_records, spark.sparkContext.accumulator(0)

    def counted(lines, **options):
        def count(batches):
            for batch in batches:
                parsed.add(len(batch))
                yield batch

        records = parse(lines, **options)
        return records.mapInPandas(count, records.schema)

    monkeypatch.setattr(daily_means, "reading_records", counted)
    step, store = daily_means.daily_means_step(single_file(spark, DEVICES)), VersionedStore(spark, str(tmp_path / "state"))
    step(_all_rows(spark), store, 0)
    assert parsed.value == 20 - 2  # two lines have too few fields
    assert rows(daily_means.late_counts(store)) == [(datetime.date(2025, 3, 10), "2025-03-08", 1)]


def test_undated_totals_stream(spark, tmp_path):
    landing = _stage(spark, str(tmp_path / "landing"))
    store = undated.run_undated_totals(spark, landing, single_file(spark, DEVICES), str(tmp_path / "state"),
                                       str(tmp_path / "ckpt"), files_per_trigger=2)
    # Device 7 sent "5" undated twice (a re-send counts again); 12 sent only junk; A and B idle.
    assert rows(undated.undated_totals(store)) == [("unknown", 0.0), ("HOT", 10.0), ("B", 0.0), ("A", 0.0)]


def test_ingest_stores_each_line_once(spark, tmp_path):
    landing = _stage(spark, str(tmp_path / "landing"))
    store = ingest.run_ingest(spark, landing, str(tmp_path / "state"), str(tmp_path / "ckpt"), files_per_trigger=2)
    clean = ingest.clean_readings(store)
    assert clean.count() == clean.select("file", "line_no").distinct().count() == 12
    a_rows = clean.where(F.col("file") == "t/a.txt").select("landed").distinct().collect()
    assert [r.landed for r in a_rows] == [T0]
    reasons = sorted((r.file, r.line_no, r.reason) for r in ingest.quarantined(store).collect())
    assert reasons == [("t/b.txt", 3, "bad_value"), ("t/d.txt", 1, "short"), ("t/d.txt", 2, "short"),
                       ("t/d.txt", 5, "bad_value")]


def test_a_line_added_by_a_resend_is_stored_once(spark, tmp_path):
    store, lines = VersionedStore(spark, str(tmp_path / "state")), ["1 2025-03-09 1", "2 2025-03-09 2", "3 2025-03-09 3"]
    for batch, (file, n) in enumerate([("a", 2), ("b", 3), ("a", 3), ("a", 3)]):
        ingest.ingest_step(reading_files(spark, lines[:n], file=file), store, batch)
    assert sorted((r["file"], r["line_no"]) for r in ingest.clean_readings(store).collect()) == [
        ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]


def test_only_blocks_with_copies_are_compared(spark, tmp_path):
    lines = [f"{i} 2025-03-09 {i}" for i in range(1, 201)]
    later = reading_files(spark, lines[:1] + ["7 2025-03-10 70"], file="a", landed=T0 + datetime.timedelta(hours=1))
    batch = reading_files(spark, lines, file="a", landed=T0).unionByName(reading_files(spark, lines, file="b", landed=T0))
    assert ingest.blocks_with_copies(ingest.count_blocks(batch)).isEmpty()
    batch = batch.unionByName(later)  # lines 1 and 2 of file a come again, the second with another text
    assert ingest.blocks_with_copies(ingest.count_blocks(batch)).count() == 1
    store = VersionedStore(spark, str(tmp_path / "state"))
    ingest.ingest_step(batch, store, 0)
    stored = [(r.file, r.line_no, r.landed, r.did) for r in ingest.clean_readings(store).collect()]
    assert sorted(stored) == [(file, i, T0, i) for file in "ab" for i in range(1, 201)]


def test_clean_lines_are_split_once(spark):
    clean, rejected = split_quarantine(reading_files(spark, ["1 2025-03-09 1", "x y", "x \\N oops"]), check_dates=False)
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
    assert [r.did for r in clean.collect()] == [1]
    assert sorted(r.reason for r in rejected.collect()) == ["bad_value", "short"]


def test_hourly_counts_and_complete_hours(spark, tmp_path):
    landing = _stage(spark, str(tmp_path / "landing"))
    counts = hourly.run_hourly_counts(spark, landing, single_file(spark, DEVICES), str(tmp_path / "state"),
                                     str(tmp_path / "ckpt"), files_per_trigger=1)
    got = {(r.window_start.hour, r.type): (r.rows, r.valid, r.undated) for r in counts.collect()}
    assert got[(9, "HOT")] == (1, 1, 1) and got[(10, "HOT")] == (1, 1, 0) and got[(11, "HOT")] == (2, 2, 0)
    assert got[(10, "A")] == (2, 1, 0) and got[(9, "")] == (1, 1, 0) and got[(14, "HOT")] == (1, 1, 1)
    complete = {r.window_start for r in hourly.complete_hours(spark, str(tmp_path / "state")).collect()}
    assert max(complete) == T0.replace(hour=14) and T0 + datetime.timedelta(hours=26) not in complete


def test_first_seen_alerts_once(spark, tmp_path):
    landing = _stage(spark, str(tmp_path / "landing"))
    found = first_seen.run_first_seen(spark, landing, single_file(spark, DEVICES), str(tmp_path / "state"),
                                      str(tmp_path / "ckpt"), files_per_trigger=1)
    seen = {r.did: (r.first_landed, r.first_file, r.registered) for r in found.collect()}
    assert seen[9] == (T0, "t/a.txt", False) and seen[3][2] is True and seen[12][2] is False
    alerts = sorted(r.did for r in first_seen.unregistered_alerts(spark, str(tmp_path / "state")).collect())
    assert alerts == [9, 12]


def test_resumed_streams_write_nothing_twice(spark, tmp_path):
    landing, devices = tmp_path / "landing", single_file(spark, DEVICES)
    runs = {"first": first_seen.run_first_seen, "hours": hourly.run_hourly_counts}
    for hours, file, lines in LANDINGS:  # a restart after every landing
        spark.createDataFrame(_landing(hours, file, lines), LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        resumed = {n: run(spark, str(landing), devices, str(tmp_path / n), str(tmp_path / f"{n}-ckpt")) for n, run in runs.items()}
    for name, run in runs.items():
        whole = run(spark, str(landing), devices, str(tmp_path / f"{name}-2"), str(tmp_path / f"{name}-ckpt-2"))
        assert sorted(rows(resumed[name])) == sorted(rows(whole))


class Stopped(Exception):
    """Stands for a process that ends after its state was stored and before Spark notes the batch as done."""


def test_a_batch_stored_before_a_stop_is_not_applied_again(spark, tmp_path):
    landing, state = _stage(spark, str(tmp_path / "landing")), VersionedStore(spark, str(tmp_path / "state"))
    devices, ckpt = single_file(spark, DEVICES), str(tmp_path / "ckpt")
    step = daily_means.daily_means_step(devices)

    def step_and_stop(batch, store, batch_id):
        step(batch, store, batch_id)
        if batch_id == 1:
            raise Stopped

    with pytest.raises(Exception, match="Stopped"):
        run_batches(landing_stream(spark, landing, 1), state, ckpt, step_and_stop)
    assert state.last_version() == 1
    resumed = daily_means.run_daily_means(spark, landing, devices, state.root, ckpt, 1)
    whole = daily_means.run_daily_means(spark, landing, devices, str(tmp_path / "s2"), str(tmp_path / "c2"))
    assert sorted(rows(daily_means.daily_means(resumed))) == sorted(rows(daily_means.daily_means(whole)))
    assert rows(daily_means.late_counts(resumed)) == rows(daily_means.late_counts(whole))


def test_incremental_salary_report_is_idempotent(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "state"))
    dept = single_file(spark, DEPT)
    first, second = export_files(spark, EMP[:3], "hr/a.csv"), export_files(spark, EMP[3:], "hr/b.csv")
    incremental.update_salary_report(first, dept, store)
    incremental.update_salary_report(first.unionByName(second), dept, store)
    incremental.update_salary_report(second, dept, store)
    assert rows(incremental.salary_report(store)) == [("ALPHA", 70), ("BETA", 50)]


def test_registry_upsert_is_idempotent(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "state"))
    lines = ["1 A x", "2 B x", "1 C x", "4 SHORT", "2 B x"]
    batch = single_file(spark, lines)
    incremental.merge_registry_lines(batch.where("line_no <= 2"), store)
    incremental.merge_registry_lines(batch.where("line_no > 2"), store)
    incremental.merge_registry_lines(batch.where("line_no > 2"), store)
    assert sorted(rows(incremental.device_table(store))) == [(1, "C", 1, 3), (2, "B", 2, 5)]


def test_reading_arrivals_apply_once(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "state"))
    devices = single_file(spark, DEVICES)
    everything = _all_rows(spark)
    incremental.merge_reading_arrivals(everything.where(F.col("file") != "t/c.txt"), devices, store)
    incremental.merge_reading_arrivals(everything, devices, store)
    incremental.merge_reading_arrivals(everything, devices, store)
    got = {(r.date, r.type): r.readings for r in incremental.daily_avg_table(store).collect()}
    assert got[("2025-03-09", "HOT")] == 2 and got[("2025-03-09", "A")] == 2 and got[("09/03/2025", "A")] == 1


def test_uncommitted_attempt_stays_invisible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "state"))
    one = spark.createDataFrame([(1,)], "x INT")
    store.commit(0, replace={"t": one}, append={"a": one})
    # A run that wrote version 1 and stopped before recording it.
    two = spark.createDataFrame([(2,)], "x INT")
    two.write.parquet(str(tmp_path / "state" / "t" / "v=1" / "attempt=astopped"))
    two.write.parquet(str(tmp_path / "state" / "a" / "v=1" / "attempt=astopped"))
    assert store.last_version() == 0
    assert rows(store.read("t", "x INT")) == [(1,)]
    assert rows(store.read_appended("a", "x INT")) == [(1,)]
    three = spark.createDataFrame([(3,)], "x INT")
    store.commit(1, replace={"t": three}, append={"a": three})
    assert rows(store.read("t", "x INT")) == [(3,)]
    assert sorted(rows(store.read_appended("a", "x INT"))) == [(1,), (3,)]


def store_lines(batch, store, batch_id):
    store.commit(batch_id, append={"lines": batch.select("file", "line_no")})


def test_files_far_older_than_the_newest_are_read_and_a_foreign_checkpoint_is_refused(spark, tmp_path):
    landing, state = tmp_path / "landing", VersionedStore(spark, str(tmp_path / "state"))

    def land(name, days_old):
        reading_files(spark, ["1 2025-03-04 1.5"], file=name).coalesce(1).write.parquet(str(landing / name))
        for part in (landing / name).glob("*.parquet"):
            os.utime(part, (part.stat().st_atime, part.stat().st_mtime - days_old * 86400))

    for name, days_old in (("new", 0), ("older", 30)):
        land(name, days_old)
        run_batches(landing_stream(spark, str(landing)), state, str(tmp_path / "checkpoint"), store_lines)
    assert {r["file"] for r in state.read_appended("lines", "file STRING, line_no BIGINT").collect()} == {"new", "older"}
    with pytest.raises(Exception, match="already holds batch"):
        run_batches(landing_stream(spark, str(landing)), state, str(tmp_path / "another"), store_lines)
