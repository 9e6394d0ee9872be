"""Streaming daily means per device type with a lateness allowance, and the late side output.

A row is late when its ISO date is more than ``allowed_days`` before the latest ISO date among
rows that landed strictly earlier. Late rows go to a side output of their own, so they can be
counted, inspected or loaded again; the others are merged into stored (date, type) sums and counts. A (date, type) row is emitted once,
as soon as its date falls behind that watermark, because no later row of that date can count.

Lateness is decided per landing inside each micro-batch: the latest date before a landing is the
stored latest date combined with the earlier landings of the same batch, a window over the
batch's landings only. So the answer does not depend on how landings are grouped into batches.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.operators.records import reading_records
from linework.plans.devices import join_types, prepared_types
from linework.session import materialize
from linework.sources.versioned import VersionedStore
from linework.streaming.landing import landing_stream, run_batches

PROGRESS_SCHEMA = "max_day DATE"
OPEN_SCHEMA = "date STRING, type STRING, readings BIGINT, total DOUBLE"
LATE_SCHEMA = "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, did INT, date STRING, value DOUBLE"
EMITTED_SCHEMA = "date STRING, type STRING, readings BIGINT, avg_value DOUBLE"


def mark_late(rows: DataFrame, per_landing: DataFrame, prior_day: datetime.date | None, allowed_days: int) -> DataFrame:
    """Add ``late`` to ISO-dated rows (with ``landed`` and ``day``), given the stored latest day and that of each landing."""
    earlier = Window.orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("max_day").over(earlier)
    if prior_day is not None:
        before = F.greatest(before, F.lit(prior_day))
    marks = per_landing.select("landed", before.alias("_mark"))
    flagged = rows.join(sized_broadcast(marks), "landed")
    late = F.coalesce(F.col("day") < F.date_sub("_mark", allowed_days), F.lit(False))
    return flagged.withColumn("late", late).drop("_mark")


def daily_means_step(device_lines: DataFrame, allowed_days: int = 3):
    """The per-batch merge of the streaming daily means.

    Only open (date, type) groups stay in the rewritten state; a group whose date has passed
    the watermark can no longer change, so it moves to the appended output once. The state is
    therefore bounded by the dates within the lateness allowance, not by the whole history.
    """

    types = prepared_types(device_lines)

    def step(batch: DataFrame, store: VersionedStore, batch_id: int) -> None:
        rows = reading_records(batch, keep=("file", "line_no", "landed"), with_day=True).where(F.col("day").isNotNull())
        rows = rows.drop("value_text").persist()  # each line is parsed once
        prior = store.read("progress", PROGRESS_SCHEMA)
        per_landing = materialize(rows.groupBy("landed").agg(F.max("day").alias("max_day")))
        flagged = mark_late(rows, per_landing, prior.agg(F.max("max_day")).first()[0], allowed_days)
        valid = flagged.where(F.col("value").isNotNull())
        kept = join_types(valid.where(~F.col("late")).select("did", "date", "value"), types, "")
        partial = kept.groupBy("date", "type").agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"))
        sums = store.read("open", OPEN_SCHEMA).unionByName(partial).groupBy("date", "type").agg(
            F.sum("readings").alias("readings"), F.sum("total").alias("total")
        )
        late_now = valid.where(F.col("late")).select("file", "line_no", "landed", "did", "date", "value")
        progress = prior.unionByName(per_landing.select("max_day")).agg(F.max("max_day").alias("max_day"))
        new_max = progress.first()["max_day"]
        sums = sums.persist()
        if new_max is None:
            passed = F.lit(False)
        else:
            passed = F.to_date("date") < F.date_sub(F.lit(new_max), allowed_days)
        emit_now = sums.where(passed).select(
            "date", "type", "readings", (F.col("total") / F.col("readings")).alias("avg_value")
        )
        store.commit(
            batch_id,
            replace={"open": sums.where(~passed), "progress": progress},
            append={"emitted": emit_now, "late_rows": late_now},
        )
        sums.unpersist()
        rows.unpersist()

    return step


def run_daily_means(spark: SparkSession, landing_dir: str, device_lines: DataFrame, state_dir: str,
                    checkpoint_dir: str, files_per_trigger: int | None = None, allowed_days: int = 3) -> VersionedStore:
    """Process every landed file and return the job's state."""
    store = VersionedStore(spark, state_dir)
    stream = landing_stream(spark, landing_dir, files_per_trigger)
    run_batches(stream, store, checkpoint_dir, daily_means_step(device_lines, allowed_days))
    return store


def daily_means(store: VersionedStore) -> DataFrame:
    """All (date, type) means so far, emitted or still open."""
    still_open = store.read("open", OPEN_SCHEMA).select(
        "date", "type", "readings", (F.col("total") / F.col("readings")).alias("avg_value")
    )
    return emitted_means(store).unionByName(still_open)


def emitted_means(store: VersionedStore) -> DataFrame:
    """The (date, type) means emitted once their date passed the watermark."""
    return store.read_appended("emitted", EMITTED_SCHEMA)


def late_rows(store: VersionedStore) -> DataFrame:
    """The readings left out of the means so far because they came too late."""
    return store.read_appended("late_rows", LATE_SCHEMA)


def late_counts(store: VersionedStore) -> DataFrame:
    """Late rows so far, per landing day and reading date."""
    return late_rows(store).groupBy(F.to_date("landed").alias("landed_day"), "date").agg(
        F.count(F.lit(1)).alias("late")
    )
