"""The chance that a device sends nothing in the coming week."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.records import reading_records
from linework.session import materialize

#: Devices heard in so many days before the date are forecast; how often they usually send comes from a longer time.
HEARD_DAYS = 28
HISTORY_DAYS = 84
WEEK = 7
#: How many devices' worth of the wider group's share is mixed into a narrower group's.
PRIOR = 5


def device_silence_forecast(reading_lines: DataFrame, as_of: datetime.date | None = None,
                            past_weeks: int = 4) -> DataFrame:
    """Per device heard in the four weeks before ``as_of``: the chance that no reading of it is dated in the seven
    days from there on (``p_silent``), and whether none is (``silent``).

    Readings count by their date, whatever their value; undated ones and dates that are no real day don't. ``as_of``
    defaults to six days before the last date, which tests the forecast on the newest full week.

    The forecast only uses rows that landed before ``as_of``. It compares each device with devices that sent about as
    often, and were last active as many weeks ago, at ``past_weeks`` earlier weekly dates, and takes the share of
    those that then fell silent. The newest week is left out there, as some of its readings have yet to land. Small
    groups lean on the share of all devices that sent about as often, and these on the share of all.
    """
    dated = reading_records(reading_lines, keep=("landed",), with_day=True).where("day IS NOT NULL")
    days = materialize(dated.groupBy("did", "day").agg(F.min("landed").alias("known_from")))
    if as_of is None:
        last = days.agg(F.max("day")).first()[0]
        if last is None:
            return days.sparkSession.createDataFrame([], "did INT, p_silent DOUBLE, silent BOOLEAN")
        as_of = last - datetime.timedelta(days=WEEK - 1)
    start = F.lit(as_of.isoformat()).cast("date")
    dates = F.array(start, *[F.date_sub(start, WEEK * week) for week in range(2, past_weeks + 2)])
    near = F.filter(dates, lambda d: F.col("day").between(F.date_sub(d, HISTORY_DAYS), F.date_add(d, WEEK - 1)))
    before, known = F.col("day") < F.col("date"), F.col("known_from") < F.col("date").cast("timestamp_ntz")
    # At earlier dates, a week's outcome is what was known of it by ``as_of``.
    outcome = ~before & ((F.col("date") == start) | (F.col("known_from") < start.cast("timestamp_ntz")))
    past_day = F.when(before & known, F.col("day"))
    # Two weeks more than the device is known: a new one that has sent daily so far may not go on like that.
    often = F.round(20 * F.count(past_day) / (F.datediff("date", F.min(past_day)) + 2 * WEEK)).cast("int")
    seen = days.withColumn("date", F.explode(near)).groupBy("did", "date").agg(
        often.alias("often"), F.datediff("date", F.max(past_day)).alias("days_ago"),
        F.coalesce(F.bool_or(~before & known), F.lit(False)).alias("announced"),
        (F.count_if(outcome) == 0).alias("silent"),
    )
    seen = materialize(seen.where(F.col("days_ago") <= HEARD_DAYS).withColumn("weeks_ago", F.expr(f"days_ago div {WEEK}")))
    past = seen.where((F.col("date") < start) & ~F.col("announced"))
    # ``often`` is 20 at most and ``weeks_ago`` 4, so this table stays tiny.
    groups = materialize(past.groupBy("often", "weeks_ago").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if("silent").alias("silent")))

    def share(prior: Column, table: str) -> Column:
        count = lambda name: F.coalesce(F.col(f"{table}.{name}"), F.lit(0))
        return (count("silent") + PRIOR * prior) / (count("devices") + PRIOR)

    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    every = groups.agg(total("devices"), total("silent"))
    similar = groups.groupBy("often").agg(total("devices"), total("silent"))
    now = seen.where(F.col("date") == start).alias("now")
    joined = (now.crossJoin(F.broadcast(every.alias("every")))
              .join(F.broadcast(similar.alias("similar")), F.col("now.often") == F.col("similar.often"), "left")
              .join(F.broadcast(groups.alias("alike")), (F.col("now.often") == F.col("alike.often"))
                    & (F.col("now.weeks_ago") == F.col("alike.weeks_ago")), "left"))
    chance = share(share(share(F.lit(0.5), "every"), "similar"), "alike")
    return joined.select("did", F.when(F.col("now.announced"), 0.0).otherwise(chance).alias("p_silent"), "now.silent")
