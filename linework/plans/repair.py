"""Return quarantined readings with an oddly spelled date to the clean readings, under their true day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.records import reading_records
from linework.plans.quality import QUALITY_SQL_PREFIX
from linework.sources.partitioned import READING_DAY_COLUMNS, write_by_day

# Readable spellings besides YYYY-MM-DD; the groups are year, month and day in the order given.
SPELLINGS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),  # 2025-3-7
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", (3, 2, 1)),  # 07/03/2025 is 7 March
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T[0-9]{2}:[0-9]{2}$", (1, 2, 3)),  # 2025-03-07T09:30
]

# Deliveries of repaired rows in the day table are named with this in front.
REPAIRED = "repaired-dates"

# Readings held back for their date, with the day it names if it can be read (DuckDB SQL).
ODD_DATE_REPAIR_SQL = QUALITY_SQL_PREFIX + r"""
SELECT r.file, r.line_no, r.landed, CAST(regexp_extract(r.line, '^(\S*)', 1) AS INTEGER) AS did, r.d AS date,
       CAST(r.v AS DOUBLE) AS value,
       CAST(CASE WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(d, '%Y-%m-%d')
                 WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d, '%d/%m/%Y')
                 WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') THEN try_strptime(d[:10], '%Y-%m-%d')
            END AS DATE) AS day
FROM rall r WHERE n >= 3 AND ok_value AND d <> '\N' AND r.day IS NULL
"""


def spelled_day(date: Column) -> Column:
    """The real day that ``date`` names in one of the readable spellings, else null."""

    def read(pattern: str, groups: tuple[int, int, int]) -> Column:
        year, month, day = (F.regexp_extract(date, pattern, g) for g in groups)
        return F.when(date.rlike(pattern), F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")).try_cast("date"))

    return F.coalesce(*(read(pattern, groups) for pattern, groups in SPELLINGS))


def repair_odd_dates(quarantined: DataFrame, table_path: str, remaining_path: str, delivery: str = "all") -> DataFrame:
    """Add the readable ones of the ``quarantined`` rows to the day table, and store the rest as still quarantined.

    ``quarantined`` holds file, line_no, landed, line and reason. Repaired rows form a delivery of their own in
    the table at ``table_path``, so running the same ``delivery`` again replaces them. Everything else goes to
    the new folder ``remaining_path`` unchanged. Returns all rows held back for their date; ``day`` is null if unreadable.
    """
    odd = quarantined.where(F.col("reason") == "odd_date")
    dated = reading_records(odd, keep=("file", "line_no", "landed")).withColumn("day", spelled_day(F.col("date")))
    write_by_day(dated.where(F.col("day").isNotNull()).select(*READING_DAY_COLUMNS), table_path, f"{REPAIRED}-{delivery}")
    parsed = reading_records(odd, keep=tuple(quarantined.columns)).select(*quarantined.columns, "date")
    unreadable = parsed.where(spelled_day(F.col("date")).isNull()).drop("date")
    others = quarantined.where(F.col("reason") != "odd_date")
    others.unionByName(unreadable).write.parquet(remaining_path)
    return dated.select("file", "line_no", "landed", "did", "date", "value", "day")
