"""The text report sink and its reader.

A report is written as plain text lines, fields joined by tabs, with no header or quoting: an
empty string leaves nothing between two tabs. The sorted DataFrame is written as is, so part
files follow the global order. Reading back restores each line's 1-based position from the
file name, the split's start offset and the row order within the split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.order import with_position

WRITE_MODES = ("errorifexists", "overwrite")


def report_line(columns: Sequence[str]) -> Column:
    """Fields as text joined by tabs; nulls become empty fields instead of being skipped."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_report(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a sorted report as text lines. ``errorifexists`` refuses an existing folder,
    ``overwrite`` replaces it; a rerun over the same input writes the same lines.

    ``single_file`` writes one part file: the sorted partitions are concatenated in order, so
    the file keeps the report's order. Use it for reports small enough for one task.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    lines = df.select(report_line(df.columns).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a report folder with its 1-based position: (pos, line)."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    positioned = with_position(raw, [("_file", "asc"), ("_start", "asc"), ("_row", "asc")])
    return positioned.select("pos", "line")


def read_report(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """A report folder back as typed columns with ``pos``.

    Fields are split on tabs; the first field takes any tabs beyond the expected count, so a
    text key is never split. Values are cast strictly to the declared types.
    """
    lines = read_report_lines(spark, path)
    n = len(schema)
    tail = "\t".join(["([^\t]*)"] * (n - 1))
    pattern = f"^(.*)\t{tail}$" if n > 1 else "^(.*)$"
    cols = [F.col("pos")]
    for i, (name, type_name) in enumerate(schema, start=1):
        text = F.regexp_extract("line", pattern, i)
        cols.append((text if type_name == "string" else text.cast(type_name)).alias(name))
    return lines.select(*cols)
