"""Raw delimited text files as line tables.

``spark.read.text`` yields lines without their numbers. A first scan counts the lines of each split of a file;
the table of splits has one row per split and is joined to a second scan with a measured broadcast, so the
text itself is never stored or shuffled. Lines end with LF or CR LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import comma_fields, field, split_fields, trim_controls, whitespace_fields
from linework.operators.lookup import sized_broadcast
from linework.operators.records import split_lines
from linework.session import materialize


#: Largest table of splits that is broadcast: a row per split is small beside its text, which would be shuffled instead.
SPLITS_LIMIT = 256 << 20


def landing_time() -> Column:
    """When a ``file`` landed: the time in a folder named ``landed=...`` on its path, else when it was last ``_changed``."""
    named = F.regexp_extract(F.try_url_decode("file"), r"/landed=([^/]+)/", 1)
    # Names of folders escape some characters themselves, and the path escapes them once more.
    return F.coalesce(F.try_url_decode(named).try_cast("timestamp_ntz"), F.col("_changed").cast("timestamp_ntz"))


def read_text_lines(spark: SparkSession, paths: str | list[str], with_landed: bool = False,
                    numbered: bool = True, name: Column | None = None) -> DataFrame:
    """Lines of text files, subfolders included, as (file, line_no, [landed,] line); line_no is 1-based per file.

    Numbering reads the files twice. Jobs that never use line positions (sums over employee or reading files) pass
    ``numbered=False`` and get a null ``line_no`` from a single scan. A file that changes between the two
    scans fails the job. ``name`` makes another name of the path in ``file``.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n")
    path, changed = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("_changed")
    line = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")).alias("line")
    named = [(F.col("file") if name is None else name).alias("_name"), *([landing_time().alias("landed")] if with_landed else [])]
    columns = [F.col("_name").alias("file"), "line_no", *(["landed"] if with_landed else []), "line"]
    if not numbered:
        return raw.select(path, changed, line).select(*named, F.lit(None).cast("bigint").alias("line_no"), "line").select(*columns)
    place = [F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row")]
    splits = materialize(raw.select(path, changed, *place).groupBy("file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.max("_changed").alias("_changed")))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # Names and times are read from the path once per split, not for each line.
    offsets = materialize(splits.select("file", "_start", "_first", "_n", *named, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    found = raw.select(path, line, *place).join(sized_broadcast(offsets, SPLITS_LIMIT), ["file", "_start"], "left")
    within = F.col("_row") - F.col("_first")
    line_no = F.when((within >= 0) & (within < F.col("_n")), F.col("_offset") + within + 1).otherwise(
        F.raise_error(F.concat(F.lit("changed while being read: "), "file")).cast("bigint"))
    return found.withColumn("line_no", line_no).select(*columns)


def read_single_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of a one-file table such as the department list or the registry: (line_no, line)."""
    return read_text_lines(spark, paths).select("line_no", "line")


def scan_lookup_table(spark: SparkSession, paths: str | list[str], key_pos: int, value_pos: int,
                      delimiter: str = ",", min_fields: int = 3, keep: str = "first") -> DataFrame:
    """A side file as a trimmed (seq, key, value) dimension, one row per key.

    Lines are split on ``delimiter`` (a regular expression) with trailing empty fields dropped;
    lines with fewer than ``min_fields`` fields are skipped. ``keep`` picks the first or last
    line per key in file order; ``seq`` is that line's position (file, line number).
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    lines = read_text_lines(spark, paths)
    parts = lines.select("file", "line_no", split_fields("line", delimiter).alias("_f")).where(
        F.size("_f") >= min_fields
    )
    rows = parts.select(
        F.struct("file", "line_no").alias("seq"),
        trim_controls(field(F.col("_f"), key_pos)).alias("key"),
        trim_controls(field(F.col("_f"), value_pos)).alias("value"),
    )
    pick = F.min_by if keep == "first" else F.max_by
    return rows.groupBy("key").agg(pick(F.struct("seq", "value"), "seq").alias("_w")).select(
        F.col("_w.seq").alias("seq"), "key", F.col("_w.value").alias("value")
    )


def scan_comma_records(spark: SparkSession, paths: str | list[str], numbered: bool = True) -> DataFrame:
    """Comma-separated text files as (file, line_no, fields); quotes are ordinary characters and
    trailing empty fields are dropped. Without ``numbered``, ``line_no`` is null and files are read once."""
    return split_lines(read_text_lines(spark, paths, numbered=numbered), ["file", "line_no"], comma_fields("line"))


def scan_whitespace_records(spark: SparkSession, paths: str | list[str], with_landed: bool = False,
                            numbered: bool = True) -> DataFrame:
    """Text files split on runs of whitespace as (file, line_no, [landed,] fields). Without ``numbered``,
    ``line_no`` is null and files are read once."""
    lines = read_text_lines(spark, paths, with_landed=with_landed, numbered=numbered)
    return split_lines(lines, ["file", "line_no", *(["landed"] if with_landed else [])], whitespace_fields("line"))
