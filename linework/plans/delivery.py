"""Checks of delivered text files before they are imported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.fields import WHITESPACE
from linework.operators.clean import cast_lenient_double, filter_min_fields, project_trimmed_fields
from linework.operators.lookup import join_left_outer
from linework.sources.importing import delivered_name
from linework.sources.text import scan_comma_records, scan_lookup_table, scan_whitespace_records


def checked(records: DataFrame, known: DataFrame, source: str, root: str, fields: dict[str, int], least: int,
            same_key: Column) -> DataFrame:
    """Counts per file: lines, and of those with ``least`` fields the ones with a bad number or an unknown key."""
    lines = records.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    full = project_trimmed_fields(filter_min_fields(records, least), fields, keep=["file"]).withColumn("key", same_key)
    full = cast_lenient_double(full, "amount", into="number")
    # One row per file and key meets the list, however often a file repeats a key.
    keys = full.groupBy("file", "key").agg(
        F.count(F.lit(1)).alias("full_lines"), F.count_if((F.col("amount") != "") & F.col("number").isNull()).alias("bad_numbers"))
    keys = join_left_outer(keys, known.select("key", F.lit(True).alias("known")), "key")
    counts = keys.groupBy("file").agg(
        F.sum("full_lines").alias("full_lines"), F.sum("bad_numbers").alias("bad_numbers"),
        F.sum(F.when(F.col("known").isNull(), F.col("full_lines"))).alias("unknown_keys"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    # A file that was sent again has another path, but the same name.
    return lines.join(counts, "file", "left").groupBy(delivered_name(root).alias("file")).agg(
        F.sum("lines").alias("lines"), (F.sum("lines") - total("full_lines")).alias("short_lines"),
        total("bad_numbers").alias("bad_numbers"), total("unknown_keys").alias("unknown_keys")).select(
        F.lit(source).alias("source"), "file", "lines", "short_lines", "bad_numbers", "unknown_keys")


def delivery_check(spark: SparkSession, dept: str, emp: str, devices: str, readings: str) -> DataFrame:
    """One row per employee export and reading file of a delivery of text files, to refuse broken ones early.

    short_lines have too few fields for their kind (four and three); of the others bad_numbers have a salary or
    value that is not a number, and unknown_keys a department or device that its list does not hold. Files are
    read once, without numbering their lines; a file without lines gives no row.
    """
    departments = scan_lookup_table(spark, dept, 1, 2)
    registered = scan_lookup_table(spark, devices, 1, 2, delimiter=WHITESPACE, keep="last")
    # Device ids are numbers: 007 is 7.
    number = F.col("key").try_cast("int").cast("string")
    return checked(scan_comma_records(spark, emp, numbered=False), departments, "emp", emp,
                   {"amount": 3, "key": 4}, 4, F.col("key")).unionByName(
        checked(scan_whitespace_records(spark, readings, numbered=False),
                registered.select(number.alias("key")).distinct(), "reading", readings,
                {"amount": 3, "key": 1}, 3, number))
