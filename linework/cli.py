"""Command line: run a report over text files or line tables and write it as a text report.

    spark-submit linework/cli.py salary --emp EMP_FILES --dept DEPT_FILE --out OUT
    spark-submit linework/cli.py undated-totals --devices DEVICE_FILE --readings READING_FILES --out OUT
    spark-submit linework/cli.py daily-means --devices DEVICE_FILE --readings READING_FILES --out OUT
    python -m linework salary --tables DATA_DIR --out OUT --replace

Inputs are raw delimited text files (globs and folders allowed), or with ``--tables`` a folder
of Parquet line tables. The output folder is refused if it exists, unless ``--replace`` is given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from linework.plans import devices, salary
from linework.session import build_session
from linework.sources import tables
from linework.sources.report import write_report
from linework.sources.text import read_single_file_lines, read_text_lines


def _salary_inputs(spark: SparkSession, args) -> tuple[DataFrame, DataFrame]:
    if args.tables:
        return tables.emp_file(spark, args.tables), tables.dept_file(spark, args.tables)
    # Employee lines are only summed, so they need no line numbers; the list needs them.
    return read_text_lines(spark, args.emp, numbered=False), read_single_file_lines(spark, args.dept)


def _device_inputs(spark: SparkSession, args) -> tuple[DataFrame, DataFrame]:
    if args.tables:
        return tables.device_file(spark, args.tables), tables.reading_file(spark, args.tables)
    readings = read_text_lines(spark, args.readings, with_landed=True, numbered=False)
    return read_single_file_lines(spark, args.devices), readings


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linework", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=["salary", "undated-totals", "daily-means"])
    parser.add_argument("--tables", help="folder of Parquet line tables instead of text files")
    parser.add_argument("--emp", help="employee export files")
    parser.add_argument("--dept", help="department list file")
    parser.add_argument("--devices", help="device registry file")
    parser.add_argument("--readings", help="reading files")
    parser.add_argument("--out", required=True, help="output folder for the text report")
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    parser.add_argument("--single-file", action="store_true", help="write the report as one part file")
    parser.add_argument("--skip-short-lines", action="store_true",
                        help="salary: skip employee lines with fewer than four fields instead of failing")
    return parser


def check(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    """Reject argument combinations a report cannot run with, before Spark starts."""
    if args.tables:
        return
    if args.report == "salary" and not (args.emp and args.dept):
        parser.error("salary needs --tables or both --emp and --dept")
    if args.report != "salary" and not (args.devices and args.readings):
        parser.error(f"{args.report} needs --tables or both --devices and --readings")


def run(spark: SparkSession, argv: list[str]) -> str:
    parser = build_parser()
    args = parser.parse_args(argv)
    check(parser, args)
    if args.report == "salary":
        report = salary.dept_salary_total(*_salary_inputs(spark, args), fail_on_short=not args.skip_short_lines)
    else:
        device_lines, reading_lines = _device_inputs(spark, args)
        build = devices.undated_total_by_type if args.report == "undated-totals" else devices.daily_avg_by_type
        report = build(device_lines, reading_lines)
    write_report(report, args.out, mode="overwrite" if args.replace else "errorifexists",
                 single_file=args.single_file)
    return args.out


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    parser = build_parser()
    check(parser, parser.parse_args(argv))
    spark = build_session("linework")
    try:
        run(spark, argv)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
