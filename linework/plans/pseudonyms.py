"""Employee exports for analysts, without names and employee numbers."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions import trim_controls
from linework.functions.fields import INTEGER_PATTERN
from linework.operators.lookup import join_left_outer
from linework.operators.records import departments, emp_records


def payroll_without_names(emp_lines: DataFrame, dept_lines: DataFrame, key: bytes) -> DataFrame:
    """One row per employee line: person, dname (null if the department is not listed), salary (null if no integer).

    ``person`` is a keyed digest (HMAC-SHA-256) of the trimmed employee number: the same key gives the same persons in
    every export, and without it nobody can find a person, not even by trying all numbers. The key travels inside
    the function that the tasks run, so no plan, log or output shows it. Lines without a number share a person.
    """
    if len(key) < 16:
        raise ValueError("the key must have 16 bytes or more")

    @F.pandas_udf("string")
    def person(numbers: pd.Series) -> pd.Series:
        return pd.Series([hmac.digest(key, number.encode(), "sha256").hex() for number in numbers], dtype=object)

    salary = trim_controls(F.col("sal"))
    whole = F.when(salary.rlike(INTEGER_PATTERN), salary.try_cast("bigint"))
    rows = emp_records(emp_lines).select(
        person(F.coalesce(trim_controls(F.col("empno")), F.lit(""))).alias("person"), "deptno", whole.alias("salary"))
    return join_left_outer(rows, departments(dept_lines).select("deptno", "dname"), "deptno").select("person", "dname", "salary")
