"""Salary reports: employee export lines enriched with the department list.

A line *counts* when its trimmed department number equals a department on the list (as text,
so ``010`` is not ``10``) and its salary field is not exactly empty. The salary is typed after
the lookup, so a non-integer salary fails the job only on a counted line.

The department list is small and is broadcast after its size is measured; employee lines never
shuffle by department, so a department holding a third of all lines costs nothing extra. All
sums are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions import trim_controls
from linework.operators.aggregate import agg_sum_long
from linework.operators.clean import cast_strict_integer, filter_nonempty
from linework.operators.lookup import join_broadcast_inner, join_left_outer, sized_broadcast
from linework.operators.order import sort_key_asc
from linework.operators.records import departments, dept_records, emp_records
from linework.session import materialize

# DuckDB SQL over the raw line tables: departments and employee lines parsed by the same rules
# as the DataFrame code (split, drop trailing empty fields, trim U+0000-U+0020). The checks below
# append one statement each to this prefix.
SALARY_SQL_PREFIX = r"""
WITH dept_split AS (
  SELECT line_no, regexp_replace(line, ',+$', '') AS s FROM dept_file
), dept AS (
  SELECT line_no,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS deptno,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dname,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS loc,
         len(f) AS n_fields
  FROM (SELECT line_no, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS f
        FROM dept_split)
  WHERE len(f) >= 3
), lookup AS (
  SELECT deptno, min_by(dname, line_no) AS dname, min_by(loc, line_no) AS loc, min(line_no) AS line_no
  FROM dept GROUP BY deptno
), emp AS (
  SELECT file, line_no, line, f[1] AS empno, f[2] AS ename, f[3] AS sal,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS deptno, len(f) AS n_fields
  FROM (SELECT file, line_no, line,
               CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
        FROM emp_file)
), counted AS (
  SELECT e.file, e.line_no, e.empno, e.ename, l.deptno, l.dname, l.loc,
         CAST(regexp_replace(e.sal, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS salary
  FROM emp e JOIN lookup l ON e.deptno = l.deptno
  WHERE e.sal <> ''
)
"""

# Headcount and salaries per department name, from each employee's last line.
CURRENT_PAYROLL_BY_DEPT_SQL = SALARY_SQL_PREFIX + r"""
, latest AS (
  SELECT arg_max(sal, (file, line_no)) AS sal, arg_max(deptno, (file, line_no)) AS deptno
  FROM (SELECT file, line_no, COALESCE(sal, '') AS sal, COALESCE(deptno, '-') AS deptno,
               regexp_replace(empno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS empno
        FROM emp WHERE empno IS NOT NULL)
  GROUP BY empno
)
SELECT l.dname, COUNT(*) AS employees,
       CAST(SUM(CAST(regexp_replace(e.sal, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT)) AS BIGINT) AS total_salary
FROM latest e JOIN lookup l ON e.deptno = l.deptno WHERE e.sal <> '' GROUP BY l.dname
"""

# Total salary per department name, by name.
DEPT_SALARY_TOTAL_SQL = SALARY_SQL_PREFIX + """
SELECT dname, CAST(SUM(salary) AS BIGINT) AS total_salary FROM counted GROUP BY dname ORDER BY dname
"""

# The salary report as read back from its text lines, with 1-based positions.
SALARY_REPORT_LINES_SQL = SALARY_SQL_PREFIX + """
SELECT ROW_NUMBER() OVER (ORDER BY dname) AS pos, dname, CAST(SUM(salary) AS BIGINT) AS total_salary
FROM counted GROUP BY dname
"""

# Total and line count per department number.
SALARY_TOTAL_BY_DEPTNO_SQL = SALARY_SQL_PREFIX + """
SELECT deptno, dname, CAST(SUM(salary) AS BIGINT) AS total_salary, COUNT(*) AS lines
FROM counted GROUP BY deptno, dname
"""

# Count, total, extremes and mean salary per department name.
DEPT_SALARY_STATS_SQL = SALARY_SQL_PREFIX + """
SELECT dname, COUNT(*) AS lines, CAST(SUM(salary) AS BIGINT) AS total_salary,
       MIN(salary) AS min_salary, MAX(salary) AS max_salary, SUM(salary) / COUNT(*) AS avg_salary
FROM counted GROUP BY dname
"""

# The three highest salaries per department name.
TOP_EARNERS_BY_DEPT_SQL = SALARY_SQL_PREFIX + """
SELECT dname, CAST(rank AS INTEGER) AS rank, empno, ename, salary, file, line_no FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dname ORDER BY salary DESC, file, line_no) AS rank
  FROM counted) WHERE rank <= 3
"""

# Each department name's share of the grand total.
SALARY_SHARE_BY_DEPT_SQL = SALARY_SQL_PREFIX + """
SELECT dname, CAST(SUM(salary) AS BIGINT) AS total_salary,
       SUM(salary) / (SELECT SUM(salary) FROM counted) AS share
FROM counted GROUP BY dname
"""

# Totals by location and name with location subtotals and a grand total.
SALARY_BY_LOCATION_SQL = SALARY_SQL_PREFIX + """
SELECT loc, dname, CAST(SUM(salary) AS BIGINT) AS total_salary, COUNT(*) AS lines
FROM counted GROUP BY ROLLUP (loc, dname)
"""

# The department lookup: first valid line per number.
DEPT_LOOKUP_SQL = SALARY_SQL_PREFIX + """
SELECT deptno, dname, line_no FROM lookup
"""

# Employee lines not counted, with the reason.
EMP_QUARANTINE_SQL = SALARY_SQL_PREFIX + """
SELECT e.file, e.line_no, e.line,
       CASE WHEN l.deptno IS NULL THEN 'unknown_dept' ELSE 'no_salary' END AS reason
FROM emp e LEFT JOIN lookup l ON e.deptno = l.deptno
WHERE l.deptno IS NULL OR e.sal = ''
"""

# Department numbers used by employee lines but not on the list.
EMP_ORPHAN_DEPTS_SQL = SALARY_SQL_PREFIX + """
SELECT deptno, COUNT(*) AS lines FROM emp
WHERE deptno IS NULL OR deptno NOT IN (SELECT deptno FROM lookup)
GROUP BY deptno
"""

# Departments no counted line refers to.
DEPT_WITHOUT_STAFF_SQL = SALARY_SQL_PREFIX + """
SELECT deptno, dname FROM lookup WHERE deptno NOT IN (SELECT deptno FROM counted)
"""

# Names held by several department numbers.
DEPT_NAME_COLLISIONS_SQL = SALARY_SQL_PREFIX + """
SELECT dname, list_sort(list(deptno)) AS deptnos, COUNT(*) AS n FROM lookup GROUP BY dname HAVING COUNT(*) >= 2
"""

# Department numbers on several valid lines, with the kept name and all names in line order.
DEPT_KEY_CONFLICTS_SQL = SALARY_SQL_PREFIX + """
SELECT deptno, min_by(dname, line_no) AS kept, list(dname ORDER BY line_no) AS names, COUNT(*) AS lines
FROM dept GROUP BY deptno HAVING COUNT(*) >= 2
"""

# Every parsed department line.
DEPT_RECORDS_SQL = SALARY_SQL_PREFIX + """
SELECT line_no, deptno, dname, loc, CAST(n_fields AS INTEGER) AS n_fields FROM dept
"""

# Every parsed employee line.
EMP_RECORDS_SQL = SALARY_SQL_PREFIX + """
SELECT file, line_no, empno, ename, sal, deptno, CAST(n_fields AS INTEGER) AS n_fields FROM emp
"""

# Employee lines delivered more than once.
EMP_DUPLICATE_LINES_SQL = """
SELECT line, COUNT(*) AS copies, min_by(file, (file, line_no)) AS first_file,
       min_by(line_no, (file, line_no)) AS first_line_no
FROM emp_file GROUP BY line HAVING COUNT(*) >= 2
"""


def with_departments(emp: DataFrame, dept_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed employee lines that have a salary and a listed department: deptno, dname, loc, salary, ``keep``."""
    depts = departments(dept_lines).select("deptno", "dname", "loc")
    joined = join_broadcast_inner(filter_nonempty(emp, "sal").select("deptno", "sal", *keep), depts, "deptno")
    counted = joined.select("deptno", "dname", "loc", *keep, F.col("sal").alias("salary"))
    return cast_strict_integer(counted, "salary", "bigint")


def counted_lines(emp_lines: DataFrame, dept_lines: DataFrame, keep: tuple[str, ...] = (),
                  fail_on_short: bool = False) -> DataFrame:
    """Employee lines the salary report counts: deptno, dname, loc, salary and ``keep`` columns.

    By default a line with fewer than four fields matches no department. ``fail_on_short``
    makes such a line fail the job instead, for exports where it signals a broken file.
    """
    emp = emp_records(emp_lines)
    if fail_on_short:
        emp = emp.withColumnRenamed("n_fields", "fields_count").where(
            F.when(F.col("fields_count") >= 4, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("employee line has fewer than 4 fields: "), F.col("file"),
                                       F.lit(":"), F.col("line_no").cast("string"))).cast("boolean")
            )
        )
    return with_departments(emp, dept_lines, keep)


def current_payroll_by_dept(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Employees and their salaries per department name, each employee counted once.

    Only an employee's last line (by file name, then line number) speaks for them: if it names no listed
    department or no salary, the employee counts nowhere. Lines without any field belong to nobody.
    """
    lines = emp_records(emp_lines).withColumn("empno", trim_controls(F.col("empno"))).where(F.col("empno").isNotNull())
    latest = lines.groupBy("empno").agg(
        F.max_by(F.struct("sal", "deptno"), F.struct("file", "line_no")).alias("last")
    ).select("last.*")
    return with_departments(latest, dept_lines).groupBy("dname").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("total_salary")
    )


def dept_salary_total(emp_lines: DataFrame, dept_lines: DataFrame, fail_on_short: bool = True) -> DataFrame:
    """Total salary per department name, by name ascending. Numbers sharing a name merge.

    An employee line with fewer than four fields signals a broken export and fails the report, unless
    ``fail_on_short`` is false; then it matches no department.
    """
    counted = counted_lines(emp_lines, dept_lines, fail_on_short=fail_on_short)
    return sort_key_asc(agg_sum_long(counted, ["dname"], "salary", "total_salary"), "dname")


def salary_total_by_deptno(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Total and counted lines per department number; numbers sharing a name stay apart."""
    counted = counted_lines(emp_lines, dept_lines)
    return counted.groupBy("deptno", "dname").agg(
        F.sum("salary").alias("total_salary"),
        F.count(F.lit(1)).alias("lines"),
    )


def dept_salary_stats(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Per department name: lines, total, smallest, largest and mean salary."""
    counted = counted_lines(emp_lines, dept_lines)
    return counted.groupBy("dname").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("salary").alias("total_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).withColumn("avg_salary", F.col("total_salary").cast("double") / F.col("lines"))


def top_earners_by_dept(emp_lines: DataFrame, dept_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest counted salaries per department name, ties broken by file and line.

    Spark keeps only the top ``k`` per name in each task before the shuffle, so a large
    department never moves more than ``k`` rows per task. A repeated line is its own candidate.
    """
    counted = counted_lines(emp_lines, dept_lines, keep=("file", "line_no", "empno", "ename"))
    order = Window.partitionBy("dname").orderBy(F.desc("salary"), F.asc("file"), F.asc("line_no"))
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "dname", F.col("rank").cast("int").alias("rank"), "empno", "ename", "salary", "file", "line_no"
    )


def salary_share_by_dept(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Each department name's total and its share of the grand total over all counted lines.

    The per-name totals are stored once; the grand total is read from them as one number.
    """
    per_name = materialize(
        counted_lines(emp_lines, dept_lines).groupBy("dname").agg(F.sum("salary").alias("total_salary"))
    )
    grand = per_name.agg(F.sum("total_salary")).first()[0]
    share = F.col("total_salary").cast("double") / F.lit(float(grand) if grand else None).cast("double")
    return per_name.select("dname", "total_salary", share.alias("share"))


def salary_by_location(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Totals per (location, name), per location, and overall.

    Lines are summed per (location, name) first; only those few sums are expanded for the rollup.
    """
    finest = counted_lines(emp_lines, dept_lines).groupBy("loc", "dname").agg(
        F.sum("salary").alias("total_salary"), F.count(F.lit(1)).alias("lines")
    )
    return finest.rollup("loc", "dname").agg(
        F.sum("total_salary").alias("total_salary"), F.sum("lines").alias("lines")
    )


def dept_lookup(dept_lines: DataFrame) -> DataFrame:
    """One current name per department number: the first valid line wins."""
    return departments(dept_lines).select("deptno", "dname", "line_no")


def emp_quarantine(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Employee lines the report does not count, with the reason: unknown_dept or no_salary."""
    emp = emp_records(emp_lines, keep_line=True).select("file", "line_no", "line", "sal", "deptno")
    depts = departments(dept_lines).select("deptno", F.lit(True).alias("_known"))
    checked = join_left_outer(emp, depts, "deptno")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_dept")).when(F.col("sal") == "", F.lit("no_salary"))
    return checked.select("file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def emp_orphan_depts(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Department numbers used by employee lines but missing from the list, with line counts."""
    used = emp_records(emp_lines).groupBy("deptno").agg(F.count(F.lit(1)).alias("lines"))
    known = departments(dept_lines).select("deptno")
    return used.join(sized_broadcast(known), "deptno", "left_anti")


def dept_without_staff(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Departments on the list that no counted employee line refers to."""
    staffed = filter_nonempty(emp_records(emp_lines), "sal").select("deptno").distinct()
    depts = departments(dept_lines).select("deptno", "dname")
    return depts.join(staffed, "deptno", "left_anti")


def dept_name_collisions(dept_lines: DataFrame) -> DataFrame:
    """Names held by two or more department numbers, with those numbers sorted as text."""
    depts = departments(dept_lines)
    return (
        depts.groupBy("dname")
        .agg(F.sort_array(F.collect_list("deptno")).alias("deptnos"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def dept_key_conflicts(dept_lines: DataFrame) -> DataFrame:
    """Numbers on two or more valid lines: the kept (first) name and all names in line order."""
    recs = dept_records(dept_lines)
    grouped = recs.groupBy("deptno").agg(
        F.min_by("dname", "line_no").alias("kept"),
        F.sort_array(F.collect_list(F.struct("line_no", "dname"))).alias("_seen"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.where(F.col("lines") >= 2).select(
        "deptno", "kept", F.transform("_seen", lambda s: s["dname"]).alias("names"), "lines"
    )


def dept_records_table(dept_lines: DataFrame) -> DataFrame:
    """Every department line with three or more fields, parsed and trimmed."""
    return dept_records(dept_lines)


def emp_records_table(emp_lines: DataFrame) -> DataFrame:
    """Every employee line split into positional fields, repeats kept."""
    return emp_records(emp_lines)


def emp_duplicate_lines(emp_lines: DataFrame) -> DataFrame:
    """Line texts delivered two or more times, with the earliest position by (file, line_no)."""
    first = F.min(F.struct("file", "line_no"))
    return (
        emp_lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
        .where(F.col("copies") >= 2)
        .select("line", "copies", F.col("_first.file").alias("first_file"),
                F.col("_first.line_no").alias("first_line_no"))
    )
