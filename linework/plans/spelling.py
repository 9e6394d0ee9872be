"""Department names that are probably one department spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.plans.salary import SALARY_SQL_PREFIX, counted_lines
from linework.session import materialize

# Pairs of department names that are equal but for case, accents and signs, or one letter apart.
DEPT_SPELLING_SPLITS_SQL = SALARY_SQL_PREFIX + r"""
, names AS (
  SELECT dname, CAST(SUM(salary) AS BIGINT) AS total, regexp_replace(strip_accents(lower(dname)), '[^\p{L}\p{N}]', '', 'g') AS k
  FROM counted GROUP BY dname
)
SELECT a.dname, b.dname AS other_dname, a.total AS total_salary, b.total AS other_total_salary
FROM names a JOIN names b ON a.dname < b.dname
WHERE (a.k = b.k AND a.k <> '') OR (
  levenshtein(a.k, b.k) = 1 AND regexp_replace(a.k, '\p{L}', '', 'g') = regexp_replace(b.k, '\p{L}', '', 'g')
  AND length(regexp_replace(a.k, '\P{L}', '', 'g')) >= 5 AND length(regexp_replace(b.k, '\P{L}', '', 'g')) >= 5)
"""


def plain_spelling(names: pd.Series) -> pd.Series:
    """Letters and digits only, in lower case and without accents."""
    apart = (unicodedata.normalize("NFD", name.lower()) for name in names)
    return pd.Series(["".join(c for c in name if c.isalnum()) for name in apart], dtype=object)


def dept_spelling_splits(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """One row per pair of names of the salary report that may mean one department, with the total of each.

    Names match if they are the same letters and digits, or if both have five letters or more and adding, dropping
    or changing one letter makes them so. Names are compared only where they share a spelling with at most one
    letter left out, never all with all.
    """
    totals = materialize(counted_lines(emp_lines, dept_lines).groupBy("dname").agg(F.sum("salary").alias("total")))
    plain = F.pandas_udf(plain_spelling, "string")
    names = materialize(totals.select("dname", "total", plain("dname").alias("plain")))
    places = F.sequence(F.lit(1), F.length("plain"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain"))))
    spelled = names.where("plain <> ''").select("*", F.explode(F.array_distinct(F.concat(F.array("plain"), shorter))).alias("shared"))
    other = spelled.select(*[F.col(c).alias(f"other_{c}") for c in ("dname", "total", "plain")], "shared")
    pairs = spelled.join(other, "shared").where("dname < other_dname").drop("shared").distinct()
    letters = lambda name: F.length(F.regexp_replace(name, r"\P{L}", ""))
    rest = lambda name: F.regexp_replace(name, r"\p{L}", "")
    one_letter = ((F.levenshtein("plain", "other_plain") == 1) & (rest("plain") == rest("other_plain"))
                  & (letters("plain") >= 5) & (letters("other_plain") >= 5))
    return pairs.where((F.col("plain") == F.col("other_plain")) | one_letter).select(
        "dname", "other_dname", F.col("total").alias("total_salary"), F.col("other_total").alias("other_total_salary"))
