"""Compare a Spark DataFrame with a DuckDB statement over the same line tables."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import duckdb

LINE_TABLES = ("dept_file", "emp_file", "device_file", "reading_file")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def _split(row):
    """Non-float parts (compared exactly) and float parts (compared with a tolerance)."""
    exact, approx = [], []
    for v in row:
        (approx if isinstance(v, float) else exact).append(_plain(v))
    return tuple(exact), tuple(approx)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _floats_key(fl):
    return tuple((v is None, 0.0 if v is None else v) for v in fl)


def same_rows(got, expected, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality, exact on non-float values and within ``rel`` on floats."""
    groups_g, groups_e = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        groups_g[k].append(f)
    for r in expected:
        k, f = _split(r)
        groups_e[k].append(f)
    if groups_g.keys() != groups_e.keys():
        missing = [k for k in groups_e if k not in groups_g][:5]
        extra = [k for k in groups_g if k not in groups_e][:5]
        return False, f"missing {missing} extra {extra}"
    for k, fg in groups_g.items():
        fe = groups_e[k]
        if len(fg) != len(fe):
            return False, f"count differs for {k}: {len(fg)} vs {len(fe)}"
        for a, b in zip(sorted(fg, key=_floats_key), sorted(fe, key=_floats_key)):
            if not all(_close(x, y, rel) for x, y in zip(a, b)):
                return False, f"values differ for {k}: {a} vs {b}"
    return True, ""


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """The DataFrame's rows equal the SQL's rows (as a multiset, or in order); returns the count."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if ordered:
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            ok, msg = same_rows([g], [e], rel)
            assert ok, f"order or value differs: {g} vs {e}"
    ok, msg = same_rows(got, expected, rel)
    assert ok, msg
    return len(got)
