"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("forum_comments", "forum_submissions", "dump_lines", "recommend_requests")


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, bool):
        return v
    return v


def normalise(rows, columns):
    return Counter(tuple(_norm(r[c]) if isinstance(r, dict) else _norm(r[i])
                         for i, c in enumerate(columns)) for r in rows)


def compare(spark_df, sql: str, base: str) -> tuple[bool, str]:
    """Multiset comparison of a Spark result and the SQL over the same tables."""
    cols, expected = duckdb_rows(sql, base)
    got_rows = [r.asDict() for r in spark_df.select(*cols).collect()]
    got = normalise([tuple(r[c] for c in cols) for r in got_rows], cols)
    exp = normalise(expected, cols)
    if got == exp:
        return True, f"{sum(got.values())} rows match"
    missing = exp - got
    extra = got - exp
    return False, (f"columns {cols}: {sum(exp.values())} expected, {sum(got.values())} got; "
                   f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
