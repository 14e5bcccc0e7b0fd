"""Helpers to compare a Spark query with reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb

TABLES = [
    "song_lines", "census_lines", "sparse_lines", "vector_lines",
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows, duck_rows, key):
    """Same keys and, per key, every column close; returns a list of differences."""
    s = {tuple(r[k] for k in key): r for r in spark_rows}
    d = {tuple(r[k] for k in key): r for r in duck_rows}
    problems = []
    if set(s) != set(d):
        problems.append(("keys", sorted(set(s) - set(d))[:5], sorted(set(d) - set(s))[:5]))
    for k in set(s) & set(d):
        for col, v in d[k].items():
            if not close(s[k][col], v):
                problems.append((k, col, s[k][col], v))
    return problems[:10]
