"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["sites", "capacities", "volume_lines", "scenario_rules", "kb_changes", "doc_vectors", "questions"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def spark_rows(df):
    rows = []
    for r in df.collect():
        rows.append(tuple(_py(x) for x in r))
    return df.columns, rows


def _py(x):
    if hasattr(x, "asDict"):
        return tuple(_py(v) for v in x)
    if isinstance(x, list):
        return [_py(v) for v in x]
    return x


def assert_same(df, root: str, sql: str, digits: int = 9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in s_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in d_rows), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
    return len(a)
