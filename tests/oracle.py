"""Compare a Spark result with a reference query run in DuckDB."""

import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        table = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    # Lists may hold nulls, which don't compare.
    return tuple((v is None, str(type(v)), repr(v) if isinstance(v, list) else v if v is not None else 0) for v in row)


def assert_same_rows(df, folder: str, sql: str, tol: float = 1e-6):
    """Same multiset of rows (columns by name), doubles equal within ``tol``."""
    cols, expected = duck(folder, sql)
    got_df = df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    exp = [tuple(r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got_s = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_s = sorted((tuple(_norm(v) for v in r) for r in exp), key=_key)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"{c}: {g} != {e}"
            else:
                assert a == b, f"{c}: {g} != {e}"
