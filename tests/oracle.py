"""Compare a Spark result with DuckDB running reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ledger", "score_requests", "model_runs", "holdout_scores", "variable_definitions")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, int):
        return round(float(v), digits) + 0.0
    return v


def rows_equal(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows (rounded doubles)."""
    names, duck_rows = duck(data_dir, sql)
    assert names == spark_df.columns, (names, spark_df.columns)
    got = spark_df.collect()

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a = sorted((tuple(_norm(x, digits) for x in r) for r in got), key=key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=key)
    assert len(a) == len(b), (len(a), len(b))
    bad = []
    for x, y in zip(a, b):
        if x != y:
            ok = True
            for u, w in zip(x, y):
                if isinstance(u, float) and isinstance(w, float):
                    if not math.isclose(u, w, rel_tol=rel, abs_tol=10 ** -digits):
                        ok = False
                elif u != w:
                    ok = False
            if not ok:
                bad.append((x, y))
    assert not bad, bad[:5]
