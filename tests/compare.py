"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["txn_history", "txn_holdout", "score_requests", "model_scores", "tuning_grid"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6) + 0.0)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (2, round(float(v), 6) + 0.0)
    return (6, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _close(x, y) -> bool:
    if x[0] != y[0]:
        return False
    if x[0] == 2:
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9) or abs(x[1] - y[1]) <= 1.5e-6
    if x[0] == 5:
        return len(x[1]) == len(y[1]) and all(_close(a, b) for a, b in zip(x[1], y[1]))
    return x == y


def diff_rows(spark_df, sf_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the first difference.

    Rows are sorted on values rounded to six places, then compared with a
    tolerance, so that summation order cannot make equal results differ.
    """
    names, expected = duckdb_rows(sf_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != names:
        return f"columns differ: {spark_df.columns} vs {names}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got_rows]
        b = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalise(got_rows), normalise(expected)
    if len(a) != len(b):
        return f"row count {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None
