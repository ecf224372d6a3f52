"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "products", "product_updates", "transactions", "transaction_updates", "course_contents",
    "students", "progresses", "progress_phases", "hr_staff", "salary_grid", "feed_pages",
    "telecom_users",
]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rtol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, folder: str, key: list[str], rtol: float = 1e-6) -> None:
    """Same columns, same row count, and equal rows when both sides are sorted by ``key``."""
    got = spark_df.toPandas()
    want = duck(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)

    def sort_key(r):
        out = []
        for x in r:
            if x is None:
                out.append((1, 0, 0.0, ""))
            elif isinstance(x, (int, float)) and not isinstance(x, bool):
                out.append((0, 0, float(x), ""))
            else:
                out.append((0, 1, 0.0, str(x)))
        return tuple(out)

    idx = [cols.index(k) for k in key]
    g = sorted(rows(got, cols), key=lambda r: sort_key([r[i] for i in idx]))
    w = sorted(rows(want, cols), key=lambda r: sort_key([r[i] for i in idx]))
    bad = [(a, b) for a, b in zip(g, w) if not all(_same(x, y, rtol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
