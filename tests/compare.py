"""Result comparison helpers: Spark output against an independent engine."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["src_nation", "src_customer", "src_orders", "src_lineitem", "replay_lines",
          "result_log", "app_payments", "partner_payments", "route_rows"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]


def _key(row):
    def one(v):
        if v is None:
            return (0, 0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, 0, round(float(v), 4))
        return (1, 1, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None,
                     ordered: bool = False):
    columns = list(columns or expected.columns)
    assert list(actual.columns) == columns or set(columns) <= set(actual.columns), (
        f"columns {list(actual.columns)} vs {columns}")
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows vs expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {x} != expected {y}"


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
