"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quote_lines", "price_history", "forecast_runs", "forecasts")


def duckdb_result(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return [_normal(x) for x in v]
    if isinstance(v, list):
        return [_normal(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def _dates(v):
    import datetime as dt

    if isinstance(v, dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
        return v.date()
    return v


def records(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for row in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_dates(_normal(v)) for v in row))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, table_dir: str, sql: str, key: list[str] | None = None, rel: float = 1e-9):
    got = spark_df.toPandas()
    want = duckdb_result(table_dir, sql)
    columns = list(got.columns)
    assert columns == list(want.columns), (columns, list(want.columns))
    g = records(got, columns)
    w = records(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
    return len(g)
