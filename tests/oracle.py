"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, tuple, np.ndarray)):
            return ("map",) + tuple(sorted(zip((_norm(k, digits) for k in v["key"]),
                                               (_norm(x, digits) for x in v["value"])), key=str))
        if set(v) == {"key", "value"}:
            return (_norm(v["key"], digits), _norm(v["value"], digits))
        if all(not isinstance(x, (dict, list, tuple, np.ndarray)) for x in v.values()) and \
                not (set(v) <= {"key", "value"}):
            return ("map",) + tuple(sorted(((_norm(k, digits), _norm(x, digits)) for k, x in v.items()), key=str))
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [_norm(x, digits) for x in v]
        if items and all(type(x) is tuple and len(x) == 2 and x[:1] != ("map",) for x in items) and \
                not isinstance(v, np.ndarray) and isinstance(v, list) and all(type(x) is tuple for x in v):
            return ("map",) + tuple(sorted(items, key=str))
        return tuple(items)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if isinstance(x, (int, float, str)) else str(x))
                                           for x in r))


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, digits), rows(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=10 ** -digits * 2), (ra, rb)
            elif hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, str):
                assert str(x)[:10] == str(y)[:10], (ra, rb)
            else:
                assert x == y, (ra, rb)
