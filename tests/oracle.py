"""Compare a Spark result with reference SQL run on DuckDB over the same files."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _scalar(x):
    if hasattr(x, "item") and not hasattr(x, "__len__"):
        return x.item()
    return x


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _scalar(a), _scalar(b)
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a_list = list(a.tolist() if hasattr(a, "tolist") else a)
        b_list = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a_list) == len(b_list) and all(_same(x, y, rel, abs_tol) for x, y in zip(a_list, b_list))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                 abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if keys:
        a = actual.sort_values(keys, na_position="last").reset_index(drop=True)
        e = expected.sort_values(keys, na_position="last").reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    bad = []
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            if not _same(x, y, rel, abs_tol):
                bad.append((col, i, {k: a.loc[i, k] for k in keys}, x, y))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
