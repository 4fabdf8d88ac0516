"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

from procurisk.reference_sql import reference_sql


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
            out.append((1, str(int(v))))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns) -> list:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]
    return sorted(rows, key=_key)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-6):
    got_pd = spark_df.toPandas()
    cols = list(got_pd.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got, exp = rows_of(got_pd, cols), rows_of(expected, cols)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (c, g, e)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, e)
            else:
                if hasattr(a, "date") and not hasattr(b, "date"):
                    a = a.date()
                assert a == b, (c, g, e)


def assert_matches_sql(spark_df, name: str, tables_dir: str):
    assert_same(spark_df, duckdb_frame(reference_sql(name), tables_dir))
