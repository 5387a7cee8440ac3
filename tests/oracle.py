"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    import numpy as np

    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_pandas(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT:
                vals.append(None)
                continue
            try:
                if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist") and pd.isna(v):
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return out


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same(spark_df, sql: str, tables_dir: str):
    columns = spark_df.columns
    expected = duckdb_result(sql, tables_dir)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(rows_of_spark(spark_df), key=sort_key)
    want = sorted(rows_of_pandas(expected, columns), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
    return len(got)
