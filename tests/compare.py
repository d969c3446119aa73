"""Helpers comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


class DuckResult:
    """Rows and column names of a DuckDB statement, values as Python objects (NULL is None)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duck(data_dir: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return ("seq", tuple(_norm(x) for x in v.values()))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.to_pydatetime().replace(tzinfo=None))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("bool", v)
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9))
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, int) or (hasattr(v, "dtype") and "int" in str(v.dtype)):
        return ("num", round(float(v), 9))
    return ("v", v)


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, want: DuckResult, ordered: bool = False) -> None:
    columns = spark_df.columns
    assert want.columns == list(columns), (want.columns, columns)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in want.rows]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
