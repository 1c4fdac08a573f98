"""Row-multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return str(v)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert that ``df`` and ``sql`` give the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    cols = columns or s_cols
    assert set(cols) <= set(d_cols), f"SQL result lacks columns {set(cols) - set(d_cols)}"
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    got = Counter(tuple(canon(r[i]) for i in si) for r in s_rows)
    want = Counter(tuple(canon(r[i]) for i in di) for r in d_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(got.values())
