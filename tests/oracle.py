"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    columns, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = [tuple(normalise(v) for v in row) for row in df.collect()]
    want = [tuple(normalise(v) for v in row) for row in expected]
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (len(got), len(want))
