"""Compare a Spark DataFrame with the same result computed by DuckDB SQL.

The SQL runs over the Parquet tables of a folder registered as views under
their table names.  Rows are compared as multisets; doubles are compared
to a relative tolerance, timestamps as UTC instants.
"""

from __future__ import annotations

import datetime
import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

PLANS = Path(__file__).resolve().parent.parent / "tagatlas" / "plans"


def sql_for(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ("ts", ts.tz_convert("UTC").value // 1000)
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return ("num", float(value))
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    return ("str", str(value))


def rows_of(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    return sorted([tuple(_norm(r[i]) for i in idx) for r in rows], key=repr)


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    rows = sdf.select(*columns).collect()
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=repr)


def assert_same(sdf, folder: str, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or sdf.columns
    names, rows = duckdb_result(folder, sql)
    assert names == list(sdf.columns), (names, sdf.columns)
    got = spark_rows(sdf, columns)
    want = rows_of(names, rows, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            assert _close(g, w), f"first difference: spark {g} vs sql {w}"


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == "num" and y[0] == "num" and math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-12):
            continue
        return False
    return True
