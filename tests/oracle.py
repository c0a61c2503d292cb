"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("flight_records", "flight_csv_lines", "scheduled_flights", "scored_flights",
          "model_slots", "forest_nodes")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("n", round(f, digits))
    if isinstance(v, (list, tuple)):
        if all(type(x) is float for x in v):
            return ("f",) + tuple("nan" if x != x else round(x, digits) for x in v)
        return ("l",) + tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", str(ts))
    if hasattr(v, "asDict"):
        return ("r",) + tuple(_norm(x, digits) for x in v)
    return ("s", str(v))


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def assert_matches(df, tables_dir: str, sql: str, digits: int = 9) -> None:
    """Same columns, same number of rows and the same rows in any order
    (floats compared to ``digits`` decimals)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols
    assert len(got) == len(expected)
    a, b = normalized(got, digits), normalized(expected, digits)
    only_spark, only_sql = a - b, b - a
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows differ, e.g. spark={next(iter(only_spark), None)} "
        f"sql={next(iter(only_sql), None)}")
