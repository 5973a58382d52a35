"""Helpers to compare a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("taxi_trips", "taxi_zones", "zone_forecasts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())


def assert_same(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    cols, want = duck_rows(con, sql, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"missing {missing}; extra {extra}")
