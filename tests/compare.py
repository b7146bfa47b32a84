"""Compare a Spark frame with a DuckDB query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.functions.columns import interval_to_micros


# Folder holding sf0.001, sf0.01 and sf0.1 table folders; required, no default.
TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(TEST_DATA_DIR, sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000) if v.microsecond == 0 else (
            int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond)
    if isinstance(v, dt.timedelta):
        return (v.days * 86400 + v.seconds) * 1_000_000 + v.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != v.to_integral_value() else str(int(v))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DayTimeIntervalType):
            c = interval_to_micros(c)
        cols.append(c.alias(f.name))
    rows = df.select(*cols).collect()
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def assert_same(df: DataFrame, sql: str, tables_dir: str, name: str = "") -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, f"{name}: columns differ: {s_cols} vs {d_cols}"
    only_s, only_d = s_rows - d_rows, d_rows - s_rows
    assert not only_s and not only_d, (
        f"{name}: {sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:2]}; "
        f"{sum(only_d.values())} only in SQL, e.g. {list(only_d)[:2]}")
