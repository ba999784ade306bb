"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["log_messages", "log_lines", "window_stats", "registry_writes", "set_writes",
          "detector_profiles"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    proj = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            proj.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            proj.append(f"CAST({q} - DATE '1970-01-01' AS INTEGER) AS {q}")
        else:
            proj.append(q)
    rows = con.sql(f"SELECT {', '.join(proj)} FROM ({sql}) AS q").fetchall()
    return names, [tuple(_norm(x) for x in r) for r in rows]


def assert_same(df: DataFrame, con, sql: str) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    key = repr
    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    if got_s != exp_s:
        extra = [r for r in got_s if r not in set(exp_s)][:5]
        missing = [r for r in exp_s if r not in set(got_s)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
