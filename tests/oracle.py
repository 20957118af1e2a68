"""Run the SQL statement of a job on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    out = con.execute(sql).fetchall()
    con.close()
    return [tuple(_plain(v) for v in r) for r in out]


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_spark_plain(v) for v in r) for r in df.collect()]


def _spark_plain(v):
    from pyspark.sql import Row
    if isinstance(v, Row):
        return tuple(_spark_plain(x) for x in v)
    if isinstance(v, list):
        return [_spark_plain(x) for x in v]
    return v
