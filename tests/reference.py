"""Comparing a Spark result with DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "statuses",
    "topic_records",
    "crawl_criteria",
    "timeline_pages",
    "store_cells",
    "exported_docs",
    "search_requests",
    "tracked_phrases",
    "documents",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(norm(v) for v in r) for r in d_rows)
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:3]}"
    )
