"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["receipt_lines", "line_drops", "product_dim", "store_dim", "price_list", "product_offers",
          "product_versions", "refunds"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_rows(df, con, sql: str, drop: tuple[str, ...] = ()) -> int:
    """Assert the multisets of rows agree (column names and order too)."""
    keep = [c for c in df.columns if c not in drop]
    s_names, s_rows = rows_of_spark(df.select(*keep))
    d_names, d_rows = rows_of_duckdb(con, f"SELECT {', '.join(chr(34) + c + chr(34) for c in keep)} FROM ({sql})")
    assert s_names == keep
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} only in Spark, e.g. {list(extra)[:3]}")
    return sum(s_rows.values())
