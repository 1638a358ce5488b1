"""Bag comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["bronze_hosts", "bronze_listings", "bronze_bookings", "feed_lines", "control_entries"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def cell(v):
    """One comparable form per value: ints for integral numbers, ISO text for
    dates and times, None for every kind of missing value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(cell(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(cell(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return [tuple(cell(x) for x in r) for r in rel.fetchall()]


def same_bag(df, con, sql: str) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows as a bag (order ignored)."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    ka, kb = sorted(map(repr, a)), sorted(map(repr, b))
    if ka == kb:
        return True, f"{len(a)} rows"
    sa, sb = set(ka), set(kb)
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; only spark {sorted(sa - sb)[:3]}; "
                   f"only sql {sorted(sb - sa)[:3]}")
