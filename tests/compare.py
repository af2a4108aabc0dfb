"""Helpers for comparing a Spark result with reference rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["raw_owned", "raw_wishlist", "raw_achievements", "raw_store_pages", "raw_played",
          "raw_trophies", "raw_catalog", "websites", "ratings"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e = Counter(tuple(norm(v) for v in r) for r in expected)
    a = Counter(tuple(norm(v) for v in r) for r in actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    if not missing and not extra:
        return ""
    return (f"{sum((e - a).values())} expected rows missing, {sum((a - e).values())} unexpected rows\n"
            f"missing: {missing}\nunexpected: {extra}")
