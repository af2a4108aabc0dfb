"""Writing small landed tables for tests (all content in them is made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from questlog.sources.schemas import PLAIN_SCHEMAS, RAW_SCHEMAS

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def js(value) -> str:
    return json.dumps(value)


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every landed and plain table to ``folder``; tables not given are written empty."""
    for name, schema in {**RAW_SCHEMAS, **PLAIN_SCHEMAS}.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
