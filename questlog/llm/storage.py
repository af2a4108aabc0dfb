"""Reading a table of the corpus, and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a counted table may be broadcast.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, kind: str) -> str:
    """A new path in the session's `spark.checkpoint.dir`."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{folder.rstrip('/')}/{kind}-{uuid.uuid4()}"


def staged(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it from there.

    Later steps then read it instead of computing it again, also after an
    executor is lost.
    """
    path = shared_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcasting when it has at most `rows` rows; else Spark joins by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
