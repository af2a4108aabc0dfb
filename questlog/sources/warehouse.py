"""A versioned table store on plain Parquet folders.

A write never touches the files readers use: each commit writes its tables
under a fresh version folder, and only then writes a small manifest naming
that version and its tables. Readers take, per table, the newest version
whose manifest exists. A job that stops half-way leaves folders without a
manifest, which no reader ever sees, so the previous tables stay readable
and unchanged; several tables committed together always appear together.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_PARALLEL_WRITES = 4

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Set it when the session is built; on a cluster it must be shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; give the session a shared folder for job state")
    return root.rstrip("/")


def default_warehouse_root(spark: SparkSession) -> str:
    """``questlog.warehouse.dir`` if set, else a folder under ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("questlog.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/questlog"


def stored_tables_root(spark: SparkSession, tables_dir: str, root: str | None = None) -> str:
    """Where the tables built from one folder of landed tables are stored: each folder has stored tables of its own."""
    landed = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return root or f"{default_warehouse_root(spark)}/{landed}"


def read_manifests(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All manifests under ``folder``; none only if nothing was ever written there.

    Any other error is raised: taking an unreadable table for an empty one
    would let the next write replace its rows.
    """
    try:
        return spark.read.schema(schema).json(f"{folder}/*/")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Warehouse:
    """Stored tables under ``root``, replaced only by complete, committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_path(self, version: str, name: str) -> str:
        return f"{self.root}/tables/{version}/{name}"

    def commit(self, tables: dict[str, DataFrame], count: tuple[str, ...] = ()) -> tuple[str, dict[str, int]]:
        """Write all tables under one new version, then publish it.

        Returns the version and the row counts of the tables named in
        ``count`` (read back from the written files); other tables are
        recorded without a count.
        """
        version = new_version()
        counts = self.write(version, tables, count)
        self.publish(version, counts)
        return version, {name: counts[name] for name in tables}

    def write(self, version: str, tables: dict[str, DataFrame], count: tuple[str, ...] = ()) -> dict[str, int | None]:
        """Write tables under a version that no reader sees until it is published."""

        def write(item: tuple[str, DataFrame]) -> tuple[str, int | None]:
            name, df = item
            df.write.mode("errorifexists").parquet(self._table_path(version, name))
            return name, (self.spark.read.parquet(self._table_path(version, name)).count() if name in count else None)

        # Independent tables are written by concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=min(len(tables), MAX_PARALLEL_WRITES) or 1) as pool:
            return dict(pool.map(write, tables.items()))

    def publish(self, version: str, counts: dict[str, int | None]) -> None:
        """Make the written tables of a version current, all at once."""
        manifest = self.spark.createDataFrame(
            [(version, name, n) for name, n in counts.items()], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/manifests/{version}")

    def manifests(self) -> DataFrame:
        return read_manifests(self.spark, f"{self.root}/manifests", MANIFEST_SCHEMA)

    def current_version(self, name: str) -> str | None:
        row = (self.manifests().filter(F.col("table_name") == name)
               .agg(F.max("version").alias("v")).first())
        return row["v"] if row else None

    def newest_version(self, names: list[str]) -> str | None:
        """The newest version that holds all of these tables, so that they fit together."""
        found = (self.manifests().filter(F.col("table_name").isin(names)).groupBy("version")
                 .agg(F.count_distinct("table_name").alias("n")).filter(F.col("n") == len(names)))
        return found.agg(F.max("version")).first()[0]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The table as of ``version``, or its newest committed version."""
        version = version or self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of table {name} under {self.root}")
        return self.spark.read.parquet(self._table_path(version, name))
