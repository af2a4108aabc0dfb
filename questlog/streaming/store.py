"""Keyed state tables for incremental jobs: Parquet partitioned by a hash bucket of the key.

A merge touches only the buckets of the keys that changed: it reads those
buckets, combines them with the changes, and writes them as a new version, so
the cost of a micro-batch follows the batch, not the table. A small manifest,
written last, makes the new buckets current. Stored files are never replaced:
a job stopped at any point leaves the table as it was before the merge. Every
merge rule here is idempotent (latest-wins or replace), so a micro-batch
replayed after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.sources.warehouse import new_version, read_manifests

BUCKET = "_bucket"
PLACEHOLDER = "_placeholder"
DEFAULT_BUCKETS = 64
MANIFEST = "version string, bucket int"


def bucket_of(keys: list[str], n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


def latest_per_key(keys: list[str], order: str = "fetched_at") -> Callable[[DataFrame], DataFrame]:
    """Merge rule: keep the row with the greatest ``order`` per key (copies are equal)."""
    def combine(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
        return rows.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
    return combine


class BucketedTable:
    """A table of rows keyed by ``keys``, stored under ``path`` by hash bucket of ``bucket_keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, bucket_keys: list[str],
                 n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket_keys = bucket_keys
        self.n_buckets = n_buckets

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(PLACEHOLDER, T.BooleanType()),
                                                         T.StructField(BUCKET, T.IntegerType())])

    def _read_stored(self, buckets: list[int] | None = None) -> DataFrame:
        """The newest version of every bucket, or of the given ones."""
        manifests = read_manifests(self.spark, f"{self.path}/manifests", MANIFEST)
        if buckets is not None:
            manifests = manifests.filter(F.col("bucket").isin(buckets))
        current = manifests.groupBy("bucket").agg(F.max("version").alias("version")).collect()  # a row per bucket
        if not current:
            return self.spark.createDataFrame([], self._stored_schema())
        paths = [f"{self.path}/data/version={r['version']}/{BUCKET}={r['bucket']}" for r in current]
        return self.spark.read.schema(self._stored_schema()).option("basePath", f"{self.path}/data").parquet(*paths)

    def read(self) -> DataFrame:
        """The table's rows (placeholders of emptied buckets removed)."""
        return (self._read_stored().filter(~F.coalesce(F.col(PLACEHOLDER), F.lit(False)))
                .select(*[f.name for f in self.schema.fields]))

    def touched_buckets(self, keys: DataFrame) -> list[int]:
        """Bucket ids of the given key rows (at most ``n_buckets`` values reach the driver)."""
        rows = keys.select(bucket_of(self.bucket_keys, self.n_buckets).alias("b")).distinct().collect()
        return sorted(r["b"] for r in rows)

    def rewrite_buckets(self, buckets: list[int], rows_for: Callable[[list[int]], DataFrame]) -> None:
        """Replace the given buckets with ``rows_for(buckets)``; an emptied bucket keeps a placeholder."""
        if not buckets:
            return
        fresh = rows_for(buckets).select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        fresh = (fresh.withColumn(PLACEHOLDER, F.lit(False))
                 .withColumn(BUCKET, bucket_of(self.bucket_keys, self.n_buckets)))
        markers = self.spark.createDataFrame([(b,) for b in buckets], "b int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            F.lit(True).alias(PLACEHOLDER), F.col("b").alias(BUCKET))
        version = new_version()
        (fresh.unionByName(markers).repartition(BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{self.path}/data/version={version}"))
        self._publish(version, buckets)

    def _publish(self, version: str, buckets: list[int]) -> None:
        """Make the written buckets current."""
        manifest = self.spark.createDataFrame([(version, b) for b in buckets], MANIFEST)
        manifest.coalesce(1).write.json(f"{self.path}/manifests/{version}")

    def stored_buckets(self, buckets: list[int]) -> DataFrame:
        """Current rows of the given buckets; no other bucket is read."""
        return (self._read_stored(buckets).filter(~F.coalesce(F.col(PLACEHOLDER), F.lit(False)))
                .select(*[f.name for f in self.schema.fields]))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``changes`` into the table with ``combine`` applied to old and new rows of touched buckets."""
        changes = changes.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).checkpoint()
        buckets = self.touched_buckets(changes)
        self.rewrite_buckets(buckets, lambda bs: combine(self.stored_buckets(bs).unionByName(changes)))
