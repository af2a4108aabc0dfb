"""Sharding by extendible hashing.

A directory is indexed by the leading bits of each document's hash. It starts
with as many bits as the total size asks for; only buckets above the byte
limit are split on one more bit, until every shard fits. Only (hash, bytes)
pairs are grouped while the directory grows; texts move once, when the shards
are written.

Defined results for odd input: a NULL text has no bytes; NULL ids hash like
any value; an empty table has no shards. A single document above the limit
gets a shard of its own with `fits` false. Rows equal in doc_id and text have
one hash and stay together.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.llm.storage import broadcast_if_small, read, shared_path, staged

#: Bytes of text in a shard at most.
MAX_BYTES = 64 * 1024 * 1024


def _prefix(depth: int) -> Column:
    """The first `depth` bits of `hash` as a number."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))


def directory(keyed: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """(depth, prefix, shard_bytes, fits): the buckets of the directory for rows of (hash, bytes)."""
    items = staged(keyed.groupBy("hash").agg(F.sum("bytes").alias("bytes")))
    alone = items.filter(F.col("bytes") > max_bytes).select(
        F.lit(64).alias("depth"), F.col("hash").alias("prefix"), F.col("bytes").alias("shard_bytes"),
        F.lit(False).alias("fits"))
    pending = items.filter(F.col("bytes") <= max_bytes)
    total = pending.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total, 1) / max_bytes)))
    found = [alone]
    while True:
        sums = staged(pending.groupBy(_prefix(depth).alias("prefix")).agg(F.sum("bytes").alias("shard_bytes")))
        found.append(sums.filter(F.col("shard_bytes") <= max_bytes).select(
            F.lit(depth).alias("depth"), "prefix", "shard_bytes", F.lit(True).alias("fits")))
        oversized = sums.filter(F.col("shard_bytes") > max_bytes).select("prefix")
        if oversized.isEmpty():
            return staged(reduce(DataFrame.unionByName, found))
        pending = (pending.withColumn("prefix", _prefix(depth))
                   .join(broadcast_if_small(oversized), "prefix", "left_semi").drop("prefix"))
        depth += 1


def assign(keyed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add depth, shard (the bucket's bits as text), shard_bytes and fits to rows with a `hash`."""
    depths = sorted(row[0] for row in buckets.select("depth").distinct().collect())  # 65 values at most
    if not depths:
        return keyed.select("*", F.lit(0).alias("depth"), F.lit("").alias("shard"),
                            F.lit(0).cast("long").alias("shard_bytes"), F.lit(True).alias("fits"))
    places = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths])
    bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    # A document with a shard of its own also has a hash that begins like those of another shard.
    alone = buckets.filter(F.col("depth") == 64).select(F.col("prefix").alias("hash"), F.lit(True).alias("_alone"))
    return (keyed.join(broadcast_if_small(alone), "hash", "left").select("*", F.inline(places))
            .filter((F.col("depth") == 64) == F.coalesce("_alone", F.lit(False)))
            .join(broadcast_if_small(buckets), ["depth", "prefix"])
            .withColumn("shard", F.when(F.col("depth") > 0, bits).otherwise("")).drop("prefix", "_alone"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Write `docs` as Parquet, one folder per shard, and return the written rows with their shard as last column.

    That column is `shard`, the shard's bits behind an `s`; if `docs` has a
    column of this name, underscores are put in front until it is new.
    """
    name, taken = "shard", {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    buckets = directory(_keyed(docs), max_bytes)
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("hash"))
    (assign(marked, buckets).select("row.*", F.concat(F.lit("s"), "shard").alias(name))
     .repartition(max(1, buckets.count()), name).write.partitionBy(name).parquet(path))
    written = T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())])
    return docs.sparkSession.read.schema(written).parquet(path)


def described(shards: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """doc_id, shard, depth, bytes, shard_bytes and fits of every row that `write_shards` has written."""
    rows = shards.select("doc_id", F.expr(f"substring(`{shards.columns[-1]}`, 2)").alias("shard"),
                         F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    sums = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return rows.join(sums, "shard").select("doc_id", "shard", F.length("shard").alias("depth"), "bytes", "shard_bytes",
                                           (F.col("shard_bytes") <= max_bytes).alias("fits"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document into a shard of at most 64 MiB of text, and report from the written files who is where."""
    return described(write_shards(read(spark, tables_dir, "documents"), shared_path(spark, "shards")))
