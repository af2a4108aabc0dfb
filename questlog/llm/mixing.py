"""Mixing sources to target weights.

The words of each source are summed, each source gets a target, and the ratio
of the two is its repetition rate. A document is emitted floor(rate) times,
plus one more time with the fraction as probability, decided by a hash of the
document and a seed, so a rerun gives the same mix.

Defined results for odd input: a NULL text has no words, a NULL source is a
source of its own, and a source without words is emitted never. Rows that are
equal in doc_id, source and text share one draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.storage import broadcast_if_small, read, staged

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of the corpus, and how often a source may be repeated at most.
SHARE, MOST_REPEATS = 1.5, 2.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, weight): words per source; weights go round in order of the names, NULL last."""
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.element_at(cycle, (number % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add `target`: the words each source gives to the mix.

    The mix has `share` times all words, dealt by weight. No source gives more
    than `most_repeats` times its words; what is over goes to the others by
    weight. So target = least(cap, level * weight), with one level for all:
    with sources in the order in which they reach their cap, the highest of the
    levels left after each cap. There is one row per source, so one window
    over all of them is small.
    """
    capped = sources.withColumn("cap", F.col("source_size") * most_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share
    return (capped.withColumn("total", total)
            .withColumn("level", (F.col("total") - before) / weight_left)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def with_copies(docs: DataFrame, source_targets: DataFrame, seed: int = 0) -> DataFrame:
    """`docs` with `mix_size`, `mix_source_size`, `mix_target` and `mix_copies`, how often the mix takes the row."""
    rates = source_targets.select(F.col("source").alias("_source"), F.col("source_size").alias("mix_source_size"),
                                  F.col("target").alias("mix_target"))
    joined = docs.join(broadcast_if_small(rates), docs["source"].eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["source"], docs["text"]), 11) / float(2**53)
    return (joined.withColumn("mix_copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int"))
            .withColumn("mix_size", word_count(docs["text"])))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of the mix, with the columns of `docs`; a row taken twice is there twice."""
    counted = with_copies(docs, staged(targets(weighted_sources(docs))), seed)
    return (counted.filter("mix_copies > 0")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(*docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the weights of their sources and report what each document gives."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    counted = with_copies(docs, staged(targets(weighted_sources(docs))))
    return counted.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
                          "source", F.col("mix_copies").alias("copies"))
