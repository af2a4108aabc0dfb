"""From raw documents to training tokens: keep, deduplicate, mix and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import byte_bpe, exact_dedup, language_id, mixing, near_duplicates
from questlog.llm.storage import read, staged


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose language can't be told."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicate texts."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their weights."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and whether they decode to its text."""
    return (byte_bpe.tokenize(docs, extra_columns=("source", "text"))
            .select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
                    (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes")))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir))
    return docs
