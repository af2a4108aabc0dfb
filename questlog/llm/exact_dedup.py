"""Exact deduplication by content-defined chunk recipes.

A text is cut into chunks at places its content decides, each chunk gets an
identifier, and a text becomes its recipe: the ordered list of identifiers.
Equal texts have equal recipes, so only recipes (8 bytes per chunk) are
grouped and joined; a long text's bytes move once, chunk by chunk, to verify
that every identifier stands for one content.

Defined results for odd input: a NULL text counts as empty; rows that repeat a
doc_id with the same text share one decision; a NULL doc_id is never the one
that stays unless all ids of its group are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.rows import drop_rows, with_text_hash
from questlog.llm.storage import read, staged

#: White space that is not already one single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: At least 1,024 characters, up to a word end after a vowel and before b, c or d; 4,096 at most.
_CHUNK = r"(?s).{1024,4096}?(?<=[aeiou]\x20)(?=[b-dB-D])|.{1,4096}"


def normalized(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def chunks(text: Column) -> Column:
    """The text cut into chunks; joined in order they are the text."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def fingerprints_verified(docs: DataFrame) -> bool:
    """Whether each 64-bit chunk fingerprint of the corpus stands for one content, compared byte by byte."""
    pieces = docs.select(F.explode(chunks(normalized(F.col("text")))).alias("chunk"))
    contents = (pieces.groupBy(F.xxhash64("chunk").alias("fingerprint"))
                .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest")))
    return contents.filter(F.col("least") != F.col("greatest")).isEmpty()


def recipes(docs: DataFrame) -> DataFrame:
    """`docs` with text_sha256 and recipe in the place of text.

    Identifiers are 64-bit fingerprints once these are verified over the whole
    corpus. If any fingerprint stands for two contents, SHA-256 digests of the
    chunks take their place.
    """
    verified = fingerprints_verified(docs)
    others = [c for c in docs.columns if c != "text"]
    text = docs.select(*others, normalized(F.col("text")).alias("text"))
    return text.select(*others, F.sha2("text", 256).alias("text_sha256"),
                       F.transform(chunks(F.col("text")), lambda chunk: F.xxhash64(chunk) if verified
                                   else F.sha2(chunk, 256)).alias("recipe"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and n_chunks.
    """
    listed = staged(recipes(docs.select("doc_id", "text")))
    # The groups are staged so that the join can split the rows of a very large one.
    groups = staged(listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (listed.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", F.size("recipe").alias("n_chunks")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, with only the row of the smallest doc_id of each group of equal texts."""
    listed = recipes(with_text_hash(docs.select("doc_id", "text")))
    return drop_rows(docs, listed.select("doc_id", "text_hash", F.col("recipe").alias("group")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the documents whose text repeats another's, and the one of each group that stays."""
    return duplicate_report(read(spark, tables_dir, "documents"))
