"""Dropping rows of a corpus by decisions on single rows, not on ids that may be missing or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.llm.storage import staged


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add text_hash, which tells rows with the same doc_id apart."""
    return docs.withColumn("text_hash", F.xxhash64("text"))


def earliest() -> Column:
    """Orders rows by doc_id, those without one last; of the same id, by text_hash."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")


def drop_rows(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, with only the earliest row of each group.

    `groups` has doc_id, text_hash and group for the rows of `docs`; rows with
    a NULL group all stay. Rows that are equal in doc_id and text count as copies
    too, and one of them stays.
    """
    rows = staged(groups.filter("group IS NOT NULL").groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")))
    first = staged(rows.groupBy("group").agg(F.min(earliest()).alias("first")))
    judged = staged(rows.join(first, "group").withColumn("stays", earliest() == F.col("first")).filter("NOT stays OR n > 1")
                    .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "stays"))
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    kept = marked.join(judged, same, "left_anti")
    repeated = judged.filter("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]))
    return kept.select("row.*")
