"""Bounded training samples of the corpus, and the split that keeps documents for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a training example at most; of a longer text its beginning is learnt from.
LONGEST_EXAMPLE = 20_000
#: Parts that a label's documents are ranked in first, so that no task sorts a whole label.
_PARTS = 256


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[object, str]]:
    """Up to `per_class` (label, text) pairs of each label, picked by hash from documents that may be learnt from.

    `labels` has doc_id and label. Labels are ranked without their texts, so
    only the texts of the sample leave the scan.
    """
    known = labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.withColumn("_at", F.xxhash64("doc_id"))
    for parts in (["label", F.pmod("_at", F.lit(_PARTS))], ["label"]):
        order = Window.partitionBy(*parts).orderBy("_at", "doc_id")
        picked = picked.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_class)
    rows = (docs.filter("text != ''").select("doc_id", F.substring("text", 1, LONGEST_EXAMPLE).alias("text"))
            .join(F.broadcast(picked.select("doc_id", "label", "_at")), "doc_id").select("label", "text", "_at").collect())
    return [(r["label"], r["text"]) for r in sorted(rows, key=lambda r: (str(r["label"]), r["_at"], r["text"]))]
