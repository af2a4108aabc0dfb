"""Removing long passages that repeat across documents, by fixed-block anchors.

A window of 50 words goes when the same words also stand in a document with a
smaller doc_id. The search runs in three steps:

1. Anchors. Each document is cut into blocks of 7 words, which are indexed;
   rolling 7-word windows probe the index. As 6 and 7 have no common factor,
   every sixth window is enough: any 50 shared words hold a block of one
   document that is a probe of the other.
2. Extension. Around each hit all 50-word windows are taken, and for each
   distinct one the smallest doc_id that holds it is found. Neighbouring
   windows add up to maximal repeats.
3. Removal of the words that such a window covers.

Hashes are compared in buckets, several per task. A batch of documents sends
each distinct hash once and settles repeats among its own documents itself, so
a passage that a third of all documents quote is as cheap as any other.

Defined results for odd input: NULL texts have no words; documents without a
doc_id have no order, so they neither lose words nor make others lose any;
rows that share a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.storage import read
from questlog.llm.wordhash import run_hashes, word_hashes

WINDOW_WORDS, BLOCK_WORDS, PROBE_STEP = 50, 7, 6
#: Documents for each bucket of hashes.
_DOCUMENTS_PER_BUCKET = 8000
_TEXTS_AT_ONCE = 2000
_SENT = "bucket long, settled boolean, hash array<long>, doc array<long>"


def _runs(texts: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and place of every run of `length` words inside one text."""
    words, first = word_hashes(pa.array(texts, pa.large_string(), from_pandas=True))
    full = np.maximum(np.diff(first) - length + 1, 0)
    owners = np.repeat(np.arange(len(full)), full)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(full) - full, full)
    hashes = run_hashes(words, length).view(np.int64)
    return hashes[places + first[:-1][owners]] if len(owners) else np.zeros(0, np.int64), owners, places


def _send(hashes: np.ndarray, docs: np.ndarray, settled: np.ndarray, buckets: int) -> pd.DataFrame:
    """Rows of `_SENT`: open hashes go to the bucket that compares them, settled ones to any."""
    bucket = np.where(settled, docs, hashes >> 8) % buckets
    order = np.lexsort((docs, bucket, settled))
    bucket, settled, hashes, docs = bucket[order], settled[order], hashes[order], docs[order]
    cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(settled.astype(int)) != 0)) + 1
    starts = np.r_[0, cuts][: len(bucket)]
    return pd.DataFrame({"bucket": bucket[starts], "settled": settled[starts],
                         "hash": np.split(hashes, cuts)[: len(starts)], "doc": np.split(docs, cuts)[: len(starts)]})


def _by_hash(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both sorted by hash, then doc, without repeats; and where each hash begins."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(docs) != 0)
    hashes, docs = hashes[new], docs[new]
    return hashes, docs, np.flatnonzero(np.r_[True, np.diff(hashes) != 0][: len(hashes)])


def _anchors(batch: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The blocks and probes of a batch. The lowest bit of a hash says that it is a block of some document."""
    hashes, owners, places = _runs(batch["text"], BLOCK_WORDS)
    block = places % BLOCK_WORDS == 0
    chosen = block | (places % PROBE_STEP == 0)
    hashes, docs, starts = _by_hash(hashes[chosen] & ~1 | block[chosen], batch["doc_id"].to_numpy()[owners[chosen]])
    plain = hashes & ~1
    starts = np.flatnonzero(np.r_[True, np.diff(plain) != 0][: len(plain)])
    sizes = np.diff(np.r_[starts, len(plain)])
    lo, hi = (f.reduceat(docs, starts) if len(starts) else docs for f in (np.minimum, np.maximum))
    repeated = np.repeat(lo < hi, sizes)
    # A hash of several documents here is a hit for all of them; one stands for them in the bucket.
    alone = np.flatnonzero(~repeated)
    first = starts[lo < hi]
    blocks = np.bitwise_or.reduceat(hashes, starts)[lo < hi] if len(starts) else hashes
    return pd.concat([_send(np.r_[hashes[alone], blocks], np.r_[docs[alone], docs[first]],
                            np.zeros(len(alone) + len(first), bool), buckets),
                      _send(plain[repeated], docs[repeated], np.ones(repeated.sum(), bool), buckets)])


def _anchor_hits(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the sorted hashes are held by two documents, as a block by at least one."""
    plain = hashes & ~1
    starts = np.flatnonzero(np.r_[True, np.diff(plain) != 0])
    lo, hi, block = (f.reduceat(x, starts) for f, x in ((np.minimum, docs), (np.maximum, docs), (np.bitwise_or, hashes)))
    return np.repeat((lo < hi) & (block & 1 == 1), np.diff(np.r_[starts, len(plain)]))


def _windows(batch: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The 50-word windows around the hits of a batch, each with its smallest document."""
    hashes, owners, places = _runs(batch["text"], WINDOW_WORDS)
    anchors, anchor_owners, anchor_places = _runs(batch["text"], BLOCK_WORDS)
    wanted = [np.asarray(h, dtype=np.int64) & ~1 for h in batch["hits"]]
    near = np.zeros(len(hashes), dtype=bool)
    anchor_ends = np.searchsorted(anchor_owners, np.arange(len(batch) + 1))
    window_ends = np.searchsorted(owners, np.arange(len(batch) + 1))
    for i, hits in enumerate(wanted):
        found = np.isin(anchors[anchor_ends[i] : anchor_ends[i + 1]] & ~1, hits)
        # A shared window holds a block of the other document and a block of this one, at two places or at
        # one that is a block and a probe in both.
        weight = np.where(anchor_places[anchor_ends[i] : anchor_ends[i + 1]] % (BLOCK_WORDS * PROBE_STEP) == 0, 2, 1)
        passed = np.r_[0, np.cumsum(found * weight)]
        count = window_ends[i + 1] - window_ends[i]
        span = WINDOW_WORDS - BLOCK_WORDS + 1
        near[window_ends[i] : window_ends[i + 1]] = passed[span : span + count] >= passed[:count] + 2
    hashes, docs, starts = _by_hash(hashes[near], batch["doc_id"].to_numpy()[owners[near]])
    least = np.zeros(len(hashes), dtype=bool)
    least[starts] = True
    return _send(hashes, docs, ~least, buckets)


def _later_documents(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the sorted hashes also belong to a smaller document."""
    starts = np.flatnonzero(np.r_[True, np.diff(hashes) != 0])
    return docs > np.repeat(docs[starts], np.diff(np.r_[starts, len(hashes)]))


def _compare(rows: DataFrame, send: Callable, pick: Callable, buckets: int, column: str) -> DataFrame:
    """(doc_id, `column`): for each document the hashes that `pick` finds among those that `send` gives."""

    def outgoing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_AT_ONCE):
                yield send(batch.iloc[i : i + _TEXTS_AT_ONCE].reset_index(drop=True), buckets)

    def compared(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for settled, rows in bucket.groupby("settled"):
            hashes, docs, _ = _by_hash(np.concatenate(rows["hash"].tolist()), np.concatenate(rows["doc"].tolist()))
            found = np.ones(len(hashes), bool) if settled else pick(hashes, docs)
            parts.append(pd.DataFrame({"doc_id": docs[found], column: hashes[found]}))
        return pd.concat(parts)

    found = (rows.mapInPandas(outgoing, _SENT).groupBy("bucket").applyInPandas(compared, f"doc_id long, {column} long"))
    return found.groupBy("doc_id").agg(F.collect_list(column).alias(column))


def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Count the words that repeated windows cover, and join the others."""
    out = []
    for text, windows in zip(texts, repeats):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        removed = 0
        if windows is not None and len(words) >= WINDOW_WORDS:
            hashes, _, places = _runs(pd.Series([text]), WINDOW_WORDS)
            gone = places[np.isin(hashes, windows)]
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, gone, 1)
            np.add.at(change, gone + WINDOW_WORDS, -1)
            kept = np.cumsum(change[:-1]) == 0
            removed = int((~kept).sum())
            kept_words = [w for w, k in zip(words, kept) if k]
        else:
            kept_words = words
        out.append((len(words), removed, b" ".join(kept_words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (its words joined by one space) for every row of `docs`."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = docs.filter("doc_id IS NOT NULL")
    buckets = 16 + ordered.count() // _DOCUMENTS_PER_BUCKET
    hits = _compare(ordered, _anchors, _anchor_hits, buckets, "hits")
    repeats = _compare(ordered.join(hits, "doc_id"), _windows, _later_documents, buckets, "repeats")
    # Both joins deal the same rows by doc_id, so Spark shuffles the texts once.
    unordered = docs.filter("doc_id IS NULL").withColumn("repeats", F.lit(None).cast("array<long>"))
    return (ordered.join(repeats, "doc_id", "left").unionByName(unordered)
            .withColumn("_kept", F.pandas_udf(_without, "n_words long, n_removed long, kept_text string")("text", "repeats"))
            .select("doc_id", "_kept.n_words", "_kept.n_removed", "_kept.kept_text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document already has."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
