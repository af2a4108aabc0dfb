"""Near-duplicate documents by a parity-sketch join.

A document is the set of its 5-word shingles; two documents link when their
sets have a Jaccard similarity of at least 0.75. Such sets differ in at most a
seventh of their summed sizes. The join finds them without comparing all pairs:

1. Documents of similar size share a size band (one near a band's upper end is
   in the next one too). In a band, every set's shingles are dealt by hash into
   parts, and each part keeps the XOR of its shingles' hashes. A shingle that
   only one of two sets has changes one part, so linked sets have about a third
   of their parts in common. The parts are joined on equality.
2. Each set also has a parity sketch of 2,048 bits, where each shingle flips the
   bit that its hash names. The Hamming distance of two sketches is never more
   than the number of shingles the sets differ in, so it rules pairs out.
3. What is left is verified on the hashes of all shingles of both texts.

Documents with equal sets are one node throughout. Within the documents that
share a part, each is first compared with the best connected one; other pairs
are compared only while they are in different components. So groups of
thousands of copies cost about one comparison a document and no link between
components is lost. A pair just at the threshold is missed with a chance of
about 3 in 10 million by calculation, more similar pairs with far less.

Texts are sketched in portions of limited bytes, and each text of a pair to be
verified is read once, however many pairs it is in.

Defined results for odd input: documents without words have an empty set and
link with nothing; a text of fewer than five words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.rows import drop_rows, earliest, with_text_hash
from questlog.llm.storage import read, staged
from questlog.llm.wordhash import mix, portions, run_hashes, word_hashes
from questlog.operators.components import connected_components

SHINGLE_WORDS = 5
#: Parts that a set is joined on, and shingles in a part for the largest sets of a band.
PARTS, PART_SHINGLES = 48, 4
#: Length of a parity sketch in 64-bit numbers.
SKETCH_LONGS = 32
#: In larger sets, a part of one shingle is not joined on: it may be one of a passage that very many documents quote.
_SMALL_SET = 16
_PORTION_BYTES = 2 * 2**20
#: Sets in a block of a part's members and in a group of blocks, about, and pairs compared at once.
_BLOCK_SETS, _GROUP_SETS, _COMPARED_AT_ONCE = 4000, 20_000, 500_000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, shingle hash) of every text's distinct shingles, sorted."""
    words, first = word_hashes(texts, lower=True)
    counts = np.diff(first)
    runs = run_hashes(words, SHINGLE_WORDS)
    full = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    owners = np.repeat(np.arange(len(counts)), full)
    at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full) + np.repeat(first[:-1], full)
    hashes = runs[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = [run_hashes(words[first[i] : first[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
    owners, hashes = np.r_[owners, short], np.r_[hashes, np.array(whole, dtype=np.uint64)]
    order = np.argsort(hashes)
    order = order[np.argsort(owners[order], kind="stable")]
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], hashes[new]


def _sampling(band: np.ndarray) -> np.ndarray:
    """One in so many shingles goes into the parity sketches of a band: all of them up to 1,024."""
    return 2 ** np.maximum(0, band - 9)


def _sketches(texts: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """A row per text and size band: the text's number, and n_shingles, set_id, main (one row a text), band, keys, sketch."""
    owners, hashes = shingles(texts)
    n = np.bincount(owners, minlength=len(texts)).astype(np.int64)
    ends = np.cumsum(n)
    total = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(77)))]
    set_ids = mix(total[ends] - total[ends - n]).view(np.int64)

    band = np.frexp(np.maximum(n, 1))[1] - 1  # 2**band <= n < 2**(band + 1)
    filled = np.flatnonzero(n)
    upper = filled[4 * n[filled] >= 3 * 2 ** (band[filled] + 1)]
    empty = np.flatnonzero(n == 0)
    text = np.r_[filled, upper, empty]
    bands = np.r_[band[filled], band[upper] + 1, np.full(len(empty), -1)]
    sizes = n[text]

    # Every row's shingles, side by side.
    rows = np.repeat(np.arange(len(text)), sizes)
    h = hashes[np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat((ends - n)[text], sizes)]
    parts = np.maximum(2, 2 ** np.maximum(bands + 1, 0) // PART_SHINGLES)
    keys = np.zeros(len(text) * PARTS, dtype=np.uint64)
    filling = np.zeros(len(text) * PARTS, dtype=np.int32)
    members, r, turn = h, rows, 0
    while len(members):
        spread = mix(members ^ np.uint64(1000 + turn))
        slot = (spread >> np.uint64(32)).astype(np.int64) * parts[r] >> 32
        slot += turn * parts[r]
        inside = slot < PARTS
        place = r[inside] * PARTS + slot[inside]
        np.bitwise_xor.at(keys, place, spread[inside])
        np.add.at(filling, place, 1)
        turn += 1
        again = parts[r] * turn < PARTS  # small sets are dealt several times
        members, r = members[again], r[again]
    places = np.arange(PARTS, dtype=np.uint64)[None, :] + (bands.astype(np.uint64) * np.uint64(PARTS))[:, None]
    keys = keys.reshape(len(text), PARTS)
    used = filling.reshape(keys.shape) >= np.where(sizes < _SMALL_SET, 1, 2)[:, None]
    keys = mix(keys ^ (places * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)

    bits = np.zeros(len(text) * SKETCH_LONGS, dtype=np.uint64)
    sampled = (h >> np.uint64(40)) % _sampling(bands)[rows].astype(np.uint64) == 0
    bit = (h[sampled] >> np.uint64(8)).astype(np.int64) % (64 * SKETCH_LONGS)
    np.bitwise_xor.at(bits, rows[sampled] * SKETCH_LONGS + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
    main = np.r_[np.ones(len(filled), bool), np.zeros(len(upper), bool), np.ones(len(empty), bool)]
    return text, [pa.array(sizes), pa.array(set_ids[text]), pa.array(main), pa.array(bands.astype(np.int32)),
                  _lists(keys[used], used.sum(axis=1)), _lists(bits.view(np.int64), np.full(len(text), SKETCH_LONGS))]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


_SKETCH_SCHEMA = ("doc_id long, text_hash long, n_shingles long, set_id long, main boolean, band int, keys array<long>, "
                  "sketch array<long>")


def sketched(docs: DataFrame) -> DataFrame:
    """The sketches of all rows of `docs` (doc_id, text_hash, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in portions(batch["text"], _PORTION_BYTES):
                part = batch.slice(a, b - a)
                text, columns = _sketches(part["text"])
                yield pa.RecordBatch.from_arrays([part[c].take(pa.array(text)) for c in ("doc_id", "text_hash")] + columns,
                                                 names=["doc_id", "text_hash", "n_shingles", "set_id", "main", "band", "keys", "sketch"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(run, _SKETCH_SCHEMA)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """(set_id, hashes): all distinct shingles of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in portions(batch["text"], _PORTION_BYTES):
                owners, hashes = shingles(batch["text"].slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch["set_id"].slice(a, b - a), _lists(hashes.view(np.int64), np.bincount(owners, minlength=b - a))],
                    names=["set_id", "hashes"])

    return texts.select("set_id", "text").mapInArrow(run, "set_id long, hashes array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose texts link."""
    wanted = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi")
    same = (F.col("text_hash") == F.col("example.text_hash")) & F.col("doc_id").eqNullSafe(F.col("example.doc_id"))
    texts = docs.join(wanted, same).dropDuplicates(["set_id"])
    known = staged(_shingle_sets(texts))
    left, right = (known.select(F.col("set_id").alias(c), F.col("hashes").alias(f"hashes_{c}")) for c in "ab")
    counted = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("hashes_a", "hashes_b")).alias("common"),
        (F.size("hashes_a") + F.size("hashes_b")).alias("total"))
    return staged(counted.filter(100 * F.col("common") >= 75 * (F.col("total") - F.col("common"))).select("a", "b"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for every row of `docs`."""
    return _components(docs).select("doc_id", "n_shingles", "component_id")


def _components(docs: DataFrame) -> DataFrame:
    """The components with text_hash and `component`, which names the group also where ids are missing or repeat."""
    docs = with_text_hash(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    sketches = staged(sketched(docs))
    sets = staged(sketches.filter("main AND n_shingles > 0").groupBy("set_id").agg(F.min(earliest()).alias("example")))
    parts = sketches.select("set_id", "band", F.explode("keys").alias("key"))
    shared = parts.groupBy("key").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).filter("lo < hi")
    members = staged(parts.join(shared.select("key"), "key", "left_semi").distinct())

    # Everyone with the best connected set that shares a part.
    degrees = members.groupBy("set_id").agg(F.count("*").alias("degree"))
    hubs = (members.join(degrees, "set_id").groupBy("key")
            .agg(F.max(F.struct("degree", "set_id")).getField("set_id").alias("hub")))
    spokes = staged(members.join(hubs, "key").filter("set_id != hub")
                    .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())
    links = _verified(_plausible(spokes, sketches), sets, docs)

    # Then all pairs that share a part and are still apart.
    labels = connected_components(links)
    labelled = staged(members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
                      .select("key", "set_id", "band", F.coalesce("component", "set_id").alias("label")))
    apart = (labelled.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
             .filter("lo < hi").select("key"))
    still_open = staged(labelled.join(apart, "key", "left_semi")
                        .join(_known(sketches, labelled.select("set_id").distinct()), ["set_id", "band"]))
    others = _pairs_apart(still_open)
    more = _verified(staged(others.join(spokes, ["a", "b"], "left_anti")), sets, docs)

    components = connected_components(links.unionByName(more)).withColumnRenamed("node", "set_id")
    grouped = staged(sets.join(components, "set_id", "left").select("set_id", "example", F.coalesce("component", "set_id").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("example").alias("first"))
    of_set = grouped.join(smallest, "component").select("set_id", "component", F.col("first.doc_id").alias("component_id"))
    main = (sketches.filter("main").select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")))
    return (main.join(of_set, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")))


def _pairs_apart(members: DataFrame) -> DataFrame:
    """The pairs (a, b) that share a part, are in different components and have sketches close enough for a link.

    `members` has key, set_id, band, label, n_shingles and sketch. The members of a
    part that very many sets share are dealt into blocks; each pair of blocks is compared
    on its own, as bits in memory, so only pairs that may link become rows.
    """
    sizes = members.groupBy("key").agg((F.count(F.lit(1)) / _BLOCK_SETS).cast("int").alias("last"))
    dealt = (members.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("last") + 1).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
             .select("key", "set_id", "band", "label", "n_shingles", "sketch", "block",
                     F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    groups = 1 + members.count() // _GROUP_SETS
    return (dealt.groupBy(F.pmod(F.xxhash64("key", "first", "second"), F.lit(groups)).alias("group"))
            .applyInArrow(_compare_blocks, "a long, b long").distinct())


def _compare_blocks(rows: pa.Table) -> pa.Table:
    key, first, second, block, ids, labels, n, band = (
        rows[c].to_numpy() for c in ("key", "first", "second", "block", "set_id", "label", "n_shingles", "band"))
    sketches = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), SKETCH_LONGS)
    order = np.lexsort((second, first, key))
    changes = np.any([np.diff(c[order]) != 0 for c in (key, first, second)], axis=0)
    found = [np.zeros((0, 2), dtype=np.int64)]
    for members in np.split(order, np.flatnonzero(changes) + 1):
        left = members[block[members] == first[members]]
        right = members[block[members] == second[members]]
        sampling = float(_sampling(band[members[0]]))
        step = max(1, _COMPARED_AT_ONCE // max(1, len(right)))
        for at in range(0, len(left), step):
            part = left[at : at + step]
            open_pairs = (labels[part][:, None] != labels[right]) & (4 * np.minimum.outer(n[part], n[right]) >= 3 * np.maximum.outer(n[part], n[right]))
            i, j = np.nonzero(open_pairs)
            a, b = part[i], right[j]
            most = (n[a] + n[b]) / 7 / sampling
            limit = most + (6 * np.sqrt(most) if sampling > 1 else 0)
            distance = np.zeros(len(a), dtype=np.int64)
            for column in range(SKETCH_LONGS):  # pairs leave as soon as they differ too much
                distance += np.bitwise_count(sketches[a, column] ^ sketches[b, column])
                if column % 8 == 7:
                    near = distance <= limit
                    a, b, limit, distance = a[near], b[near], limit[near], distance[near]
            found.append(np.sort(np.stack([ids[a], ids[b]], axis=1), axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _known(sketches: DataFrame, wanted: DataFrame, *more: str) -> DataFrame:
    """One row of set_id, band, n_shingles, sketch and `more` for each band of the wanted sets."""
    return (sketches.select("set_id", "band", "n_shingles", "sketch", *more).join(wanted, "set_id", "left_semi")
            .dropDuplicates(["set_id", "band"]))


def _close() -> Column:
    """Whether two sketches of one band are close enough for a link.

    Their Hamming distance is at most the number of sampled shingles in which
    the sets differ. In bands that sample, that number may exceed its share by
    six standard deviations before a pair is ruled out.
    """
    sampling = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.col("band") - 9))
    most = (F.col("n_a") + F.col("n_b")) / 7 / sampling
    limit = most + F.when(sampling > 1, 6 * F.sqrt(most)).otherwise(0.0)

    def distance(longs: int) -> Column:
        return reduce(Column.__add__, [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(longs)])

    # Sizes and a quarter of the sketches rule most pairs out before the rest is read.
    alike = 4 * F.least("n_a", "n_b") >= 3 * F.greatest("n_a", "n_b")
    return alike & (distance(SKETCH_LONGS // 4) <= limit) & (distance(SKETCH_LONGS) <= limit)


def _plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose parity sketches, in a band both are in, are close enough for a link."""
    known = staged(_known(sketches, pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()))
    a, b = (known.select(F.col("set_id").alias(c), "band", F.col("n_shingles").alias(f"n_{c}"),
                         F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return staged(pairs.join(a, "a").join(b, ["b", "band"]).filter(_close()).select("a", "b").distinct())


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, with only the row of the smallest doc_id of each group of near duplicates."""
    return drop_rows(docs, _components(docs).select("doc_id", "text_hash", F.col("component").alias("group")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share three quarters of their 5-word shingles."""
    return near_duplicate_components(read(spark, tables_dir, "documents"))
