"""Benchmark decontamination by a broadcast hash set of test n-grams.

The items of a benchmark are cut into windows of ten normalised words. A set of
the windows' hashes goes to every task, which scans all windows of the training
texts against it. What hits is verified word by word, so that only true
occurrences count. Whole documents can then be dropped, or only the words that
stand in an occurrence.

The set is a bitmap of fixed size: it never grows with the benchmark. A large
benchmark fills it, so that more windows are left to the verifying join, which
is exact at every size. Texts never move, only what hits.

Words are letters, digits and all characters beyond ASCII, with A-Z lower-cased.
Defined results for odd input: a NULL text has no words; an item of fewer than
ten words is one window, one without words never occurs; items without an id
mark words but are not listed; items that share an id count as one; documents
that repeat a doc_id are judged one by one.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.storage import broadcast_if_small, read, staged

WINDOW_WORDS = 10
#: Size of the hash set in bits.
SET_BITS = 2**22
_SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_SIGN_PATTERN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """The normalised words of a text."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + _SIGNS, ascii_lowercase + " " * len(_SIGNS))
    return F.array_remove(F.split(plain, " "), "")


def _starts(listed: Column, length: Column) -> Column:
    """The 1-based places at which windows of `length` words begin."""
    last = F.size(listed) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _slot(listed: Column, places: list[Column]) -> Column:
    """The bit of the hash set that stands for a window, from the words at four places in it."""
    return F.pmod(F.xxhash64(*[F.get(listed, place) for place in places]), F.lit(SET_BITS))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item_id, length, window, slot) for every distinct window of the items (item_id, text)."""
    listed = items.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return (listed.select("item_id", length.alias("length"), F.explode(F.transform(
                _starts(F.col("words"), length), lambda i: F.slice("words", i, length))).alias("words"))
            .select("item_id", "length", F.array_join("words", " ").alias("window"),
                    _slot(F.col("words"), [((F.col("length") - 1) * i / 3).cast("int") for i in range(4)]).alias("slot"))
            .distinct())


def _hash_set(windows: DataFrame) -> Column:
    """A bitmap of the windows' hashes as an array of 64-bit numbers; its size is fixed."""
    rows = (windows.groupBy(F.expr("slot div 64").alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).collect())
    bitmap = [0] * (SET_BITS // 64)
    for row in rows:
        bitmap[row["place"]] = row["bits"]
    return F.from_json(F.lit(json.dumps(bitmap, separators=(",", ":"))), "array<bigint>")


def occurrences(docs: DataFrame, windows: DataFrame, *kept: Column) -> tuple[DataFrame, DataFrame]:
    """Where the windows occur in `docs`.

    Returns the rows of `docs` as (row_id, n_words, found and the `kept` columns), and
    the verified occurrences as (row_id, start, length, window).
    """
    known = _hash_set(windows)
    lengths = [row[0] for row in windows.select("length").distinct().collect()]  # ten at most

    def slots(length: int) -> Column:
        places = [(length - 1) * i // 3 - 1 for i in range(4)]
        return F.transform(_starts(F.col("words"), F.lit(length)), lambda i: _slot(F.col("words"), [i + p for p in places]))

    def found(length: int) -> Column:
        def hit(i: Column) -> Column:
            slot = F.get(f"slots_{length}", i - 1)
            return F.getbit(F.get(known, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1

        starts = F.filter(_starts(F.col("words"), F.lit(length)), hit)
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"),
                                                     F.array_join(F.slice("words", i, length), " ").alias("window")))

    nothing = F.array().cast("array<struct<start: int, length: int, window: string>>")
    rows = staged(docs.select(*kept, words(F.col("text")).alias("words"))
                  .select("*", *[slots(n).alias(f"slots_{n}") for n in lengths])
                  .select(F.monotonically_increasing_id().alias("row_id"), F.size("words").cast("long").alias("n_words"),
                          F.concat(nothing, *map(found, lengths)).alias("found"), *docs.select(*kept).columns))
    candidates = rows.filter(F.size("found") > 0).select("row_id", F.inline("found"))
    return rows.drop("found"), staged(candidates.join(broadcast_if_small(windows.select("window").distinct()), "window", "left_semi"))


def _spans(hits: DataFrame) -> DataFrame:
    """(row_id, n_hit, spans): the runs of words that occurrences cover, in order, as (first, last)."""
    order = Window.partitionBy("row_id").orderBy("start", "length")
    ends = hits.select("row_id", "start", "length", (F.col("start") + F.col("length") - 1).alias("last"))
    opened = (ends.withColumn("_reached", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_span", F.sum(F.when(F.col("_reached") >= F.col("start") - 1, 0).otherwise(1)).over(order)))
    return (opened.groupBy("row_id", "_span").agg(F.min("start").alias("first"), F.max("last").alias("last"))
            .groupBy("row_id").agg(F.sum(F.col("last") - F.col("first") + 1).alias("n_hit"),
                                   F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for every row of `docs`."""
    windows = staged(benchmark_windows(benchmark))
    rows, hits = occurrences(docs, windows, F.col("doc_id"))
    items = (hits.select("row_id", "window").distinct()
             .join(broadcast_if_small(windows.filter("item_id IS NOT NULL").select("window", F.col("item_id").cast("string").alias("item"))), "window")
             .groupBy("row_id").agg(F.sort_array(F.collect_set("item")).alias("items")))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.join(_spans(hits), "row_id", "left").join(items, "row_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(listed).cast("long").alias("n_items"), F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, in which no benchmark window occurs."""
    rows, hits = occurrences(docs, staged(benchmark_windows(benchmark)), F.struct(*docs.columns).alias("row"))
    return rows.join(hits.select("row_id").distinct(), "row_id", "left_anti").select("row.*")


def remove_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, with `text` without the words of benchmark windows and the signs after them."""
    rows, hits = occurrences(docs, staged(benchmark_windows(benchmark)), F.struct(*docs.columns).alias("row"))
    pieces = F.regexp_extract_all("row.text", F.lit(f"[^{_SIGN_PATTERN}]+[{_SIGN_PATTERN}]*"), F.lit(0))
    before = F.regexp_extract("row.text", f"^[{_SIGN_PATTERN}]*", 0)
    parted = rows.join(_spans(hits), "row_id", "left").withColumn("pieces", F.when(F.col("spans").isNotNull(), pieces))

    def between(i: Column) -> Column:
        """The text between two neighbouring spans, or outside the outer ones."""
        first = F.coalesce(F.get("spans", i - 1)["last"] + 1, F.lit(1))
        last = F.coalesce(F.get("spans", i)["first"] - 1, F.size("pieces"))
        return F.array_join(F.slice("pieces", first, last - first + 1), "")

    kept = F.concat(before, F.array_join(F.transform(F.sequence(F.lit(0), F.size("spans")), between), ""))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    return parted.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the documents that hold passages of the benchmark."""
    return contamination_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
