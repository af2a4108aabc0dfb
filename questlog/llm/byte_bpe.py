"""Byte-level BPE encoding and decoding.

A text is split into words by the tokenizer's pattern. Each distinct word of a
batch starts as its bytes, and the ranked merges are folded over all words at
once: each step looks up the rank of every pair of neighbours in a fixed map
and, in every word, joins its lowest-ranked pair wherever it stands, until no
pair has a rank. Decoding concatenates the tokens' bytes.

Defined results for odd input: NULL counts as empty, an empty text has no
tokens. A long word takes more steps, never a shortcut.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from questlog.llm.storage import read

#: The split pattern of the public rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Texts encoded together, at most, and their characters, unless one text has more.
_BATCH_TEXTS, _BATCH_CHARACTERS = 1000, 2_000_000
_NO_RANK = np.int64(2**40)
_SLOT_SHIFT, _SLOT_MASK = 40, 2**19 - 1
#: Letters, numbers and white space up to U+02C1; texts of these characters and common signs are split by the faster `re`.
_LETTER, _NUMBER, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_COMMON_PATTERN = (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                   f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts that the merges ranked before a token leave of it: two, for a token made by a merge."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        known = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        lowest = min(known)
        if lowest >= ranks[token]:
            break
        at = known.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def _hash_tables(keys: np.ndarray, values: np.ndarray) -> list[tuple[np.int64, np.ndarray, np.ndarray]]:
    """Tables of (factor, keys, values) by hash slot. Keys whose slot is taken go to the next table."""
    tables, rng = [], np.random.default_rng(1)
    while len(keys):
        factor = rng.integers(2**61, 2**62) | np.int64(1)
        slot = (keys * factor) >> _SLOT_SHIFT & _SLOT_MASK
        _, first = np.unique(slot, return_index=True)
        placed, ranks = np.full(_SLOT_MASK + 1, -1), np.zeros(_SLOT_MASK + 1, dtype=np.int64)
        placed[slot[first]], ranks[slot[first]] = keys[first], values[first]
        tables.append((factor, placed, ranks))
        rest = np.ones(len(keys), dtype=bool)
        rest[first] = False
        keys, values = keys[rest], values[rest]
    return tables


class ByteBpe:
    """A vocabulary of byte strings with ranks, as in a `.tiktoken` file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = np.full(max(ranks.values()) + 1, b"", dtype=object)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = [(*map(ranks.get, parts), rank) for token, rank in ranks.items()
                  if len(token) > 1 and len(parts := _merge_of(token, ranks)) == 2]
        left, right, merged = np.array(sorted(merges) or [(0, 0, _NO_RANK)], dtype=np.int64).T
        self._tables = _hash_tables(left << 32 | right, merged)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))})

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        found = np.full(len(key), _NO_RANK)
        for factor, keys, values in self._tables:
            slot = (key * factor) >> _SLOT_SHIFT & _SLOT_MASK
            found = np.where(keys[slot] == key, values[slot], found)
        return found

    def fold(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and where each word's begin (with the end as last). No word is empty."""
        tokens = self._byte_ranks[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owners = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            rank = np.full(len(tokens), _NO_RANK)
            inner = np.flatnonzero(owners[1:] == owners[:-1])
            rank[inner] = self._ranks(tokens[inner], tokens[inner + 1])
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            sizes = np.diff(np.r_[starts, len(tokens)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            finished = lowest == _NO_RANK
            done.append((owners[finished], tokens[finished]))
            joined = np.flatnonzero((rank == lowest) & ~finished)
            # Matches side by side are one letter repeated: join the first two, skip one, and so on.
            number = np.arange(len(joined))
            first = np.maximum.accumulate(np.where(np.diff(joined, prepend=-2) != 1, number, 0))
            joined = joined[(number - first) % 2 == 0]
            tokens[joined] = rank[joined]
            keep = ~finished
            keep[joined + 1] = False
            tokens, owners = tokens[keep], owners[keep]
        owners = np.concatenate([o for o, _ in done] or [owners])
        order = np.argsort(owners, kind="stable")
        return (np.concatenate([t for _, t in done] or [tokens])[order],
                np.searchsorted(owners[order], np.arange(len(words) + 1)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's begin (with the end as last)."""
        words = [split(t) for t in texts]
        counts = np.cumsum([0, *map(len, words)])
        coded = pa.array([w for listed in words for w in listed], pa.large_string()).dictionary_encode()
        ids, starts = self.fold([w.encode() for w in coded.dictionary.to_pylist()])
        word = coded.indices.to_numpy(zero_copy_only=False)
        lengths = (starts[1:] - starts[:-1])[word]
        ends = np.r_[0, np.cumsum(lengths)]
        places = np.repeat(starts[:-1][word] - ends[:-1], lengths) + np.arange(ends[-1])
        return ids[places].astype(np.int32), ends[counts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.token_bytes[ids])


_SPLIT = regex.compile(PATTERN)
_COMMON_SPLIT = re.compile(_COMMON_PATTERN)
_UNCOMMON = re.compile("[^\0-\u02c1\u2010-\u2027\u2030-\u205e]")


def split(text: str) -> list[str]:
    """The text's words by the tokenizer's pattern."""
    return (_SPLIT if _UNCOMMON.search(text) else _COMMON_SPLIT).findall(text)


def _portions(texts: list[str]) -> Iterator[list[str]]:
    portion, characters = [], 0
    for text in texts:
        if portion and (len(portion) >= _BATCH_TEXTS or characters + len(text) > _BATCH_CHARACTERS):
            yield portion
            portion, characters = [], 0
        portion.append(text)
        characters += len(text)
    if portion:
        yield portion


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, `extra_columns`, the token `ids` of each text, and `decoded`, the bytes they decode to.

    `tokenizer_dir` holds the rank file; the default is what TOKENIZER_DIR names.
    """
    vocabulary = ByteBpe.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    rows = docs.select("doc_id", *extra_columns, F.col("text").alias("_text"))

    names = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _portions(batch["_text"].fill_null("").to_pylist()):
                ids, ends = vocabulary.encode(texts)
                decoded = [vocabulary.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                kept = batch.slice(at, len(texts)).columns[:-1]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(decoded, pa.binary())],
                    names=[*names, "ids", "decoded"])

    schema = StructType(rows.schema.fields[:-1]).add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return rows.mapInArrow(run, schema)


def token_report(docs: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every row of `docs`."""
    return tokenize(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens and decode them again."""
    return token_report(read(spark, tables_dir, "documents"))
