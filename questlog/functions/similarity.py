"""Title similarity: 100 * 2 * LCS / (len(a) + len(b)), rounded half-even.

The longest common subsequence (LCS) is computed with the bit-parallel
recurrence of Crochemore et al. (2001): a row of the dynamic program is a
bit vector V over the characters of ``a``, and each character of ``b``
updates it with ``U = V & M[ch]; V = (V + U) | (V - U)``, where ``M[ch]``
marks the positions of ``ch`` in ``a``. The LCS length is the number of
zero bits left in V.

Spark hands over the pairs in batches, and each step updates the vectors of
many pairs at once. Pairs with a longer text are computed one by one, with
integers of any length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions.numeric import div_round_half_even

WORD_BITS = 64
#: Pairs updated together, and the longest ``b`` among them.
_TOGETHER, _LONGEST = 2000, 256


def _long_lcs(a: str, b: str) -> int:
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | 1 << i
    ones = v = (1 << len(a)) - 1
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & ones
    return len(a) - v.bit_count()


def _codes(texts: list[str]) -> np.ndarray:
    """One row of code points per text, filled up with zeros."""
    return np.array(texts, dtype=f"U{max(1, *map(len, texts))}").view(np.uint32).reshape(len(texts), -1)


def _short_lcs(a: list[str], b: list[str]) -> np.ndarray:
    """LCS length of each pair, where no ``a`` has more characters than a word has bits."""
    distinct = {text: i for i, text in enumerate(dict.fromkeys(a))}
    owner = np.array([distinct[text] for text in a])
    sizes = np.array([len(text) for text in distinct])
    row, place = np.nonzero(np.arange(WORD_BITS) < sizes[:, None])
    used = _codes(list(distinct))[row, place] if len(row) else np.zeros(0, dtype=np.uint32)
    alphabet, letter = np.unique(used, return_inverse=True)
    masks = np.zeros((len(distinct), len(alphabet) + 1), dtype=np.uint64)  # the last column is for all other characters
    np.bitwise_or.at(masks, (row, letter), np.uint64(1) << place.astype(np.uint64))
    number = np.full(int(alphabet.max(initial=0)) + 2, len(alphabet))
    number[alphabet] = np.arange(len(alphabet))
    lengths = np.array([len(text) for text in b])
    letters = number[np.minimum(_codes(b), len(number) - 1)]
    letters[np.arange(letters.shape[1]) >= lengths[:, None]] = len(alphabet)
    v = np.full(len(a), ~np.uint64(0))
    for column in letters.T:
        u = v & masks[owner, column]
        v = (v + u) | (v - u)
    return np.bitwise_count(~v)


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """LCS length of each pair of texts."""
    out = np.zeros(len(a), dtype=np.int32)
    short = [i for i in range(len(a)) if len(a[i]) <= WORD_BITS and len(b[i]) <= _LONGEST]
    for start in range(0, len(short), _TOGETHER):
        some = short[start:start + _TOGETHER]
        out[some] = _short_lcs([a[i] for i in some], [b[i] for i in some])
    for i in set(range(len(a))).difference(short):
        out[i] = _long_lcs(a[i], b[i])
    return out


def lcs_length_py(a: str, b: str) -> int:
    """Reference LCS length by the plain dynamic program (for tests)."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(lcs: Column, a: Column, b: Column) -> Column:
    """0-100 score from an LCS length; equal strings (including two empty ones) score 100."""
    total = F.length(a) + F.length(b)
    score = div_round_half_even(lcs.cast("long") * 200, total)
    return F.when(a == b, F.lit(100)).otherwise(F.coalesce(score, F.lit(0))).cast("int")


def score_pairs(pairs: DataFrame, a: str, b: str, out: str = "score") -> DataFrame:
    """Add the similarity score of columns ``a`` and ``b`` to every row; rows without ``a`` are left out."""
    lcs = F.pandas_udf(lambda x, y: pd.Series(lcs_lengths(x.tolist(), y.tolist())), "int")
    return (pairs.filter(F.col(a).isNotNull())
            .withColumn("_lcs", lcs(F.col(a), F.coalesce(F.col(b), F.lit(""))))
            .withColumn(out, ratio(F.col("_lcs"), F.col(a), F.col(b)))
            .drop("_lcs"))
