"""64-bit hashes of the words and word runs of many texts at once.

Words are `[^\\x20\\x09-\\x0D]+`. The functions work on one Arrow batch of
texts with numpy, so a task's memory is bounded by its batch. Equal words (and
equal runs) always get equal hashes; different ones collide with a chance of
about 2**-63 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (with the end as last)."""
    texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def portions(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that have at most `most_bytes` together; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, done = 0, 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield at, to
        at, done = to, int(ends[to - 1])


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (with the total as last)."""
    inside = ~_IS_SPACE[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]  # a text's edge ends its last word
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and for each text the number of its first word (with the total as last).

    `lower` folds A-Z to a-z first; other letters stay. NULL counts as empty.
    """
    raw, offsets = utf8_bytes(texts)
    if lower:
        raw = _LOWER[raw]
    starts, ends, first = word_bounds(raw, offsets)
    # Polynomial prefix sums modulo 2**64: a word's sum, shifted back to position 0, depends on its bytes alone.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _powers(_MULTIPLIER, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw) + 1)[starts]), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive words, in order, ignoring where texts end."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_MULTIPLIER, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_INVERSE, n))
