"""Fill-in-the-middle transformation by displacement scatter.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end behind markers, so that a model learns to fill gaps. The bytes
of a batch of texts lie end to end. Cuts are found by one scan for the bytes
that begin a code point. Each piece then has one displacement: how far its
bytes move. Noted as differences where pieces begin, their running sum gives
every byte its place in the output, and one scatter writes all outputs of the
batch. Restoring finds the markers and gathers the bytes back.

What a text becomes depends on its doc_id and the seed alone:

- `psm`: `<P>`prefix`<S>`suffix`<M>`middle
- `spm`: `<S>`suffix`<P>`prefix`<M>`middle
- `plain`: the text as it is, for a share of all texts, and for texts that are
  empty or hold a marker already, which could not be restored.

Defined results for odd input: a NULL text counts as empty, a NULL doc_id as an
empty one; rows that repeat a doc_id draw the same numbers. Work goes on in
blocks, so a text needs a few times its own size in memory, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questlog.llm.storage import read
from questlog.llm.wordhash import portions, utf8_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = np.array(["plain", "psm", "spm"], dtype=object)
PLAIN, PSM, SPM = range(3)
#: Percent of texts that are transformed, and percent of those that put the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
_MARK = 3  # bytes of a marker
_PORTION_BYTES, _BLOCK = 8 * 2**20, 2**20


def _places(firsts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the code points with the (ascending) numbers `wanted` begin; `firsts` marks the bytes that begin one."""
    found, before = np.full(len(wanted), len(firsts)), 0
    for at in range(0, len(firsts), _BLOCK):
        here = np.flatnonzero(firsts[at : at + _BLOCK])
        a, b = np.searchsorted(wanted, [before, before + len(here)])
        found[a:b] = at + here[wanted[a:b] - before]
        before += len(here)
    return found


def _displaced(begins: np.ndarray, shifts: np.ndarray, length: int) -> Iterator[tuple[slice, np.ndarray]]:
    """(slice, place elsewhere of each of its bytes), block by block, for pieces that begin at `begins` and move by `shifts`."""
    differences, carried = np.diff(shifts, prepend=0), 0
    for at in range(0, length, _BLOCK):
        size = min(_BLOCK, length - at)
        a, b = np.searchsorted(begins, [at, at + size])
        steps = np.ones(size, dtype=np.int64)  # each byte lies one further on than the last
        np.add.at(steps, begins[a:b] - at, differences[a:b])
        steps[0] += carried - (at == 0)
        places = np.cumsum(steps)
        carried = places[-1]
        yield slice(at, at + size), places


def _markers(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers begin, and the number of the text that each lies in."""
    found = np.flatnonzero((raw[:-2] == ord("<")) & (raw[2:] == ord(">")) & np.isin(raw[1:-1], list(b"PSM")))
    owner = np.searchsorted(offsets, found, side="right") - 1
    inside = found + _MARK <= offsets[owner + 1]
    return found[inside], owner[inside]


def _layout(out: np.ndarray, form: np.ndarray, prefix: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where prefix, middle and suffix begin in outputs that begin at `out`, from the pieces' sizes in bytes."""
    first = out + _MARK
    second = first + np.where(form == SPM, suffix, prefix) + _MARK
    return (np.where(form == SPM, second, first), out + 3 * _MARK + prefix + suffix, np.where(form == SPM, first, second))


def transform_batch(raw: np.ndarray, offsets: np.ndarray, draws: np.ndarray, transformed: int = TRANSFORMED,
                    suffix_first: int = SUFFIX_FIRST) -> dict[str, np.ndarray]:
    """Transform texts given as bytes end to end; `draws` has four random numbers for each text."""
    starts, ends = offsets[:-1], offsets[1:]
    firsts = (raw & 0xC0) != 0x80
    n = np.zeros(len(starts), dtype=np.int64)
    filled = np.flatnonzero(ends > starts)
    if len(filled):
        n[filled] = np.add.reduceat(firsts, starts[filled], dtype=np.int64)
    form = np.where(draws[:, 3] % 100 < suffix_first, SPM, PSM)
    form[(n == 0) | (draws[:, 2] % 100 >= transformed)] = PLAIN
    form[_markers(raw, offsets)[1]] = PLAIN

    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    at = np.clip(_places(firsts, (cuts + (np.cumsum(n) - n)[:, None]).ravel()).reshape(-1, 2), starts[:, None], ends[:, None])
    prefix, suffix = at[:, 0] - starts, ends - at[:, 1]
    out = np.r_[0, np.cumsum(ends - starts + 3 * _MARK * (form != PLAIN))]
    moved = np.stack(_layout(out[:-1], form, prefix, suffix), axis=1)
    begins = np.stack([starts, at[:, 0], at[:, 1]], axis=1)
    shifts = np.where((form == PLAIN)[:, None], (out[:-1] - starts)[:, None], moved - begins)

    output = np.empty(out[-1], dtype=np.uint8)
    for block, places in _displaced(begins.ravel(), shifts.ravel(), len(raw)):
        output[places] = raw[block]
    changed = form != PLAIN
    for marker, place in zip((PREFIX, MIDDLE, SUFFIX), moved[changed].T):
        for i, byte in enumerate(marker):
            output[place - _MARK + i] = byte
    return {"n": n, "form": form, "prefix": cuts[:, 0], "middle": cuts[:, 1] - cuts[:, 0], "output": output, "offsets": out}


def restore_batch(raw: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts (bytes, offsets) that outputs of `transform_batch` were made from."""
    changed = np.flatnonzero(form != PLAIN)
    found, owner = _markers(raw, offsets)
    found = found[form[owner] != PLAIN]
    if len(found) != 3 * len(changed):
        raise ValueError("an output does not have each of its three markers once")
    first, second, third = found.reshape(-1, 3).T  # the outer two stand where they do in both forms
    sizes = np.stack([second - first, third - second], axis=1) - _MARK
    flipped = form[changed] == SPM
    prefix, suffix = np.where(flipped, sizes[:, 1], sizes[:, 0]), np.where(flipped, sizes[:, 0], sizes[:, 1])

    lengths = np.diff(offsets)
    lengths[changed] -= 3 * _MARK
    out = np.r_[0, np.cumsum(lengths)]
    begins = np.repeat(out[:-1, None], 3, axis=1)
    begins[changed, 1] += prefix
    begins[changed, 2] = out[1:][changed] - suffix
    taken = np.repeat(offsets[:-1, None], 3, axis=1)
    taken[changed] = np.stack(_layout(offsets[:-1][changed], form[changed], prefix, suffix), axis=1)
    text = np.empty(out[-1], dtype=np.uint8)
    for block, places in _displaced(begins.ravel(), (taken - begins).ravel(), len(text)):
        text[block] = raw[places]
    return text, out


def _strings(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def fill_in_middle(docs: DataFrame, seed: int = 1, transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """doc_id, n (code points), form, prefix_chars, middle_chars (NULL if plain) and output for every row of `docs`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.col("text").alias("text"), F.unhex(F.substring(digest, 1, 32)).alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in portions(batch["text"], _PORTION_BYTES):
                part = batch.slice(a, b - a)
                draws = np.frombuffer(b"".join(part["draws"].to_pylist()), dtype=">u4").reshape(-1, 4).astype(np.int64)
                found = transform_batch(*utf8_bytes(part["text"]), draws, transformed, suffix_first)
                plain = found["form"] == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found["n"]), pa.array(FORMS[found["form"]], pa.string()),
                     pa.array(found["prefix"], mask=plain), pa.array(found["middle"], mask=plain),
                     _strings(found["output"], found["offsets"])], names=schema.names)

    schema = StructType([rows.schema["doc_id"]]).add("n", "long").add("form", "string").add(
        "prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return rows.mapInArrow(run, schema)


def restore(formatted: DataFrame) -> DataFrame:
    """The rows of `formatted`, with their `output` turned back into the original text as `restored`."""
    rows = formatted.select(*[c for c in formatted.columns if c != "restored"])
    codes = {name: code for code, name in enumerate(FORMS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in portions(batch["output"], _PORTION_BYTES):
                part = batch.slice(a, b - a)
                form = np.array([codes[name] for name in part["form"].to_pylist()], dtype=np.int64)
                text = restore_batch(*utf8_bytes(part["output"]), form)
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(*text)], names=schema.names)

    schema = StructType([*rows.schema.fields]).add("restored", "string")
    return rows.mapInArrow(run, schema)


def middle_report(docs: DataFrame) -> DataFrame:
    """How each row of `docs` was transformed, with digests of the output and of the text restored from it."""
    return restore(fill_in_middle(docs)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform every document for fill-in-the-middle training, and restore it again."""
    return middle_report(read(spark, tables_dir, "documents"))
