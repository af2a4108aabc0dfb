"""Language identification by compression.

Each language gets a dictionary: a few dozen kilobytes of its own text. A text
is compressed once with every dictionary, in blocks, over its whole length;
the language whose dictionary gives the fewest bytes wins. When the two best
are nearly equal the text is rejected.

Only lower-case letters count, so signs, digits and capitals don't matter.
Defined results for odd input: a text that is NULL or has no letter gets `und`
and is rejected; equal sizes go to the language first in the alphabet. The
dictionaries come from a bounded sample (`EXAMPLES` documents a language).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.samples import held_out, labelled_sample
from questlog.llm.storage import read

#: Documents that a language's dictionary is made from, at most, and what each gives to it.
EXAMPLES, EXAMPLE_BYTES = 150, 1024
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 2048
#: Compression levels for most texts, and for texts of up to `SHORT_BYTES`, where every byte counts.
LEVEL, SHORT_LEVEL, SHORT_BYTES = 5, 12, 400
#: A text is rejected when the best language saves less than this share of the second best's bytes.
LEAST_MARGIN = 0.002
UNDETERMINED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The text's words in lower case, without digits and signs; empty if it has no letter."""
    plain = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return plain.encode("utf-8", "ignore") if any(map(str.isalpha, plain)) else b""


def dictionaries(examples: list[tuple[str, str]]) -> dict[str, bytes]:
    """Raw dictionary content per language, from (language, text) pairs."""
    content: dict[str, bytearray] = {}
    for language, text in examples:
        plain = letters(text)
        start = max(0, (len(plain) - EXAMPLE_BYTES) // 2)  # from the middle, past any common opening
        content.setdefault(language, bytearray()).extend(plain[start : start + EXAMPLE_BYTES] + b" ")
    return {k: bytes(v[-DICTIONARY_BYTES:]) for k, v in sorted(content.items()) if len(v) >= 8}


class CompressionClassifier:
    def __init__(self, content: dict[str, bytes]):
        self.languages = list(content)
        self._compressors = [self._compressor(raw, LEVEL) for raw in content.values()]
        self._thorough = [self._compressor(raw, SHORT_LEVEL) for raw in content.values()]

    @staticmethod
    def _compressor(raw: bytes, level: int) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=dictionary, level=level, write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin): score is 0 to 1, margin the share of bytes saved against the second best."""
        plain = letters(text)
        if not plain or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        compressors = self._thorough if len(plain) <= SHORT_BYTES else self._compressors
        blocks = [plain[i : i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], dtype=float)
        best = int(sizes.argmin())
        second = np.delete(sizes, best).min() if len(sizes) > 1 else 2 * sizes[best]
        share = np.exp(-40 * (sizes / sizes[best] - 1))
        return self.languages[best], float(1 / share.sum()), float(1 - sizes[best] / second)


def language(text: Column, content: dict[str, bytes]) -> Column:
    """A struct of lang_pred, score and margin for each text."""

    @F.pandas_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(content)
        for batch in batches:
            yield pd.DataFrame([classifier.predict(t) for t in batch], columns=["lang_pred", "score", "margin"])

    return predict(text)


def language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Learn the dictionaries from the documents that have a language and are not held out."""
    return dictionaries(labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), EXAMPLES))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, whose language is clear.

    Where no language can be learnt, because no row names one, all texts with letters stay.
    """
    content = language_dictionaries(docs)
    if not content:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("row"), language(docs["text"], content).alias("found"))
    clear = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.margin") >= LEAST_MARGIN)
    return found.filter(clear).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    docs = read(spark, tables_dir, "documents")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language(F.col("text"), language_dictionaries(docs)).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score", "found.margin",
                    (F.col("found.lang_pred").eqNullSafe(UNDETERMINED) | (F.col("found.margin") < LEAST_MARGIN))
                    .alias("rejected")))
