"""Toxicity scores from a subsequence string-kernel SVM.

Insults are learnt from labelled documents: pieces of words that many toxic
sentences and hardly any clean ones hold are the positive examples, pieces of
clean sentences the negative ones. Signs within words are left out, the kernel
tolerates gaps, and the positive examples are also learnt with one more letter
inside, so most insults altered in these ways are still found. A text's score follows its
most suspicious words, wherever in the text they stand.

The model is trained on a bounded sample (`EXAMPLES` documents a class); every
text is scored whole. Defined results for odd input: NULL and empty texts
score like a text without suspicious pieces; without examples of both classes
every score is 0.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import string_kernel
from questlog.llm.samples import held_out, labelled_sample
from questlog.llm.storage import read

#: Labelled documents to learn from, of each class, at most.
EXAMPLES = 2500
_LANDMARKS = 128
#: Forms of each positive piece with one more letter, and what they weigh together against the piece itself.
_ALTERED, _ALTERED_WEIGHT = 8, 0.3
#: What toxic texts with disguised insults weigh against the texts themselves when scores are fitted.
_DISGUISED_WEIGHT = 0.1
#: A text is judged by so many of its words, the most suspicious ones.
_HIGHEST = 3
#: A word's decision value is cut off here; a sure insult has to count for more than a word that merely resembles one.
_LEAST, _MOST = -1.0, 4.0
#: Words scored once and remembered by a task, at most; then it starts anew.
_REMEMBERED = 300_000
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and not chr(c).isspace())
_SPELLED_OUT = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){3,}(?!\S)")
_SENTENCE_END = re.compile(r"[.!?\n]+")


def words(text: str) -> set[bytes]:
    """The distinct words in lower case without digits and signs; letters spelled out one by one also as a word."""
    found = set(text.lower().encode("utf-8", "ignore").translate(None, _NO_LETTERS).split())
    for spelled in _SPELLED_OUT.findall(text):
        found.add(spelled.replace(" ", "").lower().encode("utf-8", "ignore"))
    return found


class ToxicityModel:
    """Scores whole texts by their most suspicious words."""

    def __init__(self, pieces: string_kernel.PieceClassifier | None):
        self.pieces = pieces
        self.weights = np.zeros(_HIGHEST + 1)
        self._known: dict[bytes, float] = {}

    def highest(self, texts: list[str]) -> np.ndarray:
        """Decision values of each text's most suspicious words, highest first; a word's is that of its worst piece."""
        if len(self._known) > _REMEMBERED:
            self._known = {}
        found = [words(t) for t in texts]
        fresh = list(set().union(*found).difference(self._known))
        cut = [string_kernel.pieces(w) for w in fresh]
        if fresh:
            starts = np.cumsum([0, *map(len, cut[:-1])])
            values = np.maximum.reduceat(self.pieces.decide([p for c in cut for p in c]), starts)
            self._known.update(zip(fresh, values.tolist()))
        known = self._known
        top = [heapq.nlargest(_HIGHEST, (known[w] for w in ws)) for ws in found]
        return np.clip([t + [_LEAST] * (_HIGHEST - len(t)) for t in top], _LEAST, _MOST)

    def disguised(self, text: str, rng: np.random.Generator) -> str:
        """The distinct words of a text that was judged before, the suspicious ones with one more letter inside."""
        found = sorted(words(text))
        for n, word in enumerate(found):
            if len(word) > 1 and self._known.get(word, _LEAST) > 0:
                at = rng.integers(1, len(word))
                found[n] = word[:at] + bytes([rng.integers(97, 123)]) + word[at:]
        return b" ".join(found).decode("utf-8", "ignore")

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.pieces is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-3 * (self.highest(texts) @ self.weights[:-1] + self.weights[-1])))


def train(examples: list[tuple[int, str]]) -> ToxicityModel:
    """A model from (label, text) pairs with labels 0 and 1."""
    texts = {y: sorted({t for label, t in examples if label == y}) for y in (0, 1)}
    counts = {y: Counter(p for t in texts[y] for s in {s for s in _SENTENCE_END.split(t)}
                         for p in {p for w in words(s) for p in string_kernel.pieces(w)}) for y in (0, 1)}
    toxic, clean = counts[1], counts[0]
    least, ratio = min(10, max(4, len(texts[1]) // 30)), 10 * len(texts[1]) / max(1, len(texts[0]))
    ranked = sorted(toxic, key=lambda p: (-toxic[p], p))
    positive = {p: toxic[p] for p in ranked if len(p) > 3 and toxic[p] >= least and toxic[p] >= ratio * (clean[p] + 1)}
    common = sorted(clean, key=lambda p: (-clean[p], p))
    if not positive or not common:
        return ToxicityModel(None)
    rng = np.random.default_rng(0)
    learnt = Counter(positive)
    for piece, count in positive.items():
        for form in string_kernel.altered(piece, _ALTERED, rng):
            if form not in clean:
                learnt[form] += count * _ALTERED_WEIGHT / _ALTERED
    picked = rng.integers(0, len(common), 8000)
    negative = list(dict.fromkeys(common[:4000] + [common[i] for i in picked]))
    landmarks = list(dict.fromkeys([*positive][:_LANDMARKS] + common[: _LANDMARKS // 2]))
    for _ in range(2):  # the second time with the clean pieces that the first took for insults
        model = string_kernel.fit(learnt, {p: clean[p] for p in negative}, landmarks)
        values = model.decide(common)
        hardest = [common[i] for i in np.argsort(-values, kind="stable")[:6000] if values[i] > -0.5]
        negative = list(dict.fromkeys(negative + hardest))
    model = string_kernel.fit(learnt, {p: clean[p] for p in negative}, landmarks)
    trained = ToxicityModel(model)
    seen = [trained.highest(texts[y]) for y in (1, 0)]
    seen.append(trained.highest([trained.disguised(t, rng) for t in texts[1]]))
    y = np.repeat([1.0, -1.0, 1.0], [len(s) for s in seen])
    toxic_cost = len(seen[0]) ** -0.5
    cost = np.repeat([toxic_cost, len(seen[1]) ** -0.5, toxic_cost * _DISGUISED_WEIGHT], [len(s) for s in seen])
    trained.weights = string_kernel.fit_hinge(np.vstack(seen), y, cost)
    trained._known = {}
    return trained


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.scores(batch[i : i + 1000].fillna("").tolist()) for i in range(0, len(batch), 1000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labelled documents that are not held out."""
    return train(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), EXAMPLES))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity_model(docs, read(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
