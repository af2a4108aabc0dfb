"""Small documents for the tests. All texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 6))) for _ in range(n)]


def odd_texts(seed: int = 1) -> list[str | None]:
    """Plain texts, copies, near copies, shared passages, NULL, empty, blank, short and very long ones."""
    rng = random.Random(seed)
    base, passage, long = sentence(rng, 120), sentence(rng, 70), sentence(rng, 20_000)
    near = [w if i != 60 else "changed" for i, w in enumerate(base)]
    return [" ".join(base), "\t".join(base), " ".join(base), " ".join(near), " ".join(base[:60] + sentence(rng, 60)),
            " ".join(sentence(rng, 30) + passage), " ".join(passage + sentence(rng, 10)), " ".join(passage[:49]),
            None, "", " ", "one", "one two", "ONE two", " ".join(long), " ".join(long[:9_000] + ["x"] + long[9_001:]),
            "a " * 3000, "x" * 5000, "日本語 текст é ２ ½ \x00   end", *[" ".join(sentence(rng, 80)) for _ in range(10)]]


def documents(spark, texts: list[str | None]):
    """A table of documents with ids from 10 on, and two extra columns with names that operators might use."""
    rows = [(10 + i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'kept' AS band", "1 AS rank").repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
