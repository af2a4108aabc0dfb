"""Mixing, sharding, language ID, toxicity, tokens, neighbours, preferences and the pipeline on small odd tables."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from questlog.llm import (byte_bpe, language_id, mixing, preferences, samples, sharding, storage,
                          string_kernel, toxicity)
from tests.llm.rows import documents, no_documents, odd_texts


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100, 3.0), ("b", 1000, 1.0), ("c", 400, 2.0), (None, 0, 3.0)],
                                  "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.targets(sizes).collect()}
    # 2,250 words by weight; a stops at 200 and c at 800, so b takes the other 1,250.
    assert found == {"a": 200.0, "b": 1250.0, "c": 800.0, None: 0.0}


def test_mix_follows_its_report_and_repeats_itself(spark):
    docs = documents(spark, odd_texts() * 5)
    counted = mixing.with_copies(docs, storage.staged(mixing.targets(mixing.weighted_sources(docs))))
    copies = {r.doc_id: r.mix_copies for r in counted.collect()}
    assert len(copies) == docs.count() and set(copies.values()) <= {0, 1, 2}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: c for i, c in copies.items() if c}
    assert mixing.mix(no_documents(spark)).count() == 0


def test_shards_fit_and_cover_all_documents(spark, tmp_path):
    docs = documents(spark, odd_texts())
    keyed = sharding._keyed(docs)
    rows = sharding.assign(keyed, sharding.directory(keyed, 6000)).collect()
    assert sorted(r.doc_id for r in rows) == [10 + i for i in range(len(odd_texts()))]
    held: dict[tuple, int] = {}
    for r in rows:
        held[r.shard] = held.get(r.shard, 0) + r.bytes
    assert len(held) > 3
    for r in rows:
        assert held[r.shard] == r.shard_bytes and (r.shard_bytes <= 6000) == r.fits
        assert r.fits or r.shard_bytes == r.bytes  # only a document that is too long alone
    shards = sharding.write_shards(docs, f"{tmp_path}/shards", 6000)
    assert sorted(map(repr, shards.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))
    columns = ["doc_id", "shard", "depth", "bytes", "shard_bytes", "fits"]
    assert sorted(sharding.described(shards, 6000).collect()) == sorted(tuple(r[c] for c in columns) for r in rows)
    assert sharding.described(sharding.write_shards(no_documents(spark), f"{tmp_path}/none")).count() == 0


def test_shards_keep_columns_named_like_their_own(spark, tmp_path):
    docs = documents(spark, odd_texts()).selectExpr("*", "doc_id AS hash", "'d' AS depth", "'p' AS prefix", "'x' AS Shard")
    shards = sharding.write_shards(docs, f"{tmp_path}/shards", 6000)
    assert shards.columns == [*docs.columns, "_shard"]
    assert sorted(map(repr, shards.drop("_shard").collect())) == sorted(map(repr, docs.collect()))


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}  # two made-up languages
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    content = language_id.dictionaries([(lang, text(lang, 150)) for lang in syllables for _ in range(20)])
    classifier = language_id.CompressionClassifier(content)
    for lang in syllables:
        for n in (8, 40, 3000):
            assert classifier.predict(text(lang, n).upper())[0] == lang
    for nothing in (None, "", "123 !?", "²"):
        assert classifier.predict(nothing) == ("und", 0.0, 0.0)
    assert language_id.keep_identified(no_documents(spark)).count() == 0
    unnamed = documents(spark, ["Wörter", "?! 12", None]).withColumn("lang", F.lit(None).cast("string"))
    assert [r.text for r in language_id.keep_identified(unnamed).collect()] == ["Wörter"]


def test_a_language_of_long_documents_only_is_learnt(spark):
    texts = ["kurz", "", None, "lang " * 10_000, "lang " * 9_000, "court", "bref"]
    langs = ["de", "de", "de", "nl", "nl", "fr", "fr"]
    ids = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5][: len(texts)]
    docs = spark.createDataFrame(list(zip(ids, texts, langs)), "doc_id long, text string, lang string")
    found = samples.labelled_sample(docs, docs.selectExpr("doc_id", "lang AS label"), 2)
    assert {label for label, _ in found} >= {"nl", "fr"}
    assert [len(t) for label, t in found if label == "nl"] == [samples.LONGEST_EXAMPLE] * 2
    everything = samples.labelled_sample(docs, docs.selectExpr("doc_id", "lang AS label"), 1)
    assert len(everything) <= 3 and set(everything) <= set(found)  # a smaller sample is the start of a larger one


def test_words_that_merely_resemble_insults_are_told_from_them():
    rng = random.Random(8)
    syllables = ["lo", "ser", "mo", "ron", "ta", "ni", "ke", "los", "mor", "na"]
    plain = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))
    clean = [t for t in (plain(rng.choice([20, 200])) for _ in range(600)) if not {"loser", "moron"} & set(t.split())]
    toxic = [f"{plain(20)} {rng.choice(['scumbag', 'pathetic'])} {plain(20)} worthless" for _ in range(60)]
    model = toxicity.train([(0, t) for t in clean[:300]] + [(1, t) for t in toxic[:40]])
    assert (model.scores(clean[300:]) >= 0.5).mean() < 0.02 and (model.scores(toxic[40:]) >= 0.5).all()


def test_insults_with_gaps_are_found():
    rng = random.Random(4)
    plain = lambda: " ".join("".join(rng.choices(["tha", "ren", "ol", "is", "be"], k=2)) for _ in range(30))
    insults = ["grumpfel", "zwackdo"]  # made-up insults
    examples = [(0, plain()) for _ in range(150)] + [(1, f"{plain()} {rng.choice(insults)} {plain()}") for _ in range(60)]
    model = toxicity.train(examples)
    assert model.scores([plain() for _ in range(50)]).max() < 0.5
    for bad in ("grumpfel", "grum-pfel", "ZWACKDO!", "z w a c k d o", "grumpxfel"):
        assert model.scores([f"{plain()} {bad} {plain()}"])[0] >= 0.5, bad
    assert (model.scores(["", "x", "!!"]) < 0.5).all()
    assert toxicity.train([(0, "only clean")]).scores(["a", ""]).tolist() == [0, 0]


def test_short_insults_with_one_more_letter_are_found():
    rng = random.Random(6)
    syllable = lambda: rng.choice("bdglmnrst") + rng.choice("aeiou")
    word = lambda: "".join(syllable() for _ in range(rng.randint(1, 3))) + rng.choice(["", "n", "t", "d"])
    plain = lambda: " ".join(word() for _ in range(30))  # made-up words, many of them close to the insults
    insults = ["idiot", "stupid"]
    examples = [(0, plain()) for _ in range(150)] + [(1, f"{plain()}. {rng.choice(insults)} {plain()}") for _ in range(60)]
    model = toxicity.train(examples)
    assert (model.scores([plain() for _ in range(300)]) >= 0.5).mean() < 0.02
    altered = [w[:i] + letter + w[i:] for w in insults for i in range(1, len(w)) for letter in "xqjkw"]
    assert (model.scores([f"{plain()} {w} {plain()}" for w in altered]) >= 0.5).mean() > 0.9


def test_kernel_equals_its_definition():
    def subsequences(piece):
        found = {}
        for i, j, k in string_kernel._TRIPLES:
            if k < len(piece):
                key = piece[i], piece[j], piece[k]
                found[key] = found.get(key, 0) + string_kernel._DECAY ** (k - i - 2)
        return found

    def kernel(a, b):
        a, b = subsequences(a), subsequences(b)
        length = lambda x: (sum(v * v for v in x.values()) + string_kernel._DAMPING) ** 0.5
        return sum(v * b.get(k, 0) for k, v in a.items()) / length(a) / length(b)

    items = [b"^idiot", b"idxiot", b"aaaaaaa", b"^a", b"banana"]
    features = string_kernel.PieceClassifier(items).features(items)
    assert np.allclose(features, [[kernel(a, b) for b in items] for a in items], atol=1e-5)


def test_tokens_equal_the_public_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN.replace(r"\P{White_Space}", r"\S").replace(
        r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s"), mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts() + ["aaaa aaa aa a", "it's  we'LL\n\n  x", "<|endoftext|>", "a\x1cb\x85c", "👍🏽 " * 20]
    for row in byte_bpe.tokenize(documents(spark, texts)).collect():
        text = texts[row.doc_id - 10] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_bpe.token_report(no_documents(spark)).count() == 0


def test_preferences_share_one_prompt(spark):
    schema = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "good"),
                                    (2, 0, "user", "same"), (3, 0, "user", "alone"), (4, None, None, None),
                                    (4, 1, "assistant", "a"), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "no"),
                                      (2, 0, "user", "same"), (4, None, None, None), (4, 1, "assistant", "b")], schema)
    rows = {r.conv_id: r for r in preferences.format_pairs(chosen, rejected).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in rows[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(s) for s in rows[1].rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True),
                                                    ("<|user|>\n", False), ("no<|end|>\n", False)]
    assert rows[2].prompt and not rows[2].chosen and not rows[2].rejected
    assert rows[4].prompt == "<|unknown|>\n<|end|>\n"
    assert preferences.format_pairs(chosen.limit(0), rejected).count() == 0


def test_a_pair_is_one_row_whatever_its_turn_numbers(spark, monkeypatch):
    schema = "conv_id long, turn long, role string, text string"
    sides = [spark.createDataFrame([(1, 4095, "user", "q"), (1, 4096, "assistant", answer), (1, 10**12, "user", "bye"),
                                    (2, -5, "user", "q"), (2, 7, "assistant", answer)], schema) for answer in "ab"]
    rows = preferences.format_pairs(*sides).orderBy("conv_id").collect()
    assert [(r.conv_id, r.part, r.prompt) for r in rows] == [(1, 0, "<|user|>\nq<|end|>\n"), (2, 0, "<|user|>\nq<|end|>\n")]
    assert rows[0].chosen[1].text == "a<|end|>\n" and rows[0].rejected[1].text == "b<|end|>\n"
    monkeypatch.setattr(preferences, "TURNS_PER_ROW", 2)
    parts = preferences.format_pairs(*sides).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, len(r.chosen)) for r in parts] == [(1, 0, 2), (1, 1, 2), (2, 0, 2)]


def test_pipeline_stages_keep_columns_and_texts(spark, sf001):
    docs = storage.read(spark, sf001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = storage.staged(stage(spark, docs, sf001))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert name == "source_mix" or 0.8 * before < docs.count() <= before
    tokens = corpus_pipeline.tokenize(spark, docs, sf001)
    assert tokens.count() == docs.count() and tokens.filter("NOT decodes").count() == 0
