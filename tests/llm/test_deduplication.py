"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re

from questlog.llm import exact_dedup, near_duplicates, repeated_passages
from tests.llm.rows import documents, no_documents, odd_texts

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_equal_texts_share_the_smallest_id(spark):
    texts = odd_texts()
    plain = {10 + i: SPACES.sub(" ", t or "") for i, t in enumerate(texts)}
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in exact_dedup.duplicate_report(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in plain.items():
        same = [i for i, t in plain.items() if t == text]
        row = found[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), doc_id == min(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in found.items() if r.kept}


def test_chunks_join_to_the_text(spark):
    texts = [t for t in odd_texts() if t]
    df = documents(spark, texts).selectExpr("text").distinct()
    joined = df.select("text", exact_dedup.chunks(df["text"]).alias("c")).selectExpr("text = array_join(c, '') AS ok", "size(c) AS n")
    rows = joined.collect()
    assert all(r.ok for r in rows) and max(r.n for r in rows) > 20


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    sets = {}
    for i, text in enumerate(texts):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[10 + i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    low = min(component[a], component[b])
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_repeated_windows_match_brute_force(spark):
    texts = odd_texts(2)
    seen: dict[tuple, int] = {}
    expected = {}
    for i, text in enumerate(texts):
        w = words(text)
        kept = [True] * len(w)
        for j in range(len(w) - 49):
            if seen.setdefault(tuple(w[j : j + 50]), i) < i:
                kept[j : j + 50] = [False] * 50
        expected[10 + i] = (len(w), kept.count(False), " ".join(x for x, k in zip(w, kept) if k))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
             for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    assert found == expected


def test_empty_tables_and_missing_ids(spark):
    assert exact_dedup.duplicate_report(no_documents(spark)).count() == 0
    assert near_duplicates.near_duplicate_components(no_documents(spark)).count() == 0
    assert repeated_passages.remove_repeats(no_documents(spark)).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (7, text)], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.duplicate_report(docs).collect()} == {
        (None, 5, 5), (5, 5, 5), (7, 5, 5)}
    removed = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect())
    assert removed == [(0, 0), (0, 0), (5, 0), (5, 0), (7, 60)]
    assert near_duplicates.near_duplicate_components(docs).count() == 5


def test_texts_without_a_copy_survive_repeated_and_missing_ids(spark):
    long = lambda k: " ".join(f"w{i * k}" for i in range(40))
    rows = [(1, long(2)), (2, long(2)), (2, long(3)), (3, long(5)), (3, long(5)), (None, long(7)), (None, long(2)), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, row string")
    texts = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect())
    single = [(0, long(7)), (1, long(2)), (2, long(3)), (3, long(5))]
    assert texts(exact_dedup.drop_duplicates(docs)) == sorted(single + [(4, "")])
    assert texts(near_duplicates.keep_one_of_each(docs)) == sorted(single + [(4, ""), (4, "")])  # no words, no near copies


def test_long_texts_go_through_small_portions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PORTION_BYTES", 20_000)
    long = [f"w{i % 7001}x{i % 13}" for i in range(60_000)]
    docs = spark.createDataFrame([(3, " ".join(long)), (5, " ".join(long[:30_000] + ["new"] + long[30_001:])), (7, "a b c")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()} == {(3, 3), (5, 3), (7, 7)}
