"""Fill-in-the-middle, the dataset manifest and benchmark decontamination against plain Python versions."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from questlog.llm import dataset_manifest, decontamination, fill_in_middle
from tests.llm.rows import documents, no_documents, odd_texts, sentence


def _middle(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("block", [61, fill_in_middle._BLOCK])
def test_middles_move_and_come_back(spark, monkeypatch, block):
    texts = odd_texts() + ["a<P>b", "<P", "P>x<", "<", "é", "👍🏽<M"] * 9
    texts = texts if block > 61 else [t for t in texts if len(t or "") < 9000]
    monkeypatch.setattr(fill_in_middle, "_BLOCK", block)
    monkeypatch.setattr(fill_in_middle, "_PORTION_BYTES", 5000)
    rows = fill_in_middle.restore(fill_in_middle.fill_in_middle(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id - 10]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _middle(r.doc_id, text)
        assert r.restored == (text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.middle_report(no_documents(spark)).count() == 0


def _join_runs(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree with 16 children a parent, from the leaves up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 16]).encode()).hexdigest() for i in range(0, len(below), 16)])
    return levels


def _siblings(levels: list[list[str]], i: int) -> str:
    found = ""
    for level in levels[:-1]:
        found += "".join(d for j, d in enumerate(level[i - i % 16 : i - i % 16 + 16]) if j != i % 16)
        i //= 16
    return found


def test_audit_equals_a_plain_tree(spark):
    sources = {None: 3, "": 1, "a": 4500, "b": 17, "ü": 16, **{f"s{i:02}": 1 for i in range(20)}}
    rows, leaves = [], {}
    for source, size in sources.items():
        for i in range(size):
            doc_id = 10 * i + len(source or "?")
            leaf = sha256(f"{source}/{doc_id}".encode()).hexdigest()
            leaves.setdefault(source, []).append((doc_id, leaf))
            rows.append((doc_id, source, leaf, leaf if i % 7 else sha256(leaf.encode()).hexdigest()))
    trees = {s: _join_runs([leaf for _, leaf in sorted(found)]) for s, found in leaves.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    trunk = _join_runs([trees[s][-1][0] for s in order])
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, current string").repartition(5)
    found = {(r.leaf, r.doc_id): r for r in dataset_manifest.audit(table).collect()}
    assert len(found) == len(rows)
    for doc_id, source, leaf, current in rows:
        r = found[leaf, doc_id]
        assert (r.subroot, r.root) == (trees[source][-1][0], trunk[-1][0])
        assert r.verified == (leaf == current) == (r.folded_root == r.root)
    for source, i in [(None, 2), ("a", 0), ("a", 4097), ("a", 4499), ("b", 16), ("s07", 0)]:
        doc_id, leaf = sorted(leaves[source])[i]
        path = _siblings(trees[source], i) + _siblings(trunk, order.index(source))
        assert found[leaf, doc_id].proof_sha256 == sha256(path.encode()).hexdigest()


def test_digests_of_rows_and_small_manifests(spark):
    docs = spark.createDataFrame([(1, "é", None), (None, "", 7)], "doc_id long, text string, n long")
    digests = {r[0] for r in docs.select(dataset_manifest.leaf_digest(*map(F.col, docs.columns))).collect()}
    assert digests == {sha256(x.encode()).hexdigest() for x in ("1:12:é-", "-0:1:7")}
    one = docs.select("doc_id", F.lit("s").alias("source"), F.lit("ab").alias("leaf"), F.lit("ab").alias("current"))
    alone = dataset_manifest.audit(one.limit(1)).first()
    assert (alone.subroot, alone.root, alone.verified) == ("ab", "ab", True)
    assert alone.proof_sha256 == sha256(b"").hexdigest()
    assert dataset_manifest.audit(one).filter("verified").count() == 2  # equal rows
    assert dataset_manifest.audit(one.limit(0)).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("bits", [64, decontamination.SET_BITS])
def test_benchmark_passages_are_found_and_removed(spark, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "SET_BITS", bits)  # a set this small lets almost all windows through
    rng = random.Random(5)
    tests = [" ".join(sentence(rng, n)) for n in (30, 30, 14, 10, 3, 1)]
    items = [*enumerate(tests), (6, None), (7, "?!"), (8, tests[0]), (None, tests[1]), (2, tests[2] + " more"), (9, "Ünï ß2")]
    a, b = tests[0].split(), tests[1].split()
    texts = [t for t in odd_texts() if t != "one"] + [
        f"Before; {tests[0].upper()}! After.", " ".join(a[:9]), " ".join(a[:10]), "x ".join(a), f"{'-'.join(a[3:15])} and {'  '.join(b)}",
        " ".join(b * 40), tests[4], "«Ünï» ß2…", "Ünï ß2", tests[5] * 2, tests[5]]
    wanted = {}
    for i, text in items:
        w = _words(text)
        for j in range(len(w) - min(10, len(w)) + 1 if w else 0):
            wanted.setdefault(tuple(w[j : j + 10]), set()).add(i)
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination_report(docs, benchmark).collect()}
    cleaned = {r.doc_id: r.text for r in decontamination.remove_benchmark_words(docs, benchmark).collect()}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and len(found) == len(cleaned) == len(texts)
    clean = set()
    for i, text in enumerate(texts, start=10):
        w, hit, ids = _words(text), set(), set()
        for length in {len(window) for window in wanted}:
            for j in range(len(w) - length + 1):
                if tuple(w[j : j + length]) in wanted:
                    hit |= set(range(j, j + length))
                    ids |= wanted[tuple(w[j : j + length])]
        names = sorted(str(x) for x in ids if x is not None)
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(names), bool(hit)), text
        assert r.items_sha256 == sha256(",".join(names).encode()).hexdigest()
        assert _words(cleaned[i]) == [x for j, x in enumerate(w) if j not in hit]
        if not hit:
            clean.add(i)
            assert cleaned[i] == text
    assert {r.doc_id for r in kept.collect()} == clean and 0 < len(clean) < len(texts)
    assert cleaned[10 + len(texts) - 11] == "Before; After."
    none = decontamination.contamination_report(docs, benchmark.limit(0))
    assert none.filter("contaminated").count() == 0 and none.count() == len(texts)
    assert decontamination.contamination_report(no_documents(spark), benchmark).count() == 0
