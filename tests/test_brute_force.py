"""Title resolution and crosswalk components against plain-Python brute force on the sf0.01 tables."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal

from questlog.functions.similarity import lcs_length_py
from questlog.operators import graph
from questlog.plans import identity_jobs
from questlog.plans.context import Landing

SPACE = re.compile(r"[\s\x1c-\x1f]+")


def words(text: str) -> set[str]:
    return {w for w in SPACE.split(text.lower()) if w}


def score(a: str, b: str) -> int:
    if a == b:
        return 100
    total = len(a) + len(b)
    return int((Decimal(200 * lcs_length_py(a, b)) / Decimal(total)).quantize(Decimal(1), ROUND_HALF_EVEN))


def test_console_titles_match_brute_force(spark, sf001):
    land = Landing(spark, sf001)
    titles = [r["title"] for r in land.console_title_names.collect()]
    catalog = [(r["igdb_id"], r["name"]) for r in land.catalog_games.collect() if r["name"] is not None]
    expected = {}
    for title in titles:
        clean = title.replace("®", "").replace("™", "")
        tw = words(clean)
        cands = [(len(tw & words(name)), abs(len(name) - len(clean)), igdb_id, name)
                 for igdb_id, name in catalog if tw & words(name)]
        cands.sort(key=lambda c: (-c[0], c[1], c[2]))
        ranked = [(score(title, name), rank, igdb_id) for rank, (_, _, igdb_id, name) in enumerate(cands[:500], 1)]
        best = min(ranked, key=lambda r: (-r[0], r[1])) if ranked else (None, None, None)
        expected[title] = (best[2], best[0])
    got = {r["title"]: (r["igdb_id"], r["score"]) for r in identity_jobs.resolve_console_titles(spark, sf001).collect()}
    assert got == expected


def test_components_match_union_find(spark, sf001):
    land = Landing(spark, sf001)
    nodes, edges = graph.crosswalk_graph(land.url_matches, land.store_resolved, land.console_titles,
                                         land.title_resolved, land.concepts)
    parent: dict[tuple, tuple] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    node_list = [(r["node_type"], r["node_id"]) for r in nodes.collect()]
    for n in node_list:
        find(n)
    for r in edges.collect():
        a, b = find((r["a"]["node_type"], r["a"]["node_id"])), find((r["b"]["node_type"], r["b"]["node_id"]))
        parent[a] = b
    smallest: dict[tuple, int] = {}
    for kind, node_id in node_list:
        if kind == "igdb":
            root = find((kind, node_id))
            smallest[root] = min(smallest.get(root, int(node_id)), int(node_id))
    expected = {n: smallest.get(find(n)) for n in node_list}
    got = {(r["node_type"], r["node_id"]): r["component_id"]
           for r in identity_jobs.crosswalk_components(spark, sf001).collect()}
    assert got == expected
