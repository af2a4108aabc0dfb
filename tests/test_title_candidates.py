"""Bounded title-candidate generation returns exactly the all-pairs top candidates."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from questlog.functions import text as X
from questlog.operators import alike, resolve
from questlog.plans.context import Landing


def all_pairs_top(titles, catalog, limit):
    """Brute force: every pair sharing a word, ranked, first ``limit`` per title."""
    t = (titles.select("title", X.clean_title(F.col("title")).alias("_c"))
         .select("title", F.length("_c").alias("cl"), F.explode(X.tokens(F.col("_c"))).alias("tok")))
    c = (catalog.filter(F.col("name").isNotNull())
         .select("igdb_id", "name", F.explode(X.tokens(F.col("name"))).alias("tok")))
    shared = t.join(c, "tok").groupBy("title", "cl", "igdb_id", "name").agg(F.count("*").cast("int").alias("n_shared"))
    w = Window.partitionBy("title").orderBy(F.col("n_shared").desc(), F.abs(F.length("name") - F.col("cl")),
                                            F.col("igdb_id"))
    return (shared.withColumn("search_rank", F.row_number().over(w)).filter(F.col("search_rank") <= limit)
            .select("title", "igdb_id", "name", "n_shared", "search_rank"))


@pytest.mark.parametrize("limit,frequent_over", [(500, 5000), (5, 3), (2, 1), (20, 10)])
def test_bounded_candidates_equal_all_pairs(spark, sf001, limit, frequent_over):
    land = Landing(spark, sf001)
    titles, catalog = land.console_title_names, land.catalog_games
    got = {tuple(r) for r in resolve.match_by_title(titles, catalog, limit, frequent_over).collect()}
    want = {tuple(r) for r in all_pairs_top(titles, catalog, limit).collect()}
    assert got == want


def test_names_of_many_frequent_words(spark):
    words = " ".join(f"w{i}" for i in range(30))
    titles = spark.createDataFrame([(words,), ("w1 other",)], "title string")
    catalog = spark.createDataFrame([(1, words), (2, words + " more"), (3, "w1"), (4, "w2 w1"), (5, None)],
                                    "igdb_id long, name string")
    got = {tuple(r) for r in resolve.match_by_title(titles, catalog, limit=3, frequent_over=1).collect()}
    assert got == {tuple(r) for r in all_pairs_top(titles, catalog, 3).collect()}
    assert (words, 1, words, 30, 1) in got


def test_a_block_of_titles_finds_a_bounded_number_of_candidates():
    assert alike.ASKED_PER_BLOCK * resolve.MAX_CANDIDATES <= 1_000_000
