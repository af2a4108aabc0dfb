"""Identity resolution: map store apps and console titles to one catalog game each.

Store apps are matched through the catalog's store links. A substring test
(``url contains '/app/<id>'``) would plan as a nested-loop join, so each link
is instead reduced to the app ids it names (every digit run after '/app/')
and matched with an equi-join on the app id.

Console titles are matched by shared lowercase words, ranked, and scored by
character similarity.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions import text as X
from questlog.functions.similarity import score_pairs
from questlog.operators.alike import nearest_sets

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
MAX_CANDIDATES = 500
FREQUENT_WORD_NAMES = 5000  # a word held by more catalog names than this is looked up in a row over all names
EXCLUDED_CATEGORIES = (5, 6, 7)  # mods, episodes, seasons


def store_app_ids(owned: DataFrame, wished: DataFrame) -> DataFrame:
    """Distinct app ids of all libraries and wishlists."""
    return owned.select("steam_appid").unionByName(wished.select("steam_appid")).distinct()


def link_app_ids(store_links: DataFrame) -> DataFrame:
    """(website_id, game, steam_appid) for every app id a store link names after '/app/'.

    A digit run is the whole id (greedy match), so '/app/4000' names 4000 and
    never 400. Runs with a leading zero or beyond bigint name no app id.
    """
    runs = F.array_distinct(F.regexp_extract_all("url", F.lit(r"/app/([0-9]+)"), 1))
    return (store_links.select("website_id", "game", F.explode(runs).alias("digits"))
            .filter(F.col("digits").rlike(r"^(0|[1-9][0-9]{0,18})$"))
            .select("website_id", "game", F.col("digits").try_cast("long").alias("steam_appid"))
            .filter(F.col("steam_appid").isNotNull()))


def match_by_url(app_ids: DataFrame, store_links: DataFrame) -> DataFrame:
    """Every (app, link) match with the link's game and the app's number of matching links."""
    matches = app_ids.join(link_app_ids(store_links), "steam_appid")
    return matches.select(
        "steam_appid", "website_id", F.col("game").alias("igdb_id"),
        F.count("*").over(Window.partitionBy("steam_appid")).alias("n_links"),
    )


def resolve_store_appids(app_ids: DataFrame, url_matches: DataFrame, facts: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One catalog game per app id, or NULL.

    A single matching link is taken as is. Among several, games with a
    catalog record that are not mods, episodes or seasons compete: most
    rated first, then earliest release (missing = ``as_of``), then lowest id.
    """
    f = facts.select("igdb_id", F.lit(True).alias("_has_facts"), "category",
                     "total_rating_count", "first_release_date")
    cands = url_matches.join(f, "igdb_id", "left")
    allowed = (F.col("n_links") == 1) | (
        F.coalesce(F.col("_has_facts"), F.lit(False))
        & ~F.coalesce(F.col("category").isin(*EXCLUDED_CATEGORIES), F.lit(False)))
    order = Window.partitionBy("steam_appid").orderBy(
        allowed.desc(),
        F.coalesce(F.col("total_rating_count"), F.lit(0)).desc(),
        F.coalesce(F.col("first_release_date"), F.lit(as_of)).asc(),
        F.col("igdb_id").asc(),
    )
    chosen = (cands.withColumn("_allowed", allowed)
              .withColumn("_n", F.row_number().over(order)).filter("_n = 1")
              .select("steam_appid", F.when(F.col("_allowed"), F.col("igdb_id")).alias("igdb_id"), "n_links"))
    return (app_ids.join(chosen, "steam_appid", "left")
            .select("steam_appid", "igdb_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def console_titles_distinct(console_titles: DataFrame) -> DataFrame:
    return console_titles.select("title").filter(F.col("title").isNotNull()).distinct()


def match_by_title(titles: DataFrame, catalog: DataFrame, limit: int = MAX_CANDIDATES,
                   frequent_over: int = FREQUENT_WORD_NAMES) -> DataFrame:
    """Up to ``limit`` candidate games per title that share at least one word with it.

    Rank: most shared words, then closest name length, then lowest id. Titles
    look names up by their words, in blocks; a common word never pairs a title
    with every name that holds it. ``frequent_over`` only says from how many
    names on a word is looked up in another form. Titles and names are
    checkpointed, as they are counted first.
    """
    t = (titles.select("title", X.clean_title(F.col("title")).alias("_clean"))
         .select("title", F.length("_clean").alias("clean_len"), X.tokens(F.col("_clean")).alias("t_toks"))
         .checkpoint())
    c = (catalog.select("igdb_id", "name").filter(F.col("name").isNotNull())
         .select("igdb_id", "name", F.length("name").alias("name_len"), X.tokens(F.col("name")).alias("c_toks"))
         .checkpoint())
    pairs = nearest_sets(t, c, ("t_toks", "c_toks"), ("clean_len", "name_len"), limit, _more_words_then_length, frequent_over)
    rank = Window.partitionBy("title").orderBy(
        F.col("n_shared").desc(), F.abs(F.col("name_len") - F.col("clean_len")).asc(), F.col("igdb_id").asc())
    return (pairs.withColumn("search_rank", F.row_number().over(rank))
            .filter(F.col("search_rank") <= limit)
            .select("title", "igdb_id", "name", "n_shared", "search_rank"))


def _more_words_then_length(clean_len: int, name_len: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
    return n_shared * 2**32 - np.abs(name_len - clean_len)


def score_title_pairs(candidates: DataFrame) -> DataFrame:
    """Candidates with the similarity score of (title, name).

    The score is a pure function of the two texts, so equal pairs score the
    same wherever they appear; rows are scored in place, without a shuffle.
    """
    return score_pairs(candidates, "title", "name")


def resolve_console_titles(titles: DataFrame, scored: DataFrame) -> DataFrame:
    """Most similar candidate per title (ties to the better search rank); NULL without candidates."""
    best = F.max(F.struct("score", (-F.col("search_rank")).alias("place"), "igdb_id")).alias("best")
    winners = scored.groupBy("title").agg(best).select("title", "best.igdb_id", "best.score")
    return titles.join(winners, "title", "left").select("title", "igdb_id", "score")


def attach_catalog_ids(store_games: DataFrame, store_resolved: DataFrame,
                       console_titles: DataFrame, title_resolved: DataFrame) -> DataFrame:
    """Every account's store app and console title with its catalog id (0 counts as NULL)."""
    steam = (store_games.groupBy("account_id", "steam_appid").agg(F.min("title").alias("title"))
             .join(store_resolved.select("steam_appid", "igdb_id"), "steam_appid", "left")
             .select(F.lit("steam").alias("platform"), "account_id",
                     F.col("steam_appid").cast("string").alias("platform_id"), "title", "igdb_id"))
    ps = (console_titles.join(title_resolved.select("title", "igdb_id"), "title", "left")
          .select(F.lit("playstation").alias("platform"), "account_id",
                  F.col("ps_np_title_id").alias("platform_id"), "title", "igdb_id"))
    return steam.unionByName(ps).withColumn("igdb_id", F.nullif(F.col("igdb_id"), F.lit(0).cast("long")))


def unresolved_games(attached: DataFrame) -> DataFrame:
    """Apps and titles with no catalog match, with a title and how many accounts hold them."""
    return (attached.filter(F.col("igdb_id").isNull())
            .groupBy("platform", "platform_id")
            .agg(F.min("title").alias("title"), F.count_distinct("account_id").alias("n_accounts")))


def build_id_mapping(store_resolved: DataFrame, console_titles: DataFrame,
                     title_resolved: DataFrame) -> DataFrame:
    """Crosswalk: full outer join of the store and console mappings on igdb_id (NULL never matches NULL).

    Unresolved ids (NULL igdb_id) can be a large share of both sides; they
    never match, so they bypass the join instead of all hashing to the one
    partition that holds the NULL key.
    """
    store = store_resolved.select(F.nullif("igdb_id", F.lit(0).cast("long")).alias("igdb_id"), "steam_appid").distinct()
    console = (console_titles.join(title_resolved.select("title", "igdb_id"), "title", "left")
               .select(F.nullif("igdb_id", F.lit(0).cast("long")).alias("igdb_id"), "ps_np_title_id").distinct())
    resolved_store = store.filter(F.col("igdb_id").isNotNull())
    resolved_console = console.filter(F.col("igdb_id").isNotNull())
    joined = resolved_store.join(resolved_console, "igdb_id", "full").select("igdb_id", "steam_appid", "ps_np_title_id")
    unresolved_store = store.filter(F.col("igdb_id").isNull()).select(
        "igdb_id", "steam_appid", F.lit(None).cast("string").alias("ps_np_title_id"))
    unresolved_console = console.filter(F.col("igdb_id").isNull()).select(
        "igdb_id", F.lit(None).cast("long").alias("steam_appid"), "ps_np_title_id")
    return joined.unionByName(unresolved_store).unionByName(unresolved_console)


def distinct_catalog_ids(id_mapping: DataFrame) -> DataFrame:
    return id_mapping.select("igdb_id").filter(F.col("igdb_id").isNotNull()).distinct()


def referenced_catalog(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows for exactly the referenced ids (a semi-join)."""
    return catalog.join(ids, "igdb_id", "left_semi")


def ambiguous_store_links(url_matches: DataFrame, store_resolved: DataFrame) -> DataFrame:
    """Apps whose matching links name two or more distinct games, with the chosen game."""
    multi = (url_matches.groupBy("steam_appid")
             .agg(F.count("*").alias("n_links"), F.count_distinct("igdb_id").alias("n_games"))
             .filter(F.col("n_games") >= 2))
    return multi.join(store_resolved.select("steam_appid", "igdb_id"), "steam_appid", "left")


def known_store_titles(store_games: DataFrame, store_resolved: DataFrame) -> DataFrame:
    """Store apps whose catalog game is known from links, each once, with one title (the smallest; NULL without any)."""
    titles = store_games.groupBy("steam_appid").agg(F.min("title").alias("title"))
    return store_resolved.filter("igdb_id != 0").select("steam_appid", "igdb_id").join(titles, "steam_appid", "left")


def title_match_accuracy(known: DataFrame, title_resolved: DataFrame) -> DataFrame:
    """How many titles are matched, and how many of them rightly, at each score that a match has.

    ``known`` has igdb_id and title, ``title_resolved`` the game and score found by title. The rows are
    counted per score first, so only 101 scores at most are ever added up.
    """
    found = title_resolved.select("title", F.col("igdb_id").alias("found_id"), "score")
    at_score = (known.join(found, "title", "left").groupBy(F.col("score").alias("min_score"))
                .agg(F.count("*").alias("n"), F.count(F.when(F.col("found_id") == F.col("igdb_id"), True)).alias("right")))
    at_least = Window.orderBy(F.col("min_score").desc_nulls_last())
    totals = at_score.select("min_score", F.sum("n").over(Window.partitionBy()).alias("n_cases"),
                             F.sum("n").over(at_least).alias("n_matched"), F.sum("right").over(at_least).alias("n_correct"))
    return totals.filter(F.col("min_score").isNotNull()).select(
        "*", (F.col("n_correct") / F.col("n_matched")).alias("precision"), (F.col("n_correct") / F.col("n_cases")).alias("recall"))
