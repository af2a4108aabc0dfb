"""Ingest: flatten each key's counted response into table rows.

Each function takes a raw landed table and returns rows keyed like the
stored tables. Bodies are parsed with declared schemas on the map side,
into the few typed columns the job needs, before the per-key choice of the
counted response: the shuffle behind that choice then moves those columns
instead of response texts that run to hundreds of kilobytes.

`counted` stops after that choice. Its rows can be stored and merged with those
of later responses, so that what was parsed once is never parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions import text as X
from questlog.functions.numeric import percent_one_decimal
from questlog.functions.timefmt import duration_minutes, epoch_seconds_instant, iso_utc_instant
from questlog.sources import schemas as S
from questlog.sources.landed import SOURCES, has_text, is_2xx, latest, small_splits, usable_json, with_json


def _first_by(df: DataFrame, keys: list[str], order: list[Column], nullable_key: str) -> DataFrame:
    """Keep the first row per key in ``order``; rows whose key is NULL are all kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_n", F.row_number().over(w))
            .filter(F.col(nullable_key).isNull() | (F.col("_n") == 1)).drop("_n"))


def _counted_owned(raw_owned: DataFrame) -> DataFrame:
    source = SOURCES["raw_owned"]
    parsed = raw_owned.select(
        "account_id", "fetched_at", usable_json(source).alias("_usable"),
        F.from_json("body", S.OWNED_BODY)["response"]["games"].alias("games"))
    return latest(parsed, source.keys, F.col("_usable")).drop("_usable")


def owned_games(raw_owned: DataFrame) -> DataFrame:
    """One row per game of each account's latest usable owned-games response."""
    return owned_rows(_counted_owned(raw_owned))


def owned_rows(counted_owned: DataFrame) -> DataFrame:
    return counted_owned.select("account_id", F.explode("games").alias("g")).select(
        "account_id",
        F.col("g.appid").alias("steam_appid"),
        F.col("g.name").alias("title"),
        F.lit(True).alias("owned"),
        F.col("g.playtime_forever").cast("double").alias("playtime"),
        epoch_seconds_instant(F.col("g.rtime_last_played")).alias("last_played"),
    )


def _counted_wishlist(raw_wishlist: DataFrame) -> DataFrame:
    source = SOURCES["raw_wishlist"]
    empty = F.coalesce(
        (F.json_array_length("body") == 0) | (F.size(F.json_object_keys("body")) == 0), F.lit(False))
    parsed = raw_wishlist.select(
        "account_id", "page", "fetched_at", usable_json(source).alias("_usable"), empty.alias("is_empty"),
        F.from_json("body", S.WISHLIST_BODY).alias("entries"))
    return latest(parsed.repartition("account_id"), source.keys, F.col("_usable")).drop("_usable")


def wishlist_pages(raw_wishlist: DataFrame) -> DataFrame:
    """Wished games from each account's pages below its first empty page.

    The per-page pick and the per-account 'first empty page' both need the
    account's rows together, so the parsed pages are hash-partitioned by
    account once and both windows reuse that partitioning.
    """
    return wished_rows(_counted_wishlist(raw_wishlist))


def wished_rows(pages: DataFrame) -> DataFrame:
    first_empty = F.min(F.when(F.col("is_empty"), F.col("page"))).over(Window.partitionBy("account_id"))
    kept = (pages.withColumn("_first_empty", first_empty)
            .filter(F.col("_first_empty").isNull() | (F.col("page") < F.col("_first_empty"))))
    entries = kept.select("account_id", "page", F.explode("entries").alias("app", "entry"))
    rows = entries.select(
        "account_id", "page",
        F.col("app").try_cast("long").alias("steam_appid"),
        F.col("entry.name").alias("title"),
    )
    return _first_by(rows, ["account_id", "steam_appid"], [F.col("page")], "steam_appid").drop("page")


def counted_played_pages(raw_played: DataFrame) -> DataFrame:
    """Each account's counted play-history pages, with the parsed body in ``b``."""
    source = SOURCES["raw_played"]
    parsed = raw_played.select("account_id", "page", "fetched_at", usable_json(source).alias("_usable"),
                               F.from_json("body", S.PLAYED_BODY).alias("b"))
    return latest(parsed, source.keys, F.col("_usable")).drop("_usable")


def played_titles(raw_played: DataFrame) -> DataFrame:
    """One row per account and played title over all counted pages; a title on two pages keeps the lower page's."""
    return played_rows(counted_played_pages(raw_played))


def played_rows(pages: DataFrame) -> DataFrame:
    elements = pages.select(
        "account_id", "page", F.posexplode("b.titles").alias("pos", "t"))
    rows = elements.select(
        "account_id", "page", "pos",
        F.col("t.titleId").alias("ps_np_title_id"),
        F.col("t.name").alias("title"),
        F.col("t.category").alias("console"),
        duration_minutes(F.col("t.playDuration")).alias("playtime"),
        iso_utc_instant(F.col("t.firstPlayedDateTime")).alias("first_played"),
        iso_utc_instant(F.col("t.lastPlayedDateTime")).alias("last_played"),
        F.col("t.concept.genres").alias("genres"),
    )
    return _first_by(rows, ["account_id", "ps_np_title_id"], [F.col("page"), F.col("pos")],
                     "ps_np_title_id").drop("page", "pos")


def concept_title_ids(raw_played: DataFrame) -> DataFrame:
    """(account_id, concept_ids): title ids listed together in one concept of a counted page."""
    return concept_rows(counted_played_pages(raw_played))


def concept_rows(pages: DataFrame) -> DataFrame:
    return (pages.select("account_id", F.explode("b.titles").alias("t"))
            .select("account_id", F.col("t.concept.titleIds").alias("concept_ids"))
            .filter(F.size("concept_ids") > 0))


def _names(field: Column) -> Column:
    return F.when(F.size(field) > 0, F.transform(field, lambda x: x["name"]))


def catalog_records(raw_catalog: DataFrame) -> DataFrame:
    """Latest usable catalog record per game, parsed; ``igdb_id`` is the envelope key."""
    source = SOURCES["raw_catalog"]
    parsed = raw_catalog.select("igdb_id", "fetched_at", usable_json(source).alias("_usable"),
                                F.from_json("body", S.CATALOG_BODY).alias("b"))
    return latest(parsed, source.keys, F.col("_usable")).drop("_usable")


def catalog_games(raw_catalog: DataFrame) -> DataFrame:
    """The thirteen stored catalog columns from each game's latest usable record."""
    return catalog_rows(catalog_records(raw_catalog))


def catalog_rows(records: DataFrame) -> DataFrame:
    b = F.col("b")
    return records.select(
        b["id"].alias("igdb_id"),
        b["name"].alias("name"),
        epoch_seconds_instant(b["first_release_date"]).alias("first_release_date"),
        _names(b["platforms"]).alias("platforms"),
        b["rating"].alias("rating"),
        b["rating_count"].alias("rating_count"),
        b["aggregated_rating"].alias("critics_rating"),
        b["aggregated_rating_count"].alias("critics_rating_count"),
        b["summary"].alias("summary"),
        b["storyline"].alias("storyline"),
        _names(b["genres"]).alias("genres"),
        _names(b["themes"]).alias("themes"),
        _names(b["keywords"]).alias("keywords"),
    )


def catalog_facts(raw_catalog: DataFrame) -> DataFrame:
    """Facts used to choose between linked games: category, rating count, release date."""
    return fact_rows(catalog_records(raw_catalog))


def fact_rows(records: DataFrame) -> DataFrame:
    b = F.col("b")
    return records.select(
        "igdb_id",
        b["category"].alias("category"),
        b["total_rating_count"].alias("total_rating_count"),
        epoch_seconds_instant(b["first_release_date"]).alias("first_release_date"),
    )


def parsed_achievements(raw_achievements: DataFrame) -> DataFrame:
    """Every landed achievements response with its counts instead of its body, and whether the body was usable.

    These bodies are most of what lands. `counted` and the envelopes take these
    rows in place of the landed ones, so a job that needs both reads bodies once.
    """
    parsed = with_json(raw_achievements, "body", S.ACHIEVEMENTS_BODY).select(
        "account_id", "steam_appid", "fetched_at", "status", F.col("is_json").alias("body_ok"),
        has_text("body").alias("has_body"), F.col("json.playerstats").alias("stats"))
    achievements = F.col("stats.achievements")
    has_list = is_2xx() & F.coalesce(F.col("stats.success"), F.lit(False)) & achievements.isNotNull()
    completed = F.aggregate(achievements, F.lit(0), lambda acc, a: acc + F.coalesce(a["achieved"], F.lit(0)))
    return parsed.select(
        "account_id", "steam_appid", "fetched_at", "status", "body_ok", "has_body",
        F.when(has_list, completed).cast("int").alias("completed_achievements"),
        F.when(has_list, F.size(achievements)).cast("int").alias("total_achievements"))


def stored_achievements(raw_achievements: DataFrame) -> DataFrame:
    """`parsed_achievements`, checkpointed for a job that reads them from several branches."""
    with small_splits(raw_achievements.sparkSession):
        return parsed_achievements(raw_achievements).checkpoint()


def _counted_achievements(landed: DataFrame) -> DataFrame:
    source = SOURCES["raw_achievements"]
    parsed = parsed_achievements(landed) if "body" in landed.columns else landed
    return latest(parsed.drop("body_ok", "has_body"), source.keys,
                  is_2xx() | (F.col("status") == source.no_data_status)).drop("status")


def achievement_progress(raw_achievements: DataFrame) -> DataFrame:
    """Completed, total and percent of achievements from each key's latest 2xx or 400 response."""
    return progress_rows(_counted_achievements(raw_achievements))


def progress_rows(counted_achievements: DataFrame) -> DataFrame:
    return counted_achievements.select(
        "account_id", "steam_appid", "completed_achievements", "total_achievements",
        percent_one_decimal(F.col("completed_achievements"), F.col("total_achievements")).alias("achievement_progress"))


def trophy_totals(raw_trophies: DataFrame) -> DataFrame:
    """First trophy set of each key's latest usable response: id, progress, earned and defined sums."""
    return _counted_trophies(raw_trophies).drop("fetched_at")


def _counted_trophies(raw_trophies: DataFrame) -> DataFrame:
    source = SOURCES["raw_trophies"]
    first_set = F.get(F.get(F.from_json("body", S.TROPHIES_BODY)["titles"], 0)["trophyTitles"], 0)

    def tier_sum(tiers: Column) -> Column:
        return tiers["bronze"] + tiers["silver"] + tiers["gold"] + tiers["platinum"]

    parsed = (raw_trophies.withColumn("_set", first_set)
              .select("account_id", "ps_np_title_id", "fetched_at", usable_json(source).alias("_usable"),
                      F.col("_set.npCommunicationId").alias("ps_np_comm_id"),
                      F.col("_set.progress").cast("double").alias("trophy_weighted_progress"),
                      tier_sum(F.col("_set.earnedTrophies")).cast("int").alias("completed_trophies"),
                      tier_sum(F.col("_set.definedTrophies")).cast("int").alias("total_trophies")))
    return latest(parsed, source.keys, F.col("_usable")).select(
        "account_id", "ps_np_title_id", "fetched_at", "ps_np_comm_id", "trophy_weighted_progress",
        "completed_trophies", "total_trophies")


def store_page_facts(raw_store_pages: DataFrame) -> DataFrame:
    """Review statistics, short description and tags from each app's latest usable page.

    Pages are read into their six fields where they are scanned; the pick of
    each app's latest page then shuffles those fields, not the HTML. Every
    page is parsed once, however many accounts hold the app.
    """
    return _counted_store_pages(raw_store_pages).drop("fetched_at")


def _counted_store_pages(raw_store_pages: DataFrame) -> DataFrame:
    numbers = X.review_numbers(F.col("html"))
    n_spans = F.size(F.col("_numbers"))
    recent = F.get(F.col("_numbers"), 0)
    overall = F.when(n_spans == 1, F.get(F.col("_numbers"), 0)).otherwise(F.get(F.col("_numbers"), 1))

    def number(words: Column, i: int, kind: str) -> Column:
        return F.when(n_spans == 0, F.lit(0).cast(kind)).otherwise(F.get(words, i).try_cast(kind))

    usable = (raw_store_pages.filter(is_2xx() & has_text("html"))
              .withColumn("html", X.visible_markup(F.col("html"))))
    parsed = usable.withColumn("_numbers", numbers).select(
        "steam_appid", "fetched_at",
        number(recent, 0, "double").alias("recent_reviews_percent"),
        number(recent, 1, "int").alias("recent_reviews_count"),
        number(overall, 0, "double").alias("all_reviews_percent"),
        number(overall, 1, "int").alias("all_reviews_count"),
        X.description(F.col("html")).alias("short_description"),
        X.tags(F.col("html")).alias("tags"),
    )
    return latest(parsed, SOURCES["raw_store_pages"].keys)


_COUNTED = {
    "raw_owned": _counted_owned,
    "raw_wishlist": _counted_wishlist,
    "raw_achievements": _counted_achievements,
    "raw_store_pages": _counted_store_pages,
    "raw_played": counted_played_pages,
    "raw_trophies": _counted_trophies,
    "raw_catalog": catalog_records,
}


def counted(raw: DataFrame, source_name: str) -> DataFrame:
    """Each key's counted response, parsed: the key, fetched_at and the columns that the tables need."""
    return _COUNTED[source_name](raw)


def console_game_titles(played: DataFrame) -> DataFrame:
    """Played titles that are PS4 games or native PS5 games."""
    return played.filter(F.col("console").isin("ps4_game", "ps5_native_game"))


def steam_store_links(websites: DataFrame) -> DataFrame:
    """Catalog links in the store category (13), the only ones used to match store apps."""
    return websites.filter(F.col("category") == 13).select("website_id", "game", "url")


def base_games(raw_catalog: DataFrame) -> DataFrame:
    """Catalog games that are not mods (5), episodes (6) or seasons (7); NULL category kept."""
    b = F.col("b")
    return (catalog_records(raw_catalog)
            .select(b["id"].alias("igdb_id"), b["name"].alias("name"), b["category"].alias("category"))
            .filter(~F.coalesce(F.col("category").isin(5, 6, 7), F.lit(False))))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each person's current rating of each game, and how many distinct ratings were given.

    A plain aggregation (``max_by``), so the map side already keeps one row
    per key before the shuffle.
    """
    return ratings.groupBy("account_id", "igdb_id").agg(
        F.max_by("personal_rating", "rated_at").alias("personal_rating"),
        F.max("rated_at").alias("rated_at"),
        F.count_distinct("rated_at").alias("n_ratings"),
    )
