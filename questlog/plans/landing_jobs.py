"""Jobs over single landed sources: routing, quarantine, ingest and page extraction.

Each job takes a Spark session and the folder holding the landed tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.timefmt import hour_start
from questlog.operators import activity, ingest, responses, unlocks
from questlog.plans.context import Landing
from questlog.sources.landed import SOURCES
from questlog.sources.warehouse import Warehouse, default_warehouse_root


def route_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row of the seven sources, classed usable / no_data / error by status."""
    return responses.route_by_status(Landing(spark, tables_dir).envelopes)


def rejected_responses(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Quarantine: rejected rows with their reason and whether a later good row replaced them.

    Writes one rejects table per source, together, and returns their rows as written.
    """
    land = Landing(spark, tables_dir)
    tables = {f"rejected_{name}": responses.rejected_responses(responses.envelope(land.raw(name), name))
              for name in SOURCES}
    store = Warehouse(spark, warehouse_root or default_warehouse_root(spark))
    version, _ = store.commit(tables)
    out = None
    for name in tables:
        part = store.read(name, version)
        out = part if out is None else out.unionByName(part)
    return out


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and key: the latest 2xx response with a body, and how often the key was fetched."""
    return responses.latest_responses(Landing(spark, tables_dir).envelopes)


def ingest_owned_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game of each account's latest usable owned-games response."""
    return Landing(spark, tables_dir).owned_games


def ingest_wishlist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wished games from the pages before each account's first empty page."""
    return Landing(spark, tables_dir).wishlist_pages


def ingest_played_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account and played console title, with parsed dates and durations."""
    return Landing(spark, tables_dir).played_titles


def ingest_catalog_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen catalog columns from each game's latest usable record."""
    return Landing(spark, tables_dir).catalog_games


def achievement_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed and total achievements and completion percent per account and game."""
    return Landing(spark, tables_dir).achievement_progress


def trophy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned and defined trophies of the first trophy set per account and title."""
    return Landing(spark, tables_dir).trophy_totals


def extract_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent and all-time review percent and count per app, from its latest usable store page."""
    return Landing(spark, tables_dir).store_pages.select(
        "steam_appid", "recent_reviews_percent", "recent_reviews_count", "all_reviews_percent", "all_reviews_count")


def extract_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short store description per app."""
    return Landing(spark, tables_dir).store_pages.select("steam_appid", "short_description")


def extract_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User tags per app, in page order."""
    return Landing(spark, tables_dir).store_pages.select("steam_appid", "tags")


def normalize_play_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last play of every played title as UTC instants."""
    return Landing(spark, tables_dir).played_titles.select(
        "account_id", "ps_np_title_id", "first_played", "last_played")


def normalize_playtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play duration of every played title in minutes."""
    return Landing(spark, tables_dir).played_titles.select("account_id", "ps_np_title_id", "playtime")


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's current rating of each game."""
    return Landing(spark, tables_dir).latest_ratings


def steam_store_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog links in the store category."""
    return ingest.steam_store_links(Landing(spark, tables_dir).raw("websites"))


def base_game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog games that are not mods, episodes or seasons."""
    return ingest.base_games(Landing(spark, tables_dir).raw("raw_catalog"))


def console_game_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played titles that are PS4 or native PS5 games."""
    return Landing(spark, tables_dir).console_titles.select("account_id", "ps_np_title_id", "title", "console")


def hourly_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the landing-health counts: rows per source, UTC hour and outcome."""
    env = Landing(spark, tables_dir).envelopes
    return (env.groupBy("source", hour_start(F.col("fetched_at")).alias("window_start"), "outcome")
            .agg(F.count("*").alias("n_rows")))


def play_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each account played between fetches of its library."""
    return activity.play_activity(Landing(spark, tables_dir).raw("raw_owned"))


def achievement_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each game's players who have unlocked each achievement."""
    return unlocks.achievement_rarity(Landing(spark, tables_dir).raw("raw_achievements"))


def achievement_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's years of achievements: how many, from which games, and the longest daily streak."""
    return unlocks.achievement_years(Landing(spark, tables_dir).raw("raw_achievements"))
