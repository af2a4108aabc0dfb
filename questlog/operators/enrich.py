"""Enrichment: add achievements, store-page facts and trophies to platform rows.

Every enrichment is a left join from the platform rows, so no game is ever
dropped for lack of data. Store-page facts join on ``steam_appid`` only; a
hot app held by many accounts is a skewed key there, which adaptive query
execution splits (skew join) or broadcasts once it has measured the page side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.sources.schemas import LIBRARY_COLUMNS, PLAYED_COLUMNS

STORE_COLUMNS = ["recent_reviews_percent", "recent_reviews_count", "all_reviews_percent",
                 "all_reviews_count", "short_description", "tags"]
ACHIEVEMENT_COLUMNS = ["achievement_progress", "completed_achievements", "total_achievements"]


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def enrich_achievements(owned: DataFrame, progress: DataFrame) -> DataFrame:
    """Owned games with their achievement columns; NULL where there is no counted response."""
    return owned.join(progress, ["account_id", "steam_appid"], "left").select(
        "account_id", "steam_appid", "title", "owned", "playtime", "last_played", *ACHIEVEMENT_COLUMNS)


def conform_wishlist(wished: DataFrame) -> DataFrame:
    """Wished games in the library's shape: not owned, play and achievement columns NULL."""
    return wished.select(
        "account_id", "steam_appid", "title",
        F.lit(False).alias("owned"),
        F.lit(None).cast("double").alias("playtime"),
        F.lit(None).cast("timestamp").alias("last_played"),
        F.lit(None).cast("double").alias("achievement_progress"),
        F.lit(None).cast("int").alias("completed_achievements"),
        F.lit(None).cast("int").alias("total_achievements"),
    )


def union_store_games(owned: DataFrame, wished: DataFrame) -> DataFrame:
    """Library rows then wishlist rows, tagged with their origin; duplicates kept."""
    cols = ["account_id", "steam_appid", "title"]
    return (owned.select(*cols, F.lit("library").alias("origin"))
            .unionByName(wished.select(*cols, F.lit("wishlist").alias("origin"))))


def enrich_store_data(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Store games with the six store-page columns of their app; NULL when no usable page."""
    return games.join(pages, "steam_appid", "left")


def steam_table(games: DataFrame, pages: DataFrame) -> DataFrame:
    """A library-shaped table (library or wishlist) with store facts, in stored column order."""
    return _typed(enrich_store_data(games, pages), LIBRARY_COLUMNS)


def enrich_trophies(titles: DataFrame, trophies: DataFrame) -> DataFrame:
    """Played titles with their first trophy set; titles without one keep NULLs."""
    return titles.join(trophies, ["account_id", "ps_np_title_id"], "left")


def played_table(console_titles: DataFrame, trophies: DataFrame) -> DataFrame:
    """The console play table in stored column order."""
    return _typed(enrich_trophies(console_titles, trophies), PLAYED_COLUMNS)
