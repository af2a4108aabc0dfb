"""Reporting jobs over the built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlog.operators import reports, similar
from questlog.plans.context import Landing


def account_library_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: games owned and played, play hours, achievement progress, wishlist size."""
    land = Landing(spark, tables_dir)
    return reports.account_library_summary(land.library_progress, land.wishlist_pages)


def game_owner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store game: owners, players, play hours and wishers."""
    land = Landing(spark, tables_dir)
    return reports.game_owner_counts(land.owned_games, land.wishlist_pages)


def approx_game_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per catalog game across both platforms."""
    return reports.approx_game_owners(Landing(spark, tables_dir).attached)


def playtime_quantiles_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile play time per store game among its players."""
    return reports.playtime_quantiles_by_game(Landing(spark, tables_dir).owned_games)


def cross_platform_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games an account has on both platforms, with play hours on each."""
    land = Landing(spark, tables_dir)
    return reports.cross_platform_games(land.owned_games, land.console_titles,
                                        land.store_resolved, land.title_resolved)


def wishlist_owned_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games an account owns and still wishes for."""
    land = Landing(spark, tables_dir)
    return reports.wishlist_owned_overlap(land.owned_games, land.wishlist_pages)


def completed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games with every achievement or every trophy earned."""
    land = Landing(spark, tables_dir)
    return reports.completed_games(land.library_progress, land.ps_played_titles)


def tag_playtime_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each account's play hours spread over clean tags."""
    return reports.tag_playtime_share(Landing(spark, tables_dir).games_data)


def similar_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 catalog games most like each one by genres, themes and keywords."""
    return similar.similar_games(Landing(spark, tables_dir).catalog_games)
