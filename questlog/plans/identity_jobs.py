"""Jobs that resolve store apps and console titles to catalog games and report on it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import reports, resolve
from questlog.plans.context import Landing

log = logging.getLogger(__name__)


def match_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog games whose store link points at each library or wishlist app."""
    return Landing(spark, tables_dir).url_matches


def resolve_store_appids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog game (or NULL) per library or wishlist app; logs how many stay unresolved."""
    resolved = Landing(spark, tables_dir).store_resolved
    missing = resolved.filter(F.col("igdb_id").isNull()).count()
    if missing:
        log.warning("%d store app ids have no catalog id", missing)
    return resolved


def match_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 500 candidate catalog games per played console title, by shared words."""
    return Landing(spark, tables_dir).title_candidates


def score_title_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character similarity (0-100) of each title and candidate name."""
    return Landing(spark, tables_dir).scored_candidates.select("title", "igdb_id", "name", "score")


def resolve_console_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar catalog game per console title, or NULL; logs how many stay unresolved."""
    resolved = Landing(spark, tables_dir).title_resolved
    missing = resolved.filter(F.col("igdb_id").isNull()).count()
    if missing:
        log.warning("%d console titles have no catalog id", missing)
    return resolved


def attach_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's store app and console title with its catalog id or NULL."""
    return Landing(spark, tables_dir).attached


def unresolved_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store apps and console titles that matched no catalog game."""
    return resolve.unresolved_games(Landing(spark, tables_dir).attached)


def distinct_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog ids the crosswalk refers to."""
    return Landing(spark, tables_dir).catalog_ids


def ambiguous_store_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store apps linked from two or more catalog games, with the game chosen for them."""
    land = Landing(spark, tables_dir)
    return resolve.ambiguous_store_links(land.url_matches, land.store_resolved)


def crosswalk_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of store apps, console titles and catalog games, labeled by smallest catalog id."""
    return Landing(spark, tables_dir).crosswalk_components().select(
        "node_type", "node_id", F.col("label").alias("component_id"))


def resolution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many store apps and console titles were matched to the catalog."""
    return reports.resolution_coverage(Landing(spark, tables_dir).attached)


def title_match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often title matching finds the right game at each minimum score, tried on store apps known from links."""
    land = Landing(spark, tables_dir, reuse_ingest=True)
    known = resolve.known_store_titles(land.store_games, land.store_resolved).checkpoint()
    titles = resolve.console_titles_distinct(known)
    scored = resolve.score_title_pairs(resolve.match_by_title(titles, land.catalog_games))
    return resolve.title_match_accuracy(known, resolve.resolve_console_titles(titles, scored))
