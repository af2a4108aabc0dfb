"""Jobs that build, check and store the five warehouse tables.

A build quarantines the rejected responses of the sources it reads (one
rejects table per source), checks the candidate rows against
the tables' NOT NULL and UNIQUE rules, and only then writes a new committed
version of its table (see ``questlog.sources.warehouse``); readers keep
seeing the previous version until the commit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.labels import list_from_text, list_to_json
from questlog.operators import constraints, enrich, resolve, responses
from questlog.plans.context import Landing
from questlog.sources.landed import SOURCES
from questlog.sources.warehouse import Warehouse, stored_tables_root

log = logging.getLogger(__name__)

TABLES = ["steam_library", "steam_wishlist", "ps_played_titles", "id_mapping", "igdb_data"]
LIST_COLUMNS = ["platforms", "genres", "themes", "keywords"]


def _store(spark: SparkSession, tables_dir: str, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, stored_tables_root(spark, tables_dir, warehouse_root))


def candidates(land: Landing) -> dict[str, DataFrame]:
    """The rows each stored table would be built from, as its ingest produced them."""
    return {
        "steam_library": land.owned_games,
        "steam_wishlist": land.wishlist_pages,
        "ps_played_titles": land.played_titles,
        "igdb_data": land.catalog_games,
    }


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL and UNIQUE violations in the candidate rows of the four platform and catalog tables."""
    return constraints.check_constraints(candidates(Landing(spark, tables_dir)))


# The landed sources each stored table is built from.
TABLE_SOURCES = {
    "steam_library": ["raw_owned", "raw_achievements", "raw_store_pages"],
    "steam_wishlist": ["raw_wishlist", "raw_store_pages"],
    "ps_played_titles": ["raw_played", "raw_trophies"],
    "id_mapping": ["raw_owned", "raw_wishlist", "raw_played", "raw_catalog"],
    "igdb_data": ["raw_owned", "raw_wishlist", "raw_played", "raw_catalog"],
}


def quarantine_tables(land: Landing, sources: list[str]) -> dict[str, DataFrame]:
    """The rejects table of each source, one stored table per source (``rejected_<source>``)."""
    return {f"rejected_{name}": responses.rejected_responses(responses.envelope(land.landed(name), name))
            for name in sources}


def _build(spark: SparkSession, tables_dir: str, table: str, warehouse_root: str | None,
           checked: list[str]) -> DataFrame:
    land = Landing(spark, tables_dir)
    store = _store(spark, tables_dir, warehouse_root)
    all_candidates = candidates(land)
    if checked:
        constraints.assert_no_violations(constraints.check_constraints({t: all_candidates[t] for t in checked}))
    version, _ = store.commit({table: getattr(land, table), **quarantine_tables(land, TABLE_SOURCES[table])})
    return store.read(table, version)


def build_steam_library(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Owned games with achievements, reviews, description and tags, written as the steam_library table."""
    return _build(spark, tables_dir, "steam_library", warehouse_root, ["steam_library"])


def build_steam_wishlist(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Wished games in the library's shape with store facts, written as the steam_wishlist table."""
    return _build(spark, tables_dir, "steam_wishlist", warehouse_root, ["steam_wishlist"])


def build_ps_played_titles(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """PS4 and PS5 titles with play time, dates, genres and trophies, written as ps_played_titles."""
    return _build(spark, tables_dir, "ps_played_titles", warehouse_root, ["ps_played_titles"])


def build_id_mapping(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The crosswalk of catalog ids, store app ids and console title ids, written as id_mapping."""
    return _build(spark, tables_dir, "id_mapping", warehouse_root, [])


def build_igdb_data(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Catalog rows of exactly the games the crosswalk refers to, written as igdb_data."""
    return _build(spark, tables_dir, "igdb_data", warehouse_root, ["igdb_data"])


def refresh_warehouse(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild all five tables as one committed version and report their row counts.

    Any constraint violation stops the run before anything is written.
    Unresolved games are logged and stored beside the tables.
    """
    land = Landing(spark, tables_dir, reuse_ingest=True)
    tables = {**checked_tables(land), **quarantine_tables(land, list(SOURCES))}
    _, counts = _store(spark, tables_dir, warehouse_root).commit(tables, count=tuple(TABLES))
    return spark.createDataFrame([(name, counts[name]) for name in TABLES], "table_name string, n_rows bigint")


def checked_tables(land: Landing) -> dict[str, DataFrame]:
    """The five tables, the games of console titles and the unresolved games, once the constraints hold."""
    constraints.assert_no_violations(constraints.check_constraints(candidates(land)))
    unresolved = resolve.unresolved_games(land.attached)
    n_unresolved = unresolved.count()
    if n_unresolved:
        log.warning("%d store apps or console titles matched no catalog game", n_unresolved)
    return {**{name: getattr(land, name) for name in TABLES}, "title_games": land.title_resolved, "unresolved_games": unresolved}


def conform_wishlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wished games padded to the library's shape."""
    return enrich.conform_wishlist(Landing(spark, tables_dir).wishlist_pages)


def union_store_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library and wishlist games of all accounts, with their origin, duplicates kept."""
    return Landing(spark, tables_dir).store_games


def enrich_achievements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned games with achievement counts and progress."""
    land = Landing(spark, tables_dir)
    return enrich.enrich_achievements(land.owned_games, land.achievement_progress)


def enrich_store_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library and wishlist games with review statistics, description and tags."""
    land = Landing(spark, tables_dir)
    return enrich.enrich_store_data(land.store_games, land.store_pages).select(
        "account_id", "steam_appid", "origin", *enrich.STORE_COLUMNS)


def enrich_trophies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every played title with its first trophy set."""
    land = Landing(spark, tables_dir)
    return enrich.enrich_trophies(land.played_titles.select("account_id", "ps_np_title_id", "title"),
                                  land.trophy_totals)


def export_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table's list columns as JSON array text."""
    igdb = Landing(spark, tables_dir).igdb_data
    return igdb.select("igdb_id", *[list_to_json(F.col(c)).alias(c) for c in LIST_COLUMNS])


def import_list_columns(rendered: DataFrame) -> DataFrame:
    """Parse list columns stored as JSON or Python-literal text back into arrays."""
    return rendered.select("igdb_id", *[list_from_text(F.col(c)).alias(c) for c in LIST_COLUMNS])
