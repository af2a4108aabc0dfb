"""The landed tables of one folder and everything derived from them, built lazily.

``Landing(spark, tables_dir)`` exposes every intermediate result as a
DataFrame property. Properties are lazy plans, so a job pays only for what
it reads, and Catalyst prunes columns and pushes filters through the whole
chain down to the Parquet scans.

Jobs that build several outputs pass ``reuse_ingest=True`` so the parsed
platform rows, catalog and store pages are also checkpointed once instead of
being parsed again in each branch.

A few results are materialized with ``checkpoint()`` when first used: the
two resolved mappings (one row per distinct app or title, far smaller than
the landed data) and the per-account game rows. Each is read by several later steps of one job;
without the checkpoint Spark would recompute it in every branch, and the
checkpoint, written to the session's checkpoint folder, also survives the
loss of the executors that computed it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from questlog.operators import enrich, features, graph, ingest, resolve, responses
from questlog.sources.landed import SOURCES, read_table


class Landing:
    """Derived DataFrames over the landed tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, reuse_ingest: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.reuse_ingest = reuse_ingest

    def _shared(self, df: DataFrame) -> DataFrame:
        """Checkpoint an ingest result when this job reads it from several branches."""
        return df.checkpoint() if self.reuse_ingest else df

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def _parsed_achievements(self) -> DataFrame:
        return ingest.stored_achievements(self.raw("raw_achievements"))

    def landed(self, name: str) -> DataFrame:
        """All responses of a source; achievements already parsed where this job reads them from several branches."""
        return self._parsed_achievements if self.reuse_ingest and name == "raw_achievements" else self.raw(name)

    def counted(self, name: str) -> DataFrame:
        """The counted responses of a source, parsed."""
        return ingest.counted(self.landed(name), name)

    # -- responses ---------------------------------------------------------
    @cached_property
    def envelopes(self) -> DataFrame:
        return responses.all_envelopes({name: self.raw(name) for name in SOURCES})

    # -- ingest ------------------------------------------------------------
    @cached_property
    def owned_games(self) -> DataFrame:
        return self._shared(ingest.owned_rows(self.counted("raw_owned")))

    @cached_property
    def wishlist_pages(self) -> DataFrame:
        return self._shared(ingest.wished_rows(self.counted("raw_wishlist")))

    @cached_property
    def played_titles(self) -> DataFrame:
        return self._shared(ingest.played_rows(self.counted("raw_played")))

    @cached_property
    def console_titles(self) -> DataFrame:
        return ingest.console_game_titles(self.played_titles)

    @cached_property
    def concepts(self) -> DataFrame:
        return ingest.concept_rows(self.counted("raw_played"))

    @cached_property
    def catalog_games(self) -> DataFrame:
        return self._shared(ingest.catalog_rows(self.counted("raw_catalog")))

    @cached_property
    def catalog_facts(self) -> DataFrame:
        return ingest.fact_rows(self.counted("raw_catalog"))

    @cached_property
    def achievement_progress(self) -> DataFrame:
        return ingest.progress_rows(self.counted("raw_achievements"))

    @cached_property
    def trophy_totals(self) -> DataFrame:
        return self.counted("raw_trophies").drop("fetched_at")

    @cached_property
    def store_pages(self) -> DataFrame:
        return self._shared(self.counted("raw_store_pages").drop("fetched_at"))

    @cached_property
    def latest_ratings(self) -> DataFrame:
        return ingest.latest_ratings(self.raw("ratings"))

    # -- platform tables ----------------------------------------------------
    @cached_property
    def library_progress(self) -> DataFrame:
        """Library rows with achievements but without store-page facts."""
        return enrich.enrich_achievements(self.owned_games, self.achievement_progress)

    @cached_property
    def wished_games(self) -> DataFrame:
        """Wishlist rows in the library's shape, without store-page facts."""
        return enrich.conform_wishlist(self.wishlist_pages)

    @cached_property
    def steam_library(self) -> DataFrame:
        return enrich.steam_table(self.library_progress, self.store_pages)

    @cached_property
    def steam_wishlist(self) -> DataFrame:
        return enrich.steam_table(self.wished_games, self.store_pages)

    @cached_property
    def ps_played_titles(self) -> DataFrame:
        return enrich.played_table(self.console_titles, self.trophy_totals)

    @cached_property
    def store_games(self) -> DataFrame:
        return enrich.union_store_games(self.owned_games, self.wishlist_pages)

    # -- identity resolution -------------------------------------------------
    @cached_property
    def store_app_ids(self) -> DataFrame:
        return resolve.store_app_ids(self.owned_games, self.wishlist_pages)

    @cached_property
    def url_matches(self) -> DataFrame:
        return resolve.match_by_url(self.store_app_ids, ingest.steam_store_links(self.raw("websites")))

    @cached_property
    def store_resolved(self) -> DataFrame:
        return resolve.resolve_store_appids(self.store_app_ids, self.url_matches, self.catalog_facts).checkpoint()

    @cached_property
    def console_title_names(self) -> DataFrame:
        return resolve.console_titles_distinct(self.console_titles)

    @cached_property
    def title_candidates(self) -> DataFrame:
        return resolve.match_by_title(self.console_title_names, self.catalog_games)

    @cached_property
    def scored_candidates(self) -> DataFrame:
        return resolve.score_title_pairs(self.title_candidates)

    @cached_property
    def title_resolved(self) -> DataFrame:
        return resolve.resolve_console_titles(self.console_title_names, self.scored_candidates).checkpoint()

    @cached_property
    def attached(self) -> DataFrame:
        return resolve.attach_catalog_ids(self.store_games, self.store_resolved,
                                          self.console_titles, self.title_resolved)

    @cached_property
    def id_mapping(self) -> DataFrame:
        return resolve.build_id_mapping(self.store_resolved, self.console_titles, self.title_resolved)

    @cached_property
    def catalog_ids(self) -> DataFrame:
        return resolve.distinct_catalog_ids(self.id_mapping)

    @cached_property
    def igdb_data(self) -> DataFrame:
        return resolve.referenced_catalog(self.catalog_games, self.catalog_ids)

    def crosswalk_components(self) -> DataFrame:
        nodes, edges = graph.crosswalk_graph(self.url_matches, self.store_resolved, self.console_titles,
                                             self.title_resolved, self.concepts)
        return graph.label_components(nodes, edges)

    # -- learning rows -------------------------------------------------------
    @cached_property
    def game_rows(self) -> DataFrame:
        """The rows of `games_data` as a plan, for a job that reads them once and only some of their columns."""
        return features.build_games_data(self.library_progress, self.wished_games, self.ps_played_titles,
                                         self.store_pages, self.store_resolved, self.title_resolved, self.igdb_data,
                                         self.latest_ratings)

    @cached_property
    def games_data(self) -> DataFrame:
        return self.game_rows.checkpoint()

    @cached_property
    def filled(self) -> DataFrame:
        return features.fill_defaults(self.games_data)

    @cached_property
    def clean_labels(self) -> DataFrame:
        return features.normalize_labels(self.filled)

    @cached_property
    def deduped(self) -> DataFrame:
        return features.dedupe_games(self.filled)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return features.label_vocabulary(self.clean_labels)

    @cached_property
    def encoded(self) -> DataFrame:
        return features.multi_hot_encode(self.clean_labels)

    @cached_property
    def labeled(self) -> DataFrame:
        return features.split_labeled(self.games_data)

    @cached_property
    def splits(self) -> DataFrame:
        return features.train_validation_split(self.labeled)
