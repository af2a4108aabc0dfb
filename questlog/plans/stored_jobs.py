"""Jobs over the stored tables: reading one version of them, and bringing them up to date.

An update parses only the responses that landed since the last one. Each key's
counted response is kept in parsed form beside the tables and merged with the
new ones (the latest counts), so updates in any order and any number of
repeats give what a full rebuild gives. The tables then follow from those
parsed rows, also where only another source changed. Parsed rows and tables are
written first and published together: after a stop, the last version is whole.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import features, ingest, responses
from questlog.operators.enrich import ACHIEVEMENT_COLUMNS
from questlog.plans.context import Landing
from questlog.plans.table_jobs import TABLES, checked_tables, refresh_warehouse
from questlog.sources.landed import SOURCES, latest
from questlog.sources.warehouse import Warehouse, new_version, stored_tables_root

TABLE_KEYS = {
    "steam_library": ["account_id", "steam_appid"],
    "steam_wishlist": ["account_id", "steam_appid"],
    "ps_played_titles": ["account_id", "ps_np_title_id"],
    "id_mapping": ["igdb_id", "steam_appid", "ps_np_title_id"],
    "igdb_data": ["igdb_id"],
}
FIRST_CUT = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
_LOG, _POSITION = "landed_log", "landed_until"


class StoredTables:
    """The tables of the last refresh, all of one version; they are refreshed first only if there are none."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse_root: str | None = None):
        self.store = Warehouse(spark, stored_tables_root(spark, tables_dir, warehouse_root))
        self.version = self.store.newest_version([*TABLES, "title_games"])
        if self.version is None:
            refresh_warehouse(spark, tables_dir, warehouse_root)
            self.version = self.store.newest_version([*TABLES, "title_games"])

    def read(self, name: str) -> DataFrame:
        return self.store.read(name, self.version)

    def games_data(self, ratings: DataFrame) -> DataFrame:
        """One row per account and catalog game, put together from the stored tables."""
        columns = ["account_id", "steam_appid", "title", "owned", "playtime", "last_played", *ACHIEVEMENT_COLUMNS]
        library, wishlist = self.read("steam_library"), self.read("steam_wishlist")
        pages = (library.unionByName(wishlist).select("steam_appid", "all_reviews_percent", "short_description", "tags")
                 .dropDuplicates(["steam_appid"]))
        apps = self.read("id_mapping").filter("steam_appid IS NOT NULL").select("steam_appid", "igdb_id").distinct()
        return features.build_games_data(library.select(*columns), wishlist.select(*columns), self.read("ps_played_titles"), pages,
                                         apps, self.read("title_games"), self.read("igdb_data"), ratings)


def missing_lookups(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every lookup that the stored tables need and no landed response answers yet."""
    stored = StoredTables(spark, tables_dir, warehouse_root)
    library, wishlist = stored.read("steam_library"), stored.read("steam_wishlist")

    def needed(source: str, rows: DataFrame) -> DataFrame:
        keys = SOURCES[source].keys
        return rows.dropna(subset=list(keys)).select(
            F.lit(source).alias("source"), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("key"))

    lookups = reduce(DataFrame.unionByName, [
        needed("raw_achievements", library), needed("raw_store_pages", library), needed("raw_store_pages", wishlist),
        needed("raw_trophies", stored.read("ps_played_titles")), needed("raw_catalog", stored.read("id_mapping"))]).distinct()
    land = Landing(spark, tables_dir)
    landed = [responses.rejection_reason(responses.envelope(land.raw(name), name))
              for name in ("raw_achievements", "raw_store_pages", "raw_trophies", "raw_catalog")]
    fetched = reduce(DataFrame.unionByName, landed).groupBy("source", "key").agg(
        F.count_distinct("fetched_at").alias("n_fetches"), F.max_by("status", "fetched_at").alias("last_status"),
        F.max(F.col("reason").isNull()).alias("answered"))
    return (lookups.join(fetched, ["source", "key"], "left").filter(~F.coalesce("answered", F.lit(False)))
            .select("source", "key", F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"), F.col("last_status").cast("int").alias("last_status")))


def score_agreement(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """How closely store, community and critics scores follow each person's own ratings."""
    stored = StoredTables(spark, tables_dir, warehouse_root)
    games = stored.games_data(Landing(spark, tables_dir).latest_ratings).filter("personal_rating IS NOT NULL")
    catalog = stored.read("igdb_data").select("igdb_id", "rating", "critics_rating")
    scores = {"store": F.nullif("reviews_percent", F.lit(0.0)), "community": F.col("rating"), "critics": F.col("critics_rating")}
    pairs = (games.join(catalog, "igdb_id", "left")
             .select("account_id", F.col("personal_rating").alias("own"),
                     F.inline(F.array(*[F.struct(F.lit(name).alias("score"), value.alias("value")) for name, value in scores.items()])))
             .filter("value IS NOT NULL"))
    varies = (F.min("own") < F.max("own")) & (F.min("value") < F.max("value"))
    correlation = F.try_divide(F.covar_pop("own", "value"), F.stddev_pop("own") * F.stddev_pop("value"))
    return pairs.groupBy("account_id", "score").agg(
        F.count("*").alias("n_games"), F.avg(F.abs(10 * F.col("own") - F.col("value"))).alias("mean_gap"),
        F.when(varies, F.round(correlation, 6)).alias("correlation"))


class _ParsedLanding(Landing):
    """Landed tables whose counted responses are already parsed and stored."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: Warehouse, version: str):
        super().__init__(spark, tables_dir, reuse_ingest=True)
        self._store, self._version = store, version

    def counted(self, name: str) -> DataFrame:
        return self._store.read(f"counted_{name}", self._version)

    @cached_property
    def envelopes(self) -> DataFrame:
        return self._store.read(_LOG, self._version)


def merge_landed(spark: SparkSession, tables_dir: str, landed: dict[str, DataFrame], previous: str | None,
                 until: dt.datetime | None = None, warehouse_root: str | None = None) -> str:
    """Merge landed rows (by source) into the tables of version `previous` and publish the result; returns its version.

    `landed` may hold rows of any age, and rows that were merged before.
    """
    store = Warehouse(spark, stored_tables_root(spark, tables_dir, warehouse_root))
    version = new_version()
    landed = {**landed, "raw_achievements": ingest.stored_achievements(landed["raw_achievements"])}
    parsed, log = {}, responses.all_envelopes(landed)
    for name, source in SOURCES.items():
        rows = ingest.counted(landed[name], name)
        parsed[f"counted_{name}"] = rows if previous is None else latest(
            store.read(f"counted_{name}", previous).unionByName(rows), source.keys)
    if previous is not None:
        log = store.read(_LOG, previous).unionByName(log)
    position = spark.createDataFrame([(until,)], "landed_until timestamp")
    counts = store.write(version, {**parsed, _LOG: log.distinct(), _POSITION: position})
    land = _ParsedLanding(spark, tables_dir, store, version)
    rejected = {f"rejected_{name}": responses.rejected_responses(land.envelopes.filter(F.col("source") == name)) for name in SOURCES}
    counts |= store.write(version, {**checked_tables(land), **rejected}, count=tuple(TABLES))
    store.publish(version, counts)
    return version


def update_warehouse(spark: SparkSession, tables_dir: str, until: dt.datetime | None = None, restart: bool = False,
                     warehouse_root: str | None = None) -> str:
    """Bring the stored tables up to date with the responses fetched since the last update, and before `until`.

    Rows that land later than that with an older time are to be given to
    `merge_landed`. `restart` begins anew, without the rows merged before.
    """
    store = Warehouse(spark, stored_tables_root(spark, tables_dir, warehouse_root))
    previous = None if restart else store.newest_version([_LOG, _POSITION])
    since = store.read(_POSITION, previous).first()[0] if previous else None
    if previous and since is None:  # the last update had no end: go on from the newest row that it saw
        since = store.read(_LOG, previous).agg(F.max("fetched_at")).first()[0]
    land, landed = Landing(spark, tables_dir), {}
    for name in SOURCES:
        rows = land.raw(name)
        rows = rows if since is None else rows.filter(F.col("fetched_at") >= F.lit(since))
        landed[name] = rows if until is None else rows.filter(F.col("fetched_at") < F.lit(until))
    return merge_landed(spark, tables_dir, landed, previous, until, warehouse_root)


def table_changes(store: Warehouse, name: str, before: str, after: str) -> DataFrame:
    """How many rows a table has in version `after`, and how many were inserted, updated and deleted since `before`."""
    keys = TABLE_KEYS[name]

    def side(version: str, column: str) -> DataFrame:
        rows = store.read(name, version)
        facts = F.struct(F.lit(True).alias("there"), *[c for c in rows.columns if c not in keys])
        return rows.select(*keys, *[(facts if c == column else F.lit(None)).alias(c) for c in ("old", "new")])

    both = side(before, "old").unionByName(side(after, "new")).groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(new).alias("n_rows"), F.count_if(new & ~old).alias("n_inserted"),
                    F.count_if(new & old & (F.col("old") != F.col("new"))).alias("n_updated"),
                    F.count_if(old & ~new).alias("n_deleted")).select(F.lit(name).alias("table_name"), "*")


def incremental_warehouse_refresh(spark: SparkSession, tables_dir: str, cut: dt.datetime = FIRST_CUT,
                                  warehouse_root: str | None = None) -> DataFrame:
    """Update the stored tables in two steps, up to `cut` and beyond it, and report what the second one changed."""
    before = update_warehouse(spark, tables_dir, cut, restart=True, warehouse_root=warehouse_root)
    after = update_warehouse(spark, tables_dir, warehouse_root=warehouse_root)
    store = Warehouse(spark, stored_tables_root(spark, tables_dir, warehouse_root))
    return reduce(DataFrame.unionByName, [table_changes(store, name, before, after) for name in TABLES])
