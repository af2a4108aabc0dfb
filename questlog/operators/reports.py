"""Reports over the built tables: libraries, popularity, play time, coverage and completion.

All are grouped aggregations with map-side partial aggregation, so a game
held by a third of all accounts is pre-aggregated in every task before its
single group is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.labels import normalize_label_list

HOURS = 60.0


def account_library_summary(library: DataFrame, wishlist: DataFrame) -> DataFrame:
    owned = library.groupBy("account_id").agg(
        F.count("*").alias("n_owned"),
        F.count(F.when(F.col("playtime") > 0, True)).alias("n_played"),
        F.coalesce(F.sum("playtime") / HOURS, F.lit(0.0)).alias("playtime_hours"),
        F.count(F.when(F.col("total_achievements") > 0, True)).alias("n_with_achievements"),
        F.avg(F.when(F.col("total_achievements") > 0, F.col("achievement_progress"))).alias(
            "mean_achievement_progress"),
    )
    wished = wishlist.groupBy("account_id").agg(F.count("*").alias("n_wished"))
    return (owned.join(wished, "account_id", "full").select(
        "account_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_owned", "n_played")],
        F.coalesce("playtime_hours", F.lit(0.0)).alias("playtime_hours"),
        F.coalesce("n_with_achievements", F.lit(0)).cast("long").alias("n_with_achievements"),
        "mean_achievement_progress",
        F.coalesce("n_wished", F.lit(0)).cast("long").alias("n_wished"),
    ))


def game_owner_counts(owned: DataFrame, wished: DataFrame) -> DataFrame:
    """Accounts that own, play and wish for each game, and its play hours.

    Rows are combined per game and account first, so the counts need no distinct.
    """
    rows = (owned.select("steam_appid", "account_id", "playtime", F.lit(True).alias("owns"))
            .unionByName(wished.select("steam_appid", "account_id", F.lit(None).cast("double").alias("playtime"),
                                       F.lit(False).alias("owns"))))
    accounts = rows.groupBy("steam_appid", "account_id").agg(
        F.bool_or("owns").alias("owns"), F.bool_or(~F.col("owns")).alias("wishes"),
        F.max("playtime").alias("longest"), F.sum("playtime").alias("playtime"))
    return accounts.groupBy("steam_appid").agg(
        F.count_if("owns").alias("n_owners"), F.count_if(F.col("longest") > 0).alias("n_players"),
        F.coalesce(F.sum("playtime") / HOURS, F.lit(0.0)).alias("playtime_hours"),
        F.count_if("wishes").alias("n_wishers"))


def approx_game_owners(attached: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Distinct accounts per catalog game, estimated with HyperLogLog sketches.

    Sketches merge on the map side and stay small while a game has few
    accounts, so a game held by most accounts costs one sketch per task
    instead of a shuffle of its account ids. The standard error is about 1%.
    """
    return (attached.filter(F.col("igdb_id").isNotNull()).groupBy("igdb_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", F.lit(log2_buckets))).alias("approx_accounts")))


def playtime_quantiles_by_game(owned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile play time of each game among owners who played it (quantile sketches)."""
    played = owned.filter(F.col("playtime") > 0)
    return played.groupBy("steam_appid").agg(
        F.count("*").alias("n_players"),
        F.percentile_approx("playtime", [0.5, 0.9], accuracy).alias("_q"),
    ).select("steam_appid", "n_players", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))


def cross_platform_games(owned: DataFrame, console_titles: DataFrame,
                         store_resolved: DataFrame, title_resolved: DataFrame) -> DataFrame:
    """Games that an account has on both platforms, with the play hours on each."""

    def hours(games: DataFrame, resolved: DataFrame, key: str, name: str) -> DataFrame:
        return (games.select("account_id", key, "playtime")
                .join(resolved.select(key, "igdb_id").filter(F.col("igdb_id") != 0), key)
                .groupBy("account_id", "igdb_id").agg((F.sum("playtime") / HOURS).alias(name)))

    return hours(owned, store_resolved, "steam_appid", "steam_hours").join(
        hours(console_titles, title_resolved, "title", "ps_hours"), ["account_id", "igdb_id"])


def wishlist_owned_overlap(owned: DataFrame, wished: DataFrame) -> DataFrame:
    titles = owned.groupBy("account_id", "steam_appid").agg(F.min("title").alias("title"))
    return titles.join(wished.select("account_id", "steam_appid").distinct(), ["account_id", "steam_appid"], "left_semi")


def resolution_coverage(attached: DataFrame) -> DataFrame:
    ids = attached.groupBy("platform", "platform_id").agg(F.max("igdb_id").alias("igdb_id"))
    stats = ids.groupBy("platform").agg(F.count("*").alias("n_ids"), F.count("igdb_id").alias("n_resolved")).join(
        attached.groupBy("platform").agg(F.count_distinct("igdb_id").alias("n_catalog_ids")), "platform", "full")
    names = attached.sparkSession.createDataFrame([("steam",), ("playstation",)], "platform string")
    return names.join(stats, "platform", "left").select(
        "platform",
        F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"),
        F.coalesce("n_resolved", F.lit(0)).cast("long").alias("n_resolved"),
        F.when(F.col("n_ids") > 0, F.col("n_resolved") / F.col("n_ids")).alias("resolved_share"),
        F.coalesce("n_catalog_ids", F.lit(0)).cast("long").alias("n_catalog_ids"),
    )


def completed_games(library: DataFrame, played: DataFrame) -> DataFrame:
    steam = (library.filter((F.col("total_achievements") > 0)
                            & (F.col("completed_achievements") == F.col("total_achievements")))
             .select("account_id", F.lit("steam").alias("platform"),
                     F.col("steam_appid").cast("string").alias("platform_id"), "title"))
    ps = (played.filter((F.col("total_trophies") > 0) & (F.col("completed_trophies") == F.col("total_trophies")))
          .select("account_id", F.lit("playstation").alias("platform"),
                  F.col("ps_np_title_id").alias("platform_id"), "title"))
    return steam.unionByName(ps)


def tag_playtime_share(games: DataFrame) -> DataFrame:
    """Hours per account and clean tag, and their share of the account's played hours.

    The account total is a window over the (unexploded) games, so each game
    counts once; the per-tag sums then reuse the window's partitioning by account.
    """
    played = games.filter(F.col("playtime_hours") > 0).select(
        "account_id", "playtime_hours", normalize_label_list(F.col("tags")).alias("tags"))
    with_total = played.withColumn("_total", F.sum("playtime_hours").over(Window.partitionBy("account_id")))
    return (with_total.select("account_id", "playtime_hours", "_total", F.explode("tags").alias("tag"))
            .groupBy("account_id", "tag")
            .agg(F.sum("playtime_hours").alias("hours"), F.first("_total").alias("_total"))
            .select("account_id", "tag", "hours", (F.col("hours") / F.col("_total")).alias("share")))
