"""Unlocked achievements by name: how rare each one is, and each person's years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.sources.landed import SOURCES, is_2xx, is_json, latest

_BODY = "playerstats struct<success: boolean, achievements: array<struct<apiname: string, achieved: int, unlocktime: bigint>>>"
_SECONDS_A_DAY = 86_400


def named_achievements(raw_achievements: DataFrame) -> DataFrame:
    """(account_id, steam_appid, achievements): the named elements of each counted response that has a list."""
    source = SOURCES["raw_achievements"]
    stats = F.from_json("body", _BODY)["playerstats"]
    parsed = raw_achievements.select(
        "account_id", "steam_appid", "fetched_at", "status",
        F.when(is_2xx() & is_json("body") & stats["success"], stats["achievements"]).alias("listed"))
    counted = latest(parsed, source.keys, is_2xx() | (F.col("status") == source.no_data_status))
    return (counted.filter("listed IS NOT NULL")
            .select("account_id", "steam_appid", F.filter("listed", lambda a: a["apiname"].isNotNull()).alias("achievements")))


def achievement_rarity(raw_achievements: DataFrame) -> DataFrame:
    """Per game and achievement: players who have it listed, those who unlocked it, and their share.

    Names are made distinct inside each response, so one aggregation, partly
    done before its shuffle, counts players however many own a game.
    """
    def names(of: Column, unlocked: int) -> Column:
        return F.transform(F.array_distinct(F.transform(of, lambda a: a["apiname"])),
                           lambda name: F.struct(name.alias("apiname"), F.lit(unlocked).alias("unlocked")))

    achieved = F.filter("achievements", lambda a: a["achieved"] == 1)
    return (named_achievements(raw_achievements)
            .select("steam_appid", F.inline(F.concat(names(F.col("achievements"), 0), names(achieved, 1))))
            .groupBy("steam_appid", "apiname")
            .agg(F.count_if(F.col("unlocked") == 0).alias("n_players"), F.sum("unlocked").alias("n_unlocked"))
            .withColumn("unlocked_percent", F.col("n_unlocked") / F.col("n_players") * 100))


def _longest_run(days: Column) -> Column:
    """Most consecutive numbers in an array of distinct ones."""
    def step(state: Column, day: Column) -> Column:
        run = F.when(day == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(state["longest"], run).alias("longest"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))
    return F.aggregate(F.array_sort(days), start, step, lambda state: state["longest"])


def achievement_years(raw_achievements: DataFrame) -> DataFrame:
    """Per person and UTC year: unlocks, games with one, the game with most, and the longest daily streak."""
    unlocks = (named_achievements(raw_achievements).select("account_id", "steam_appid", F.inline("achievements"))
               .filter("achieved = 1 AND unlocktime > 0")
               .groupBy("account_id", "steam_appid", "apiname").agg(F.min("unlocktime").alias("unlocktime")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unlocktime") / _SECONDS_A_DAY).cast("int"))
    games = (unlocks.select("account_id", "steam_appid", F.year(day).alias("year"), F.dayofyear(day).alias("day"))
             .groupBy("account_id", "year", "steam_appid").agg(F.count("*").alias("n"), F.collect_set("day").alias("days")))
    return games.groupBy("account_id", "year").agg(
        F.sum("n").alias("n_unlocked"), F.count("*").alias("n_games"),
        F.max_by("steam_appid", F.struct(F.col("n"), -F.col("steam_appid"))).alias("top_steam_appid"),
        _longest_run(F.array_distinct(F.flatten(F.collect_set("days")))).alias("longest_streak"))
