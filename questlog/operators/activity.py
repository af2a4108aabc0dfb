"""What accounts played between fetches of their libraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.sources import schemas as S
from questlog.sources.landed import SOURCES, usable_json


def play_activity(raw_owned: DataFrame) -> DataFrame:
    """Every rise of an app's play time from one response to the next that gives it.

    An app that appears after the account's first response had 0 minutes in the
    response just before. Repeated responses count once; equal or lower play
    times give no row.
    """
    responses = (raw_owned.filter(usable_json(SOURCES["raw_owned"]))
                 .select("account_id", "fetched_at", F.from_json("body", S.OWNED_BODY)["response"]["games"].alias("games"))
                 .filter(F.col("games").isNotNull()))
    in_time = Window.partitionBy("account_id").orderBy("fetched_at")
    times = (responses.select("account_id", "fetched_at").distinct()
             .withColumn("response_before", F.lag("fetched_at").over(in_time)))
    played = (responses.select("account_id", "fetched_at", F.inline("games"))
              .filter("appid IS NOT NULL AND playtime_forever IS NOT NULL")
              .groupBy("account_id", F.col("appid").alias("steam_appid"), "fetched_at")
              .agg(F.max("playtime_forever").cast("long").alias("playtime")))
    of_app = Window.partitionBy("account_id", "steam_appid").orderBy("fetched_at")
    compared = played.join(times, ["account_id", "fetched_at"]).select(
        "account_id", "steam_appid",
        F.coalesce(F.lag("fetched_at").over(of_app), "response_before").alias("from_time"),
        F.col("fetched_at").alias("to_time"),
        (F.col("playtime") - F.coalesce(F.lag("playtime").over(of_app), F.lit(0))).alias("minutes_played"))
    return compared.filter("from_time IS NOT NULL AND minutes_played > 0")
