"""Declared schemas: landed input tables, response bodies and the stored tables.

Every raw table is read with a declared schema (never inferred), and every
response body is parsed with a declared ``from_json`` schema, so a change in
the upstream payload shows up as NULL columns instead of a silent re-typing.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ENVELOPE = [
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def _raw(keys: list[T.StructField], text: str = "body") -> T.StructType:
    return T.StructType(keys + _ENVELOPE + [T.StructField(text, T.StringType())])


LONG, STRING = T.LongType(), T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_owned": _raw([T.StructField("account_id", LONG)]),
    "raw_wishlist": _raw([T.StructField("account_id", LONG), T.StructField("page", T.IntegerType())]),
    "raw_achievements": _raw([T.StructField("account_id", LONG), T.StructField("steam_appid", LONG)]),
    "raw_store_pages": _raw([T.StructField("steam_appid", LONG)], text="html"),
    "raw_played": _raw([T.StructField("account_id", LONG), T.StructField("page", T.IntegerType())]),
    "raw_trophies": _raw([T.StructField("account_id", LONG), T.StructField("ps_np_title_id", STRING)]),
    "raw_catalog": _raw([T.StructField("igdb_id", LONG)]),
}

PLAIN_SCHEMAS: dict[str, T.StructType] = {
    "websites": T.StructType([
        T.StructField("website_id", LONG),
        T.StructField("game", LONG),
        T.StructField("url", STRING),
        T.StructField("category", T.IntegerType()),
    ]),
    "ratings": T.StructType([
        T.StructField("account_id", LONG),
        T.StructField("igdb_id", LONG),
        T.StructField("personal_rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
}

# Response bodies: only the keys the jobs read; extra keys in the payload are ignored.
OWNED_BODY = (
    "response struct<games: array<struct<appid: bigint, name: string,"
    " playtime_forever: bigint, rtime_last_played: bigint>>>"
)
WISHLIST_BODY = "map<string, struct<name: string>>"
ACHIEVEMENTS_BODY = "playerstats struct<success: boolean, achievements: array<struct<achieved: int>>>"
_TIERS = "struct<bronze: int, silver: int, gold: int, platinum: int>"
TROPHIES_BODY = (
    "titles array<struct<npTitleId: string, trophyTitles: array<struct<npCommunicationId: string,"
    f" progress: double, earnedTrophies: {_TIERS}, definedTrophies: {_TIERS}>>>>"
)
PLAYED_BODY = (
    "titles array<struct<titleId: string, name: string, category: string, playDuration: string,"
    " firstPlayedDateTime: string, lastPlayedDateTime: string,"
    " concept: struct<titleIds: array<string>, genres: array<string>>>>"
)
_NAMED = "array<struct<name: string>>"
CATALOG_BODY = (
    "id bigint, name string, category int, first_release_date bigint, total_rating_count int,"
    " rating double, rating_count int, aggregated_rating double, aggregated_rating_count int,"
    f" summary string, storyline string, genres {_NAMED}, keywords {_NAMED},"
    f" platforms {_NAMED}, themes {_NAMED}"
)

# Stored tables, in column order.
LIBRARY_COLUMNS = [
    ("account_id", "bigint"), ("steam_appid", "bigint"), ("title", "string"), ("owned", "boolean"),
    ("playtime", "double"), ("last_played", "timestamp"), ("achievement_progress", "double"),
    ("completed_achievements", "int"), ("total_achievements", "int"),
    ("recent_reviews_percent", "double"), ("recent_reviews_count", "int"),
    ("all_reviews_percent", "double"), ("all_reviews_count", "int"),
    ("short_description", "string"), ("tags", "array<string>"),
]
PLAYED_COLUMNS = [
    ("account_id", "bigint"), ("ps_np_title_id", "string"), ("ps_np_comm_id", "string"),
    ("title", "string"), ("console", "string"), ("playtime", "double"),
    ("trophy_weighted_progress", "double"), ("completed_trophies", "int"), ("total_trophies", "int"),
    ("first_played", "timestamp"), ("last_played", "timestamp"), ("genres", "array<string>"),
]
ID_MAPPING_COLUMNS = [("igdb_id", "bigint"), ("steam_appid", "bigint"), ("ps_np_title_id", "string")]
CATALOG_COLUMNS = [
    ("igdb_id", "bigint"), ("name", "string"), ("first_release_date", "timestamp"),
    ("platforms", "array<string>"), ("rating", "double"), ("rating_count", "int"),
    ("critics_rating", "double"), ("critics_rating_count", "int"), ("summary", "string"),
    ("storyline", "string"), ("genres", "array<string>"), ("themes", "array<string>"),
    ("keywords", "array<string>"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """Spark DDL text for a column list."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)
