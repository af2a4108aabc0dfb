"""Reports, learning rows and constraint checks on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import hashlib

from questlog.operators import constraints, features, ingest, model, reports, resolve
from questlog.sources.schemas import RAW_SCHEMAS
from tests.tables import at


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cross_platform_games(spark):
    owned = spark.createDataFrame([(1, 10, 60.0), (1, 11, 30.0), (1, 12, 5.0), (2, 10, None)],
                                  "account_id long, steam_appid long, playtime double")
    console = spark.createDataFrame([(1, "A", 120.0), (2, "A", 60.0), (2, "B", 60.0)],
                                    "account_id long, title string, playtime double")
    apps = spark.createDataFrame([(10, 7), (11, 7), (12, 0)], "steam_appid long, igdb_id long")
    titles = spark.createDataFrame([("A", 7), ("B", None)], "title string, igdb_id long")
    assert rows(reports.cross_platform_games(owned, console, apps, titles)) == [(1, 7, 1.5, 2.0), (2, 7, None, 1.0)]


def test_tag_playtime_share(spark):
    games = spark.createDataFrame([(1, 3.0, ["RPG", "rpg", "Co-op"]), (1, 1.0, ["rpg"]), (1, 4.0, []), (2, None, ["rpg"])],
                                  "account_id long, playtime_hours double, tags array<string>")
    assert rows(reports.tag_playtime_share(games)) == [(1, "co-op", 3.0, 0.375), (1, "rpg", 4.0, 0.5)]


def test_resolution_coverage(spark):
    attached = spark.createDataFrame([("steam", "1", 7), ("steam", "1", 7), ("steam", "2", 7), ("steam", "3", None)],
                                     "platform string, platform_id string, igdb_id long")
    assert rows(reports.resolution_coverage(attached)) == [("playstation", 0, 0, None, 0), ("steam", 3, 2, 2 / 3, 1)]


def test_game_rows_combine_both_platforms(spark):
    store = "account_id long, steam_appid long, playtime double, achievement_progress double, last_played timestamp"
    owned = spark.createDataFrame([(1, 11, 60.0, 0.2, None), (1, 10, 30.0, None, None), (2, 11, None, None, None)], store)
    wished = spark.createDataFrame([(3, 99, None, None, None)], store)
    played = spark.createDataFrame([(1, "A", "T1", 90.0, 0.5, ["Action"], None)],
                                   "account_id long, title string, ps_np_title_id string, playtime double, "
                                   "trophy_weighted_progress double, genres array<string>, last_played timestamp")
    pages = spark.createDataFrame([(10, 80.0, "", ["Indie"]), (11, 90.0, "Eleven", ["RPG"])],
                                  "steam_appid long, all_reviews_percent double, short_description string, tags array<string>")
    apps = spark.createDataFrame([(10, 7), (11, 7), (99, None)], "steam_appid long, igdb_id long")
    titles = spark.createDataFrame([("A", 7)], "title string, igdb_id long")
    catalog = spark.createDataFrame([(7, "Seven", ["PC"], "Summary", ["RPG"], None, ["war"])],
                                    "igdb_id long, name string, platforms array<string>, summary string, "
                                    "genres array<string>, themes array<string>, keywords array<string>")
    ratings = spark.createDataFrame([(2, 7, 4.0)], "account_id long, igdb_id long, personal_rating double")
    got = rows(features.build_games_data(owned, wished, played, pages, apps, titles, catalog, ratings))
    assert got == [
        (1, 7, 10, "T1", 3.0, 0.5, 80.0, "Summary", ["PC"], ["Action", "Indie", "RPG", "war"], "Seven", None, None),
        (2, 7, 11, None, None, None, 90.0, "Eleven", ["PC"], ["RPG", "war"], "Seven", None, 4.0)]


def test_learning_split_follows_the_key(spark):
    keys = spark.createDataFrame([(a, g, 1.0 if g else None) for a in range(20) for g in range(5)],
                                 "account_id long, igdb_id long, personal_rating double")
    for account, game, split in rows(keys.select("account_id", "igdb_id", features.learning_split(42))):
        bucket = int(hashlib.md5(f"42:{account}:{game}".encode()).hexdigest()[:8], 16) % 100
        assert split == ("unrated" if game == 0 else "train" if bucket < 80 else "validation")


def test_constraint_violations(spark):
    games = spark.createDataFrame([(1, 5, "a"), (1, 5, None), (1, None, "b"), (1, None, "c"), (2, 5, "a")],
                                  "account_id long, steam_appid long, title string")
    assert rows(constraints.check_constraints({"steam_library": games})) == [
        ("steam_library", "not_null:steam_appid", "1", 2), ("steam_library", "not_null:title", "1/5", 1),
        ("steam_library", "unique:account_id,steam_appid", "1/5", 2)]


def test_defaults_features_and_split_counts(spark):
    games = spark.createDataFrame(
        [(1, 7, None, 50.0, None, None, ["PC"], None, 8.0), (1, 8, 2.0, None, 90.0, "text", None, ["RPG", "rpg"], None)],
        "account_id long, igdb_id long, playtime_hours double, achievement_progress double, reviews_percent double, "
        "description string, platforms array<string>, tags array<string>, personal_rating double")
    filled = features.fill_defaults(games)
    assert rows(filled) == [(1, 7, 0.0, 50.0, 0.0, "", ["PC"], [], 8.0), (1, 8, 2.0, 0.0, 90.0, "text", [], ["RPG", "rpg"], None)]
    clean = features.normalize_labels(filled)
    assert rows(features.select_features(filled, features.multi_hot_encode(clean))) == sorted([
        (1, 7, "playtime_hours", 0.0), (1, 7, "achievement_progress", 50.0), (1, 7, "reviews_percent", 0.0), (1, 7, "platforms_pc", 1.0),
        (1, 8, "playtime_hours", 2.0), (1, 8, "achievement_progress", 0.0), (1, 8, "reviews_percent", 90.0), (1, 8, "tags_rpg", 1.0)], key=str)
    splits = spark.createDataFrame([(1, 7, "train")], "account_id long, igdb_id long, split string")
    counted = features.split_counts(splits, features.split_labeled(games), features.label_vocabulary(clean))
    assert rows(counted) == [("train", 1, 5), ("unrated", 1, 5), ("validation", 0, 5)]


def test_catalog_ids_reach_every_game_and_the_rest_is_listed(spark):
    store = spark.createDataFrame([(1, 10, "Ten", "library"), (1, 10, "A ten", "wishlist"), (2, 11, "Eleven", "library"), (3, 11, None, "wishlist")],
                                  "account_id long, steam_appid long, title string, origin string")
    apps = spark.createDataFrame([(10, 7), (11, 0)], "steam_appid long, igdb_id long")
    console = spark.createDataFrame([(1, "P1", "T"), (2, "P2", "U")], "account_id long, ps_np_title_id string, title string")
    titles = spark.createDataFrame([("T", 7), ("U", None)], "title string, igdb_id long")
    attached = resolve.attach_catalog_ids(store, apps, console, titles)
    assert rows(attached) == sorted([("steam", 1, "10", "A ten", 7), ("steam", 2, "11", "Eleven", None), ("steam", 3, "11", None, None),
                                     ("playstation", 1, "P1", "T", 7), ("playstation", 2, "P2", "U", None)], key=str)
    assert rows(resolve.unresolved_games(attached)) == [("playstation", "P2", "U", 1), ("steam", "11", "Eleven", 2)]
    catalog = spark.createDataFrame([(7, "Seven"), (8, "Eight")], "igdb_id long, name string")
    mapping = resolve.build_id_mapping(apps, console, titles)
    assert rows(resolve.referenced_catalog(catalog, resolve.distinct_catalog_ids(mapping))) == [(7, "Seven")]


def test_recommendations_fall_in_order_and_carry_titles(spark):
    scored = spark.createDataFrame([(1, 7, 5.0), (1, 8, 9.0), (1, 9, 5.0), (2, 7, 1.0)], "account_id long, igdb_id long, pred double")
    titles = spark.createDataFrame([(1, 7, "Seven"), (1, 8, "Eight"), (2, 7, None)], "account_id long, igdb_id long, title string")
    assert rows(model.top_recommendations(scored, titles, 2)) == [(1, 1, 8, "Eight", 9.0), (1, 2, 7, "Seven", 5.0), (2, 1, 7, None, 1.0)]


def test_an_achievement_body_followed_by_other_text_counts_nothing(spark):
    body = '{"playerstats":{"success":true,"achievements":[{"apiname":"a","achieved":1},{"apiname":"b","achieved":0}]}}'
    landed = spark.createDataFrame([(1, 10, 200, at(1), body), (1, 11, 200, at(1), body + "<html>")], RAW_SCHEMAS["raw_achievements"])
    assert rows(ingest.achievement_progress(landed)) == [(1, 10, 1, 2, 50.0), (1, 11, None, None, None)]
