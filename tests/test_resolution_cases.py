"""Identity resolution on made-up links, titles and crosswalk rows."""

from __future__ import annotations

from questlog.operators import resolve
from questlog.plans import identity_jobs, table_jobs
from tests.tables import at, js, write_tables

A = 2001
STORE = "https://store.vaporhub.example/app/"


def owned(*apps):
    return js({"response": {"games": [{"appid": a, "name": f"app {a}", "playtime_forever": 1, "rtime_last_played": 0}
                                      for a in apps]}})


def catalog(igdb_id, category, rating_count, release):
    body = {"id": igdb_id, "name": f"game {igdb_id}", "category": category}
    if rating_count is not None:
        body["total_rating_count"] = rating_count
    if release is not None:
        body["first_release_date"] = release
    return (igdb_id, 200, at(0), js(body))


def test_link_resolution_table(spark, tmp_path):
    # Made-up catalog links: prefix collisions, mods, lone links, a non-store link.
    websites = [
        (1, 1, STORE + "400", 13), (2, 2, STORE + "4000", 13), (3, 3, STORE + "500/x", 13),
        (4, 4, STORE + "500", 13), (5, 5, STORE + "500", 13), (6, 6, STORE + "600", 13),
        (7, 7, STORE + "700", 1), (8, 8, STORE + "800", 13), (9, 9, STORE + "800", 13),
        (10, 10, "https://store.vaporhub.example/sub/900/", 13), (11, 11, STORE + "900?l=german", None),
    ]
    cats = [catalog(1, 0, 10, 1000), catalog(2, 0, 99, 1000), catalog(3, 0, 50, 2000), catalog(4, 0, 50, 1000),
            catalog(5, 5, 900, 1000), catalog(6, 5, None, None), catalog(7, 0, 1, 1000), catalog(8, 6, 1, 1000),
            catalog(9, 7, 1, 1000)]
    folder = write_tables(spark, str(tmp_path), {
        "raw_owned": [(A, 200, at(0), owned(400, 500, 600, 700, 800, 900, 4000))],
        "websites": websites, "raw_catalog": cats})
    got = {r["steam_appid"]: (r["igdb_id"], r["n_links"]) for r in identity_jobs.resolve_store_appids(spark, folder).collect()}
    assert got == {400: (1, 1), 4000: (2, 1), 500: (4, 3), 600: (6, 1), 700: (None, 0), 800: (None, 2), 900: (None, 0)}
    ambiguous = {r["steam_appid"]: (r["n_links"], r["n_games"], r["igdb_id"])
                 for r in identity_jobs.ambiguous_store_links(spark, folder).collect()}
    assert ambiguous == {500: (3, 3, 4), 800: (2, 2, None)}


def test_title_scores_and_winner(spark, tmp_path):
    # Made-up console titles and catalog names.
    titles = [{"titleId": f"QUSA0000{i}_00", "name": n, "category": "ps4_game"}
              for i, n in enumerate(["Star Forge™", "Moon", "ab", "Nothing Alike"])]
    names = ["Star Forge", "Star Forge II", "STAR FORGE", "Moon 2", "Moon 3", "ba ab"]
    folder = write_tables(spark, str(tmp_path), {
        "raw_played": [(A, 0, 200, at(0), js({"titles": titles}))],
        "raw_catalog": [(i + 1, 200, at(0), js({"id": i + 1, "name": n, "category": 0})) for i, n in enumerate(names)]})
    scores = {(r["title"], r["name"]): r["score"] for r in identity_jobs.score_title_pairs(spark, folder).collect()}
    assert scores[("Star Forge™", "Star Forge")] == 95
    assert scores[("Star Forge™", "Star Forge II")] == 83
    assert scores[("Star Forge™", "STAR FORGE")] == 29
    assert scores[("Moon", "Moon 2")] == scores[("Moon", "Moon 3")] == 80
    resolved = {r["title"]: (r["igdb_id"], r["score"]) for r in identity_jobs.resolve_console_titles(spark, folder).collect()}
    assert resolved["Star Forge™"] == (1, 95)
    assert resolved["Moon"] == (4, 80)
    assert resolved["ab"][0] == 6
    assert resolved["Nothing Alike"] == (None, None)


def test_crosswalk_full_join_keeps_unresolved_apart(spark):
    # Made-up resolved ids on both platforms.
    store = spark.createDataFrame([(1, 10), (2, 20), (None, 30), (None, 40)], "igdb_id bigint, steam_appid bigint")
    console = spark.createDataFrame([(A, t, t) for t in "ABCDEF"], "account_id bigint, ps_np_title_id string, title string")
    titles = spark.createDataFrame([("A", 1), ("B", 1), ("C", 3), ("D", None), ("E", None), ("F", None)],
                                   "title string, igdb_id bigint")
    rows = resolve.build_id_mapping(store, console, titles).collect()
    assert len(rows) == 9
    assert sorted((r["steam_appid"], r["ps_np_title_id"]) for r in rows if r["igdb_id"] == 1) == [(10, "A"), (10, "B")]
    assert resolve.distinct_catalog_ids(resolve.build_id_mapping(store, console, titles)).count() == 3


def test_components_join_concepts_and_links(spark, tmp_path):
    # Made-up: two store links to one game, and a concept tying a PS4 and a PS5 id.
    titles = [{"titleId": "QUSA00001_00", "name": "Alpha Quest", "category": "ps4_game",
               "concept": {"titleIds": ["QUSA00001_00", "QPSA00001_00"]}},
              {"titleId": "QUSA00009_00", "name": "Lonely", "category": "ps4_game"}]
    folder = write_tables(spark, str(tmp_path), {
        "raw_owned": [(A, 200, at(0), owned(100, 200))],
        "raw_played": [(A, 0, 200, at(0), js({"titles": titles}))],
        "websites": [(1, 7, STORE + "100", 13), (2, 5, STORE + "100", 13), (3, 9, STORE + "200", 13)],
        "raw_catalog": [(7, 200, at(0), js({"id": 7, "name": "Alpha Quest", "category": 0})),
                        (5, 200, at(0), js({"id": 5, "name": "Beta", "category": 0})),
                        (9, 200, at(0), js({"id": 9, "name": "Gamma", "category": 0}))]})
    got = {(r["node_type"], r["node_id"]): r["component_id"]
           for r in identity_jobs.crosswalk_components(spark, folder).collect()}
    assert got[("steam", "100")] == 5 and got[("igdb", "7")] == 5 and got[("igdb", "5")] == 5
    assert got[("ps", "QUSA00001_00")] == 5 and got[("ps", "QPSA00001_00")] == 5
    assert got[("steam", "200")] == 9
    assert got[("ps", "QUSA00009_00")] is None


def test_refresh_writes_five_tables_and_is_repeatable(spark, sf001, tmp_path):
    root = str(tmp_path / "warehouse")
    first = {r["table_name"]: r["n_rows"] for r in table_jobs.refresh_warehouse(spark, sf001, root).collect()}
    second = {r["table_name"]: r["n_rows"] for r in table_jobs.refresh_warehouse(spark, sf001, root).collect()}
    assert set(first) == set(table_jobs.TABLES) and first == second
    assert all(n > 0 for n in first.values())


def test_title_matching_is_measured_on_linked_apps(spark, tmp_path):
    # Made-up store apps: an exact name, a twin of the same name, a near name, one nothing resembles, one without a link.
    apps = {10: "Star Forge", 20: "Moon Base", 30: "Moon Bases", 40: "Zzz", 50: "Star Forge"}
    games = {1: "Star Forge", 2: "Moon Base", 3: "Moon Base", 4: "Moon Trip", 5: "Quiet Sea"}
    links = {10: 1, 20: 3, 30: 4, 40: 5}
    body = js({"response": {"games": [{"appid": a, "name": n, "playtime_forever": 1} for a, n in apps.items()]}})
    folder = write_tables(spark, str(tmp_path), {
        "raw_owned": [(A, 200, at(0), body), (A + 1, 200, at(0), body)],
        "websites": [(i, game, f"{STORE}{app}", 13) for i, (app, game) in enumerate(links.items())],
        "raw_catalog": [(i, 200, at(0), js({"id": i, "name": n, "category": 0})) for i, n in games.items()]})
    rows = identity_jobs.title_match_accuracy(spark, folder).orderBy("min_score").collect()
    # 'Moon Base' finds game 2, not its twin 3. 'Moon Bases' shares one word with three names; its best is 'Moon Base'
    # at 2 * 9 / 19 = 95, a wrong one. 'Zzz' finds nothing.
    assert [tuple(r) for r in rows] == [(95, 4, 3, 1, 1 / 3, 1 / 4), (100, 4, 2, 1, 1 / 2, 1 / 4)]
    nothing = write_tables(spark, f"{tmp_path}/empty", {})
    assert identity_jobs.title_match_accuracy(spark, nothing).count() == 0
