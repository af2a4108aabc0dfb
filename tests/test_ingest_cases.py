"""Edge cases of ingest, extraction and response handling, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from questlog.plans import landing_jobs, table_jobs
from questlog.operators import constraints
from tests.tables import at, js, write_tables

A, B = 1001, 1002


def owned_body(*games):
    return js({"response": {"game_count": len(games), "games": [
        {"appid": g[0], "name": g[1], "playtime_forever": g[2], "rtime_last_played": g[3]} for g in games]}})


def ach_body(*flags, success=True, key=True):
    stats = {"steamID": "x", "success": success}
    if key:
        stats["achievements"] = [{"apiname": f"A{i}", "achieved": f, "unlocktime": 0} for i, f in enumerate(flags)]
    return js({"playerstats": stats})


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    # Made-up responses covering one branch each.
    page = ('<div class="game_description_snippet">\r\n  Build &amp; explore. &#39;x&#39;\n Two.\t</div>'
            '<span class="nonresponsive_hidden responsive_reviewdesc">- 91% of the 1,234 user reviews in the last 30 days are positive.</span>'
            '<span class="nonresponsive_hidden responsive_reviewdesc">- 88% of the 56,789 user reviews are positive.</span>'
            '<a href="#" class="app_tag"> Indie </a><a class="app_tag">Co-op</a><a class="app_tag extra">Ignored</a>'
            '<div class="app_tag add_button">+</div><a class="app_tag">RPG</a><a class="app_tag">rpg</a>')
    one_span = '<span class="nonresponsive_hidden responsive_reviewdesc">- 100% positive</span>'
    dotted = '<span class="nonresponsive_hidden responsive_reviewdesc">- 80% of the 1.234 user reviews</span>'
    no_pct = '<span class="nonresponsive_hidden responsive_reviewdesc">Need more user reviews</span>'
    rows = {
        "raw_owned": [
            (A, 200, at(0), owned_body((10, "Old", 5, 0))),
            (A, 200, at(10), owned_body((10, "Star Forge™", 90, 1614834367), (11, "Moon", 0, 0))),
            (A, 500, at(20), None),
            (A, 200, at(10), owned_body((10, "Star Forge™", 90, 1614834367), (11, "Moon", 0, 0))),
            (B, 200, at(5), js({"response": {}})),
        ],
        "raw_wishlist": [
            (A, 0, 200, at(0), js({"20": {"name": "W20"}, "21": {"name": "W21"}})),
            (A, 1, 200, at(0), js({"21": {"name": "later name"}, "22": {"name": "W22"}})),
            (A, 2, 200, at(0), "[]"),
            (A, 3, 200, at(0), js({"23": {"name": "stray"}})),
            (B, 0, 503, at(0), None),
            (B, 0, 200, at(1), js({"30": {"name": "W30"}})),
        ],
        "raw_achievements": [
            (A, 10, 200, at(0), ach_body(1, 0, 0)),
            (A, 11, 400, at(0), js({"playerstats": {"error": "no stats", "success": False}})),
            (A, 12, 200, at(0), ach_body(*([1] + [0] * 15))),
            (A, 13, 200, at(0), ach_body()),
            (A, 14, 200, at(0), ach_body(key=False)),
            (A, 15, 500, at(0), None),
            (A, 16, 200, at(0), ach_body(1, success=False)),
            (A, 17, 200, at(0), ach_body(1, 1)),
            (A, 17, 500, at(5), None),
        ],
        "raw_store_pages": [
            (10, 200, at(0), page), (11, 200, at(0), one_span), (12, 200, at(0), dotted),
            (13, 200, at(0), no_pct), (14, 302, at(0), ""), (15, 404, at(0), None),
            (16, 200, at(0), page), (16, 200, at(9), ""),
        ],
        "raw_played": [
            (A, 0, 200, at(0), js({"titles": [
                {"titleId": "QUSA00001_00", "name": "Star Forge™", "category": "ps4_game",
                 "playDuration": "PT14H5M57S", "firstPlayedDateTime": "2021-03-04T05:06:07.12Z",
                 "lastPlayedDateTime": "2021-03-04T05:06:07Z", "concept": {"titleIds": ["QUSA00001_00", "QPSA00001_00"], "genres": []}},
                {"titleId": "QUSA00002_00", "name": "Moon", "category": "pspc_game",
                 "playDuration": "PT30S", "firstPlayedDateTime": "2021-03-04T05:06:07.1234567Z",
                 "lastPlayedDateTime": "2021-13-04T05:06:07Z", "concept": {"genres": ["ACTION"]}},
            ]})),
            (A, 1, 200, at(0), js({"titles": [
                {"titleId": "QUSA00001_00", "name": "duplicate on a later page", "category": "ps4_game", "playDuration": "PT45M"},
                {"titleId": "QPSA00003_00", "name": "Deep", "category": "ps5_native_game", "playDuration": "PT120H"},
                {"titleId": "QPSA00004_00", "name": "Zero", "category": "ps5_native_game", "playDuration": "PT0S"},
                {"titleId": "QPSA00005_00", "name": "Odd", "category": "ps5_native_game", "playDuration": "P1D"},
            ]})),
        ],
        "raw_trophies": [
            (A, "QUSA00001_00", 200, at(0), js({"titles": [{"npTitleId": "QUSA00001_00", "trophyTitles": [
                {"npCommunicationId": "NP1", "progress": 25, "earnedTrophies": {"bronze": 3, "silver": 2, "gold": 1, "platinum": 0},
                 "definedTrophies": {"bronze": 10, "silver": 5, "gold": 2, "platinum": 1}},
                {"npCommunicationId": "NP2", "progress": 99, "earnedTrophies": {"bronze": 9, "silver": 9, "gold": 9, "platinum": 9},
                 "definedTrophies": {"bronze": 9, "silver": 9, "gold": 9, "platinum": 9}}]}]})),
            (A, "QPSA00003_00", 200, at(0), js({"titles": [{"npTitleId": "QPSA00003_00", "trophyTitles": []}]})),
            (A, "QPSA00004_00", 200, at(0), js({"titles": [], "unavailableTitleIds": ["QPSA00004_00"]})),
            (A, "QPSA00005_00", 200, at(0), js({"titles": [{"trophyTitles": [
                {"npCommunicationId": "NP5", "progress": 1, "earnedTrophies": {"bronze": 1, "silver": 0, "gold": 0},
                 "definedTrophies": {"bronze": 1, "silver": 0, "gold": 0, "platinum": 0}}]}]})),
        ],
        "raw_catalog": [
            (1, 200, at(0), js({"id": 1, "name": "Only", "category": 0, "genres": []})),
            (2, 429, at(5), js({"message": "Too Many Requests"})),
            (2, 200, at(0), js({"id": 2, "name": "Full", "category": 5, "first_release_date": 1000, "rating": 1.5,
                                "rating_count": 3, "aggregated_rating": 2.5, "aggregated_rating_count": 4,
                                "summary": "s", "storyline": "line1\nline2", "genres": [{"id": 1, "name": "RPG"}],
                                "themes": [{"name": "Fantasy"}], "keywords": [{"name": "k1"}, {"name": "k2"}],
                                "platforms": [{"name": "PC (Microsoft Windows)"}]})),
        ],
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("landed")), rows)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_owned_latest_usable_response_wins(spark, landed):
    rows = by_key(landing_jobs.ingest_owned_games(spark, landed), "account_id", "steam_appid")
    assert set(rows) == {(A, 10), (A, 11)}
    assert rows[(A, 10)]["title"] == "Star Forge™" and rows[(A, 10)]["playtime"] == 90.0
    assert rows[(A, 11)]["last_played"] == dt.datetime(1970, 1, 1)


def test_wishlist_stops_at_first_empty_page(spark, landed):
    rows = by_key(landing_jobs.ingest_wishlist_pages(spark, landed), "account_id", "steam_appid")
    assert set(rows) == {(A, 20), (A, 21), (A, 22), (B, 30)}
    assert rows[(A, 21)]["title"] == "W21"


def test_achievement_progress_branches(spark, landed):
    rows = by_key(landing_jobs.achievement_progress(spark, landed), "steam_appid")
    got = {k[0]: (r["completed_achievements"], r["total_achievements"], r["achievement_progress"]) for k, r in rows.items()}
    assert got[10] == (1, 3, 33.3)
    assert got[11] == (None, None, None)
    assert got[12] == (1, 16, 6.2)
    assert got[13] == (0, 0, None)
    assert got[14] == (None, None, None)
    assert 15 not in got
    assert got[16] == (None, None, None)
    assert got[17] == (2, 2, 100.0)


def test_enrichment_keeps_games_without_achievements(spark, landed):
    rows = by_key(table_jobs.enrich_achievements(spark, landed), "steam_appid")
    assert rows[(11,)]["total_achievements"] is None and (10,) in rows


def test_review_stats_cases(spark, landed):
    rows = by_key(landing_jobs.extract_review_stats(spark, landed), "steam_appid")
    cols = ["recent_reviews_percent", "recent_reviews_count", "all_reviews_percent", "all_reviews_count"]
    got = {k[0]: tuple(r[c] for c in cols) for k, r in rows.items()}
    assert got[10] == (91.0, 1234, 88.0, 56789)
    assert got[11] == (100.0, None, 100.0, None)
    assert got[12] == (80.0, None, 80.0, None)
    assert got[13] == (0.0, 0, 0.0, 0)
    assert 14 not in got and 15 not in got
    assert got[16] == got[10]


def test_description_and_tags(spark, landed):
    desc = by_key(landing_jobs.extract_descriptions(spark, landed), "steam_appid")
    assert desc[(10,)]["short_description"] == "Build & explore. 'x' Two."
    assert desc[(11,)]["short_description"] == ""
    tags = by_key(landing_jobs.extract_tags(spark, landed), "steam_appid")
    assert tags[(10,)]["tags"] == ["Indie", "Co-op", "RPG", "rpg"]
    assert tags[(11,)]["tags"] == []


def test_played_titles_dates_durations_and_pages(spark, landed):
    rows = by_key(landing_jobs.ingest_played_titles(spark, landed), "ps_np_title_id")
    first = rows[("QUSA00001_00",)]
    assert first["title"] == "Star Forge™" and first["playtime"] == 846.0 and first["genres"] == []
    assert first["first_played"] == dt.datetime(2021, 3, 4, 5, 6, 7, 120000)
    moon = rows[("QUSA00002_00",)]
    assert moon["playtime"] == 0.5 and moon["first_played"] is None and moon["last_played"] is None
    assert rows[("QPSA00003_00",)]["playtime"] == 7200.0
    assert rows[("QPSA00004_00",)]["playtime"] == 0.0
    assert rows[("QPSA00005_00",)]["playtime"] is None
    consoles = {r["ps_np_title_id"] for r in landing_jobs.console_game_titles(spark, landed).collect()}
    assert "QUSA00002_00" not in consoles and "QPSA00003_00" in consoles


def test_trophy_totals_first_set_only(spark, landed):
    rows = by_key(landing_jobs.trophy_totals(spark, landed), "ps_np_title_id")
    one = rows[("QUSA00001_00",)]
    assert (one["ps_np_comm_id"], one["trophy_weighted_progress"], one["completed_trophies"], one["total_trophies"]) == \
        ("NP1", 25.0, 6, 18)
    assert rows[("QPSA00003_00",)]["total_trophies"] is None
    assert rows[("QPSA00004_00",)]["ps_np_comm_id"] is None
    assert rows[("QPSA00005_00",)]["completed_trophies"] is None and rows[("QPSA00005_00",)]["total_trophies"] == 1


def test_catalog_projection(spark, landed):
    rows = by_key(landing_jobs.ingest_catalog_games(spark, landed), "igdb_id")
    only = rows[(1,)]
    assert only["genres"] is None and only["platforms"] is None and only["rating"] is None
    full = rows[(2,)]
    assert full["critics_rating"] == 2.5 and full["keywords"] == ["k1", "k2"] and full["storyline"] == "line1\nline2"
    base = {r["igdb_id"] for r in landing_jobs.base_game_catalog(spark, landed).collect()}
    assert base == {1}


def test_rejected_responses_reasons_and_superseded(spark, landed):
    rows = by_key(landing_jobs.rejected_responses(spark, landed), "source", "key", "fetched_at")
    assert rows[("raw_owned", str(A), at(20).replace(tzinfo=None))]["superseded"] is False
    assert rows[("raw_wishlist", f"{B}/0", at(0).replace(tzinfo=None))]["superseded"] is True
    assert rows[("raw_store_pages", "14", at(0).replace(tzinfo=None))]["reason"] == "status"
    assert rows[("raw_store_pages", "16", at(9).replace(tzinfo=None))]["reason"] == "body"
    assert ("raw_achievements", f"{A}/11", at(0).replace(tzinfo=None)) not in rows


def test_duplicate_library_key_is_a_violation(spark, tmp_path):
    # Made-up response listing one app twice.
    folder = write_tables(spark, str(tmp_path), {"raw_owned": [(A, 200, at(0), owned_body((10, "x", 1, 0), (10, "x", 1, 0)))]})
    found = table_jobs.check_constraints(spark, folder).collect()
    assert [(r["table_name"], r["rule"], r["key"], r["n_rows"]) for r in found] == \
        [("steam_library", "unique:account_id,steam_appid", f"{A}/10", 2)]
    with pytest.raises(constraints.ConstraintViolation):
        table_jobs.refresh_warehouse(spark, folder, str(tmp_path / "warehouse"))
