"""Approximate reports stay within their promised error; learning rows cover the resolved games."""

from __future__ import annotations

from pyspark.sql import functions as F

from questlog.plans import recommender_jobs, report_jobs
from questlog.plans.context import Landing


def test_approx_owners_within_bounds(spark, sf001):
    land = Landing(spark, sf001)
    exact = {r["igdb_id"]: r["n"] for r in land.attached.filter(F.col("igdb_id").isNotNull())
             .groupBy("igdb_id").agg(F.count_distinct("account_id").alias("n")).collect()}
    approx = {r["igdb_id"]: r["approx_accounts"] for r in report_jobs.approx_game_owners(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03


def test_playtime_quantiles_are_ranked_values(spark, sf001):
    owned = Landing(spark, sf001).owned_games.filter(F.col("playtime") > 0)
    values: dict[int, list[float]] = {}
    for r in owned.collect():
        values.setdefault(r["steam_appid"], []).append(r["playtime"])
    for r in report_jobs.playtime_quantiles_by_game(spark, sf001).collect():
        vs = sorted(values[r["steam_appid"]])
        n = len(vs)
        assert r["n_players"] == n
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            assert got in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_games_data_rows_are_the_resolved_pairs(spark, sf001):
    land = Landing(spark, sf001)
    pairs = {(r[0], r[1]) for r in land.attached.filter(F.col("igdb_id").isNotNull())
             .select("account_id", "igdb_id").distinct().collect()}
    games = recommender_jobs.build_games_data(spark, sf001)
    rows = games.collect()
    assert {(r["account_id"], r["igdb_id"]) for r in rows} == pairs and len(rows) == len(pairs)
    assert recommender_jobs.dedupe_games(spark, sf001).count() == len(rows)
    assert all(r["tags"] == sorted(set(r["tags"])) for r in rows)
    played = {(r["account_id"], r["igdb_id"]): r["playtime_hours"] for r in rows}
    library = land.steam_library.join(land.store_resolved, "steam_appid").filter(F.col("igdb_id").isNotNull())
    totals = {}
    for r in library.select("account_id", "igdb_id", "playtime").collect():
        if r["playtime"] is not None:
            totals[(r["account_id"], r["igdb_id"])] = totals.get((r["account_id"], r["igdb_id"]), 0.0) + r["playtime"]
    for key, minutes in totals.items():
        assert played[key] >= minutes / 60.0 - 1e-9
