"""Suggestions of new games on made-up ratings, against scoring every pair."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from questlog.plans import recommender_jobs

CATALOG = "igdb_id long, name string, genres array<string>, themes array<string>, keywords array<string>"
RATINGS = "account_id long, igdb_id long, personal_rating double"


@pytest.fixture(scope="module")
def made_up(spark):
    """People who like one of two genres; games 80 to 99 are rated by nobody, and game 99 has no labels."""
    rng = random.Random(1)
    genre = {i: ["Puzzle", "Racing"][i % 2] for i in range(99)}
    catalog = [(i, f"Game {i}", [genre[i]] if i in genre else None, [rng.choice("abc")] if i in genre else None, None) for i in range(100)]
    ratings = [(person, game, (8.0 if (person + game) % 2 else 4.0) + rng.uniform(-1, 1))
               for person in range(30) for game in rng.sample(range(80), 25)]
    return spark.createDataFrame(catalog, CATALOG), spark.createDataFrame(ratings, RATINGS)


def test_new_games_of_all_accounts(spark, sf001, tmp_path):
    found = recommender_jobs.recommend_new_games(spark, sf001, str(tmp_path)).cache()
    land = recommender_jobs.Landing(spark, sf001)
    assert found.count() == 25 * land.raw("ratings").select("account_id").distinct().count()
    assert found.join(land.raw("ratings"), ["account_id", "igdb_id"], "left_semi").count() == 0
    error = recommender_jobs.Warehouse(spark, str(tmp_path)).read("new_game_error").first()
    assert error.mae < error.baseline_mae
    assert found.filter(F.col("pred").isNull() | F.isnan("pred")).count() == 0
