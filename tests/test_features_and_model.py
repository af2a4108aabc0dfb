"""Feature encoding, splits and the rating model."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from questlog.functions.labels import list_from_text, list_to_json, normalize_label_list
from questlog.operators import features, model
from questlog.plans import recommender_jobs


def test_normalize_labels_examples(spark):
    df = spark.createDataFrame([(["PC (Microsoft Windows)"],), (["Hack and slash/Beat 'em up"],), (["RPG", "rpg"],)],
                               "x array<string>")
    got = [r[0] for r in df.select(normalize_label_list(F.col("x"))).collect()]
    assert got == [["pc microsoft windows"], ["hack and slash beat em up"], ["rpg"]]


def test_list_text_round_trip_and_python_literals(spark):
    # Made-up label lists, including quotes, backslashes and non-ASCII.
    lists = [["a", "b"], ["Beat 'em up"], [], ["x\"y", "back\\slash", "Ñandú", "tab\there"], None]
    df = spark.createDataFrame([(x,) for x in lists], "x array<string>")
    back = df.select(list_from_text(list_to_json(F.col("x"))).alias("y")).collect()
    assert [r["y"] for r in back] == [x if x is not None else [] for x in lists]
    texts = spark.createDataFrame([("['a', 'b']",), ('["Beat \'em up"]',), ("None",), (None,), ("junk",)], "t string")
    assert [r[0] for r in texts.select(list_from_text(F.col("t"))).collect()] == \
        [["a", "b"], ["Beat 'em up"], [], [], []]


def test_multi_hot_and_vocabulary(spark):
    clean = spark.createDataFrame([(1, 1, [], ["b", "a"]), (1, 2, [], ["b"]), (1, 3, [], [])],
                                  "account_id bigint, igdb_id bigint, platforms array<string>, tags array<string>")
    encoded = {(r["igdb_id"], r["feature"]) for r in features.multi_hot_encode(clean).collect()}
    assert encoded == {(1, "tags_a"), (1, "tags_b"), (2, "tags_b")}
    vocab = [(r["column_name"], r["label"], r["position"]) for r in features.label_vocabulary(clean).collect()]
    assert sorted(vocab) == [("tags", "a", 0), ("tags", "b", 1)]


def test_features_are_named_after_rows_of_a_game_met(spark):
    clean = spark.createDataFrame([(1, 1, ["a"], ["b", None]), (1, 1, ["a", None], ["c"]), (None, 1, None, ["b"]), (None, 1, [], ["b"])],
                                  "account_id bigint, igdb_id bigint, platforms array<string>, tags array<string>")
    encoded = features.multi_hot_encode(clean)
    got = [(r["account_id"], r["feature"]) for r in encoded.collect()]
    assert len(got) == 5 and set(got) == {(1, "platforms_a"), (1, "tags_b"), (1, "tags_c"), (1, None), (None, "tags_b")}
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # one row per game is shuffled, not one per label


def test_vocabulary_cleans_each_spelling_once(spark):
    games = spark.createDataFrame([(["PC (Windows)"], ["RPG", "a/b"]), (["PC Windows"], ["rpg", None]), (None, [])],
                                  "platforms array<string>, tags array<string>")
    vocab = {(r["column_name"], r["label"], r["position"]) for r in features.label_vocabulary(games).collect()}
    assert vocab == {("platforms", "pc windows", 0), ("tags", None, 0), ("tags", "a b", 1), ("tags", "rpg", 2)}


def test_lists_that_rows_share_are_taken_apart_once(spark):
    games = spark.createDataFrame([(["PC"], ["RPG", "Puzzle"]), (["PC"], ["RPG", "Puzzle"]), (None, [])],
                                  "platforms array<string>, tags array<string>")
    spellings = features.label_spellings(games)
    assert sorted(map(tuple, spellings.collect())) == [("platforms", "PC"), ("tags", "Puzzle"), ("tags", "RPG")]
    plan = spellings._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("explode("):plan.index("inline(")]


def test_split_labeled_and_seeded_split(spark):
    games = spark.createDataFrame([(1, i, float(i % 3) if i % 4 else None) for i in range(400)],
                                  "account_id bigint, igdb_id bigint, personal_rating double")
    labeled = features.split_labeled(games)
    assert {r["split"] for r in labeled.filter("igdb_id = 0").collect()} == {"unrated"}
    assert {r["split"] for r in labeled.filter("igdb_id = 3").collect()} == {"rated"}
    one = {(r[0], r[1], r[2]) for r in features.train_validation_split(labeled).collect()}
    two = {(r[0], r[1], r[2]) for r in features.train_validation_split(labeled.repartition(7)).collect()}
    assert one == two
    share = sum(1 for r in one if r[2] == "train") / len(one)
    assert 0.7 < share < 0.9


def test_model_finds_planted_signal(spark):
    random.seed(3)
    rows = []
    for i in range(300):
        tags = random.sample(["good", "meh", "other", "filler"], 2)
        rating = (8.0 if "good" in tags else 3.0) + random.uniform(-0.5, 0.5)
        rows.append((1, i, random.uniform(0, 10), 0.0, 50.0, [], tags, rating, "train" if i < 240 else "validation"))
    df = spark.createDataFrame(rows, "account_id bigint, igdb_id bigint, playtime_hours double, "
                                     "achievement_progress double, reviews_percent double, platforms array<string>, "
                                     "tags array<string>, personal_rating double, split string")
    vocab = {"platforms": [], "tags": ["filler", "good", "meh", "other"]}
    train = df.filter("split = 'train'")
    fitted = model.fit(train, vocab, model.ModelSettings(max_iter=10, min_instances_per_node=5))
    scored = model.predict(fitted, df.filter("split = 'validation'"))
    summary = model.mae_summary(scored, train, 240, 60).first()
    assert summary["mae"] < summary["baseline_mae"]
    top = model.feature_importances(spark, fitted).first()
    assert top["rank"] == 1 and top["feature"] == "tags_good"


def test_fit_without_ratings_fails_clearly(spark):
    empty = spark.createDataFrame([], "playtime_hours double, personal_rating double")
    with pytest.raises(ValueError, match="rated"):
        model.fit(empty, {"platforms": [], "tags": []})


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return recommender_jobs.fit_and_score(spark, sf001)


def test_only_the_rows_asked_for_are_predicted(scored):
    """The choice of rows stands before the feature vectors in the plan, and descriptions are not kept for them."""
    plan = scored.validation.select("pred")._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and "UDF" not in plan[plan.rindex("Filter"):] and plan.count("Filter") == 1
    assert "description" not in scored.rows.columns
    both = scored.predicted("validation", "unrated").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in both} == {"validation": scored.n_validation, "unrated": scored.unrated.count()}


def test_recommender_laws(spark, sf001, scored):
    recs = model.top_recommendations(scored.unrated, recommender_jobs.build_games_data(spark, sf001)
                                     .select("account_id", "igdb_id", "title")).collect()
    unrated = {(r["account_id"], r["igdb_id"]) for r in recommender_jobs.split_labeled(spark, sf001)
               .filter("split = 'unrated'").collect()}
    per_account: dict[int, list[int]] = {}
    for r in recs:
        assert (r["account_id"], r["igdb_id"]) in unrated
        assert math.isfinite(r["pred"])
        per_account.setdefault(r["account_id"], []).append(r["rank"])
    counts: dict[int, int] = {}
    for account, _ in unrated:
        counts[account] = counts.get(account, 0) + 1
    for account, ranks in per_account.items():
        assert sorted(ranks) == list(range(1, min(25, counts[account]) + 1))
    assert set(per_account) == set(counts)
    summary = model.mae_summary(scored.validation, scored.train, scored.n_train, scored.n_validation).first()
    assert summary["mae"] < summary["baseline_mae"]
    importances = model.feature_importances(spark, scored.fitted).collect()
    values = [r["importance"] for r in importances]
    assert values == sorted(values, reverse=True) and all(v >= 0 for v in values)
