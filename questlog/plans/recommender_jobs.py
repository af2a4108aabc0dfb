"""The recommender: learning rows, splits, the rating model and its outputs.

One boosted-tree model is fit on the training rows of all accounts (a
pooled model); it predicts validation rows, to measure it, and unrated rows,
to rank them per account.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import features, ingest, model, suggest
from questlog.plans.context import Landing
from questlog.sources.warehouse import Warehouse, default_warehouse_root


def build_games_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account and catalog game across both platforms, with catalog facts and rating."""
    return Landing(spark, tables_dir, reuse_ingest=True).games_data


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows with missing numbers as 0, descriptions as '' and lists as []."""
    return Landing(spark, tables_dir).filled


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean platform and tag labels per game row."""
    return Landing(spark, tables_dir).clean_labels


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct platform and tag labels with their feature positions."""
    return features.label_vocabulary(features.fill_defaults(Landing(spark, tables_dir).game_rows))


def multi_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1-valued label indicators of every game row."""
    return Landing(spark, tables_dir).encoded


def dedupe_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning rows with repeats (equal in every column, key included) removed."""
    return Landing(spark, tables_dir).deduped


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game row's model features by name (long form)."""
    land = Landing(spark, tables_dir)
    return features.select_features(land.filled, land.encoded)


def split_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows (for learning) and unrated rows (to score)."""
    return Landing(spark, tables_dir).labeled


def train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows assigned to train or validation by a seeded hash, about 80/20."""
    return Landing(spark, tables_dir).splits


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and the number of features."""
    land = Landing(spark, tables_dir)
    return features.split_counts(land.splits, land.labeled, land.vocabulary)


@dataclass
class Scored:
    """The fitted model and its learning rows; only the rows asked for are predicted."""

    fitted: model.FittedModel
    rows: DataFrame
    n_train: int
    n_validation: int

    def predicted(self, *splits: str) -> DataFrame:
        return model.predict(self.fitted, self.rows.filter(F.col("split").isin(*splits)))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        return self.predicted("validation")

    @property
    def unrated(self) -> DataFrame:
        return self.predicted("unrated")


def fit_and_score(spark: SparkSession, tables_dir: str,
                  settings: model.ModelSettings = model.ModelSettings(), land: Landing | None = None) -> Scored:
    """Fit on the train split and predict validation and unrated rows.

    The learning rows are checkpointed once: the boosted trees read them
    many times, and the checkpoint also cuts the long lineage behind them.
    Descriptions tell repeated rows apart, but no model reads them.
    """
    land = land or Landing(spark, tables_dir, reuse_ingest=True)
    distinct = features.dedupe_games(features.fill_defaults(land.game_rows))
    rows = distinct.withColumn("split", features.learning_split()).drop("description").checkpoint()
    vocab = model.vocabulary_lists(features.label_vocabulary(rows))
    fitted = model.fit(rows.filter(F.col("split") == "train"), vocab, settings)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    return Scored(fitted, rows, counts.get("train", 0), counts.get("validation", 0))


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of every validation and unrated game row."""
    scored = fit_and_score(spark, tables_dir).predicted("validation", "unrated")
    return scored.select("account_id", "igdb_id", "split", "pred")


def validation_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation MAE of the model and of predicting the mean training rating."""
    s = fit_and_score(spark, tables_dir)
    return model.mae_summary(s.validation, s.train, s.n_train, s.n_validation)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 features the fitted model relies on most."""
    return model.feature_importances(spark, fit_and_score(spark, tables_dir).fitted)


def recommend_unrated_games(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Per account, the 25 unrated games with the highest predicted rating.

    Stores the recommendations with the validation MAE and the top feature
    importances as one committed version, and returns the recommendations.
    """
    land = Landing(spark, tables_dir, reuse_ingest=True)
    s = fit_and_score(spark, tables_dir, land=land)
    titles = land.igdb_data.select("igdb_id", F.col("name").alias("title"))
    recs = model.top_recommendations(s.unrated, titles)
    store = Warehouse(spark, warehouse_root or default_warehouse_root(spark))
    version, _ = store.commit({
        "recommendations": recs,
        "validation_mae": model.mae_summary(s.validation, s.train, s.n_train, s.n_validation),
        "top_features": model.feature_importances(spark, s.fitted),
    })
    return store.read("recommendations", version)


def recommend_new_games(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Per person who rated something, the 25 base games they would rate highest and neither have nor wish for.

    Stored with the error on held-out ratings as one committed version.
    """
    land = Landing(spark, tables_dir, reuse_ingest=True)
    ratings = land.latest_ratings.select("account_id", "igdb_id", "personal_rating").checkpoint()
    games = suggest.numbered_labels(land.catalog_games).checkpoint()
    had = land.attached.select("account_id", "igdb_id").unionByName(ratings.select("account_id", "igdb_id"))
    suggestions = suggest.suggest(suggest.learn(ratings, games), ingest.base_games(land.raw("raw_catalog")), had)
    store = Warehouse(spark, warehouse_root or default_warehouse_root(spark))
    version, _ = store.commit({"new_games": suggestions, "new_game_error": suggest.held_out_error(ratings, games)})
    return store.read("new_games", version)
