"""Game rows for learning: one row per account and catalog game, filled, cleaned and encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.labels import empty_list, normalize_label, normalize_label_list
from questlog.operators.positions import with_positions

NUMERIC_FEATURES = ["playtime_hours", "achievement_progress", "reviews_percent"]
LIST_FEATURES = ["platforms", "tags"]
DEFAULT_SEED = 42


def build_games_data(owned: DataFrame, wished: DataFrame, played: DataFrame, pages: DataFrame,
                     store_resolved: DataFrame, title_resolved: DataFrame,
                     catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per account and resolved catalog game, combining both platforms.

    ``owned`` and ``wished`` are store games without page facts. Accounts' rows
    are mapped to catalog ids and combined first, carrying only ids, numbers
    and console genres. Descriptions and tags are put together once per game
    and set of its store apps, and join the combined rows last.
    """
    no_catalog_id = F.lit(0).cast("long")
    steam_ids = store_resolved.select("steam_appid", F.nullif("igdb_id", no_catalog_id).alias("igdb_id"))
    title_ids = title_resolved.select("title", F.nullif("igdb_id", no_catalog_id).alias("igdb_id"))
    steam = (owned.unionByName(wished).join(steam_ids.filter(F.col("igdb_id").isNotNull()), "steam_appid")
             .select("account_id", "igdb_id", "steam_appid", F.lit(None).cast("string").alias("ps_np_title_id"),
                     "playtime", F.col("achievement_progress").alias("progress"),
                     F.lit(None).cast("array<string>").alias("genres"), "last_played"))
    console = (played.join(title_ids.filter(F.col("igdb_id").isNotNull()), "title")
               .select("account_id", "igdb_id", F.lit(None).cast("long").alias("steam_appid"), "ps_np_title_id",
                       "playtime", F.col("trophy_weighted_progress").alias("progress"), "genres", "last_played"))
    games = steam.unionByName(console).groupBy("account_id", "igdb_id").agg(
        F.array_sort(F.collect_set("steam_appid")).alias("_apps"),
        F.min("ps_np_title_id").alias("ps_np_title_id"),
        (F.sum("playtime") / 60.0).alias("playtime_hours"),
        F.max("progress").alias("achievement_progress"),
        F.flatten(F.collect_set("genres")).alias("_genres"),
        F.max("last_played").alias("last_played"),
    )
    rated = games.join(ratings.select("account_id", "igdb_id", "personal_rating"), ["account_id", "igdb_id"], "left")
    out = rated.join(_game_texts(games.select("igdb_id", "_apps").distinct(), pages, catalog), ["igdb_id", "_apps"])
    return out.select(
        "account_id", "igdb_id", F.get("_apps", F.lit(0)).alias("steam_appid"), "ps_np_title_id", "playtime_hours",
        "achievement_progress", "reviews_percent", "description", "platforms",
        F.array_sort(F.array_union("_genres", "_labels")).alias("tags"), "title", "last_played", "personal_rating")


def _game_texts(app_sets: DataFrame, pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per game and set of its store apps: review score, description, labels, title and platforms."""
    of_pages = (app_sets.select("igdb_id", "_apps", F.explode("_apps").alias("steam_appid"))
                .join(pages.select("steam_appid", "all_reviews_percent", "short_description", "tags"), "steam_appid", "left")
                .groupBy("igdb_id", "_apps").agg(
                    F.min_by("all_reviews_percent", "steam_appid").alias("reviews_percent"),
                    F.min_by("short_description", "steam_appid").alias("_store_description"),
                    F.flatten(F.collect_set("tags")).alias("_tags")))
    facts = catalog.select("igdb_id", F.col("name").alias("title"), "platforms", "summary", "genres", "themes", "keywords")
    labels = F.concat(*[F.coalesce(c, empty_list()) for c in ("_tags", "genres", "themes", "keywords")])
    description = F.when(F.length("_store_description") > 0, F.col("_store_description")).otherwise(F.col("summary"))
    return (app_sets.join(of_pages, ["igdb_id", "_apps"], "left").join(facts, "igdb_id", "left")
            .select("igdb_id", "_apps", "reviews_percent", description.alias("description"), "platforms", "title",
                    F.array_distinct(labels).alias("_labels")))


def fill_defaults(games: DataFrame) -> DataFrame:
    """NULL numbers become 0, a NULL description '', NULL lists []."""
    return games.select(
        "account_id", "igdb_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        F.coalesce("description", F.lit("")).alias("description"),
        *[F.coalesce(F.col(c), empty_list()).alias(c) for c in LIST_FEATURES],
        "personal_rating",
    )


def normalize_labels(filled: DataFrame) -> DataFrame:
    return filled.select("account_id", "igdb_id",
                         *[normalize_label_list(F.col(c)).alias(c) for c in LIST_FEATURES])


def dedupe_games(filled: DataFrame) -> DataFrame:
    """Filled rows with clean labels; rows equal in every column (key included) kept once."""
    return filled.select("account_id", "igdb_id", *NUMERIC_FEATURES, "description",
                         *[normalize_label_list(F.col(c)).alias(c) for c in LIST_FEATURES],
                         "personal_rating").dropDuplicates()


def label_spellings(games: DataFrame) -> DataFrame:
    """Distinct labels per list column as they are written; a list that many game rows share is taken apart once."""
    lists = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("labels")) for c in LIST_FEATURES])
    return games.select(F.inline(lists)).distinct().select("column_name", F.explode("labels").alias("label")).distinct()


def label_vocabulary(games: DataFrame) -> DataFrame:
    """Distinct clean labels per list column, sorted by code point, with 0-based positions.

    Labels are made distinct before they are cleaned (clean ones stay as they
    are), so each spelling is cleaned once and not in every game row.
    """
    labels = label_spellings(games).select("column_name", normalize_label(F.col("label")).alias("label"))
    return with_positions(labels.distinct(), ["column_name"], ["label"]).withColumn("position", F.col("position").cast("int"))


def multi_hot_encode(clean: DataFrame) -> DataFrame:
    """(account_id, igdb_id, feature, 1) for every label a row holds, named column_label.

    Rows of one account and game are put together as lists, so what is shuffled
    is one row per game and not one per label.
    """
    def named(c: str) -> F.Column:
        return F.transform(F.coalesce(F.col(c), empty_list()), lambda label: F.concat(F.lit(c + "_"), label))

    lists = clean.select("account_id", "igdb_id", F.concat(*[named(c) for c in LIST_FEATURES]).alias("_features"))
    held = lists.groupBy("account_id", "igdb_id").agg(F.array_distinct(F.flatten(F.collect_list("_features"))).alias("_features"))
    return held.select("account_id", "igdb_id", F.explode("_features").alias("feature"), F.lit(1).alias("value"))


def select_features(filled: DataFrame, encoded: DataFrame) -> DataFrame:
    """Long form of the model's inputs: three numeric features and the 1-valued indicators."""
    numeric = filled.select(
        "account_id", "igdb_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                            for c in NUMERIC_FEATURES])).alias("f"),
    ).select("account_id", "igdb_id", "f.feature", "f.value")
    return numeric.unionByName(encoded.select("account_id", "igdb_id", "feature",
                                              F.col("value").cast("double").alias("value")))


def split_labeled(games: DataFrame) -> DataFrame:
    return games.select("account_id", "igdb_id",
                        F.when(F.col("personal_rating").isNotNull(), "rated").otherwise("unrated").alias("split"))


def split_bucket(seed: int) -> F.Column:
    """0-99 from the first 8 hex digits of MD5('<seed>:<account_id>:<igdb_id>')."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col("account_id").cast("string"), F.col("igdb_id").cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(100))


def learning_split(seed: int = DEFAULT_SEED) -> F.Column:
    """'train', 'validation' or 'unrated', from a game row's own key and rating."""
    return (F.when(F.col("personal_rating").isNull(), "unrated")
            .when(split_bucket(seed) < 80, "train").otherwise("validation"))


def train_validation_split(labeled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rated rows as 'train' (bucket < 80) or 'validation'; the same seed always splits the same way."""
    return (labeled.filter(F.col("split") == "rated")
            .select("account_id", "igdb_id",
                    F.when(split_bucket(seed) < 80, "train").otherwise("validation").alias("split")))


def split_counts(splits: DataFrame, labeled: DataFrame, vocabulary: DataFrame) -> DataFrame:
    n_features = 3 + vocabulary.count()
    counts = splits.unionByName(labeled.filter(F.col("split") == "unrated")).groupBy("split").count()
    names = splits.sparkSession.createDataFrame([("train",), ("validation",), ("unrated",)], "split string")
    return (names.join(counts, "split", "left")
            .select("split", F.coalesce("count", F.lit(0)).cast("long").alias("n_rows"),
                    F.lit(n_features).cast("int").alias("n_features")))
