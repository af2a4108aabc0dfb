"""The rating model: boosted regression trees on game features, fit with Spark MLlib.

Platform and tag lists become sparse 0/1 vectors through
``CountVectorizerModel.from_vocabulary(binary=True)`` over the label
vocabulary, so the feature matrix stays sparse however many labels exist.
Only the vocabulary, the fitted model and the metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.operators.features import LIST_FEATURES, NUMERIC_FEATURES

TOP_K = 25


@dataclass(frozen=True)
class ModelSettings:
    """Tree settings, regularized for the few ratings one person gives.

    Shallow-ish trees, at least 20 rows per leaf and 80% row subsampling beat
    predicting the mean on held-out ratings, where unregularized depth-6
    trees with step 0.3 overfit; 15 rounds keep a fit to a few seconds.
    """

    max_iter: int = 15
    max_depth: int = 5
    step_size: float = 0.15
    min_instances_per_node: int = 20
    subsampling_rate: float = 0.8
    seed: int = 42


@dataclass
class FittedModel:
    model: PipelineModel
    feature_names: list[str]


def vocabulary_lists(vocabulary: DataFrame) -> dict[str, list[str]]:
    """Per list column, its labels in position order (the vocabulary is bounded by the label space)."""
    rows = vocabulary.orderBy("column_name", "position").collect()
    out: dict[str, list[str]] = {c: [] for c in LIST_FEATURES}
    for r in rows:
        out[r["column_name"]].append(r["label"])
    return out


def fit(train: DataFrame, vocab: dict[str, list[str]], settings: ModelSettings = ModelSettings()) -> FittedModel:
    """Fit on the training rows (columns: the numeric features, the clean lists, personal_rating)."""
    if train.limit(1).count() == 0:
        raise ValueError("no rated game rows: the rating model needs at least one rated game to learn from")
    stages = []
    inputs = list(NUMERIC_FEATURES)
    names = list(NUMERIC_FEATURES)
    for c in LIST_FEATURES:
        if vocab[c]:
            stages.append(CountVectorizerModel.from_vocabulary(vocab[c], inputCol=c, outputCol=f"_{c}_vec",
                                                              binary=True))
            inputs.append(f"_{c}_vec")
            names.extend(f"{c}_{label}" for label in vocab[c])
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features"))
    stages.append(GBTRegressor(featuresCol="_features", labelCol="personal_rating", predictionCol="pred",
                               lossType="squared", maxIter=settings.max_iter, maxDepth=settings.max_depth,
                               stepSize=settings.step_size, minInstancesPerNode=settings.min_instances_per_node,
                               subsamplingRate=settings.subsampling_rate, seed=settings.seed))
    return FittedModel(Pipeline(stages=stages).fit(train), names)


def predict(fitted: FittedModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's ``pred`` column added."""
    out = fitted.model.transform(rows)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def feature_importances(spark: SparkSession, fitted: FittedModel, k: int = TOP_K) -> DataFrame:
    """The k largest importances (normalized to sum to 1), ties in feature order."""
    weights = fitted.model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(range(len(weights)), key=lambda i: (-weights[i], i))[:k]
    rows = [(rank, fitted.feature_names[i], float(weights[i])) for rank, i in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def mae_summary(scored_validation: DataFrame, train: DataFrame, n_train: int, n_validation: int) -> DataFrame:
    """Validation MAE of the model and of predicting the mean training rating."""
    spark = train.sparkSession
    mean_train = train.agg(F.avg("personal_rating")).first()[0]
    stats = scored_validation.agg(
        F.avg(F.abs(F.col("personal_rating") - F.col("pred"))).alias("mae"),
        F.avg(F.abs(F.col("personal_rating") - F.lit(mean_train))).alias("baseline_mae"),
    ).first()
    return spark.createDataFrame(
        [(n_train, n_validation, stats["mae"], stats["baseline_mae"])],
        "n_train bigint, n_validation bigint, mae double, baseline_mae double")


def top_recommendations(scored_unrated: DataFrame, titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per account, its unrated games by predicted rating (ties to lower igdb_id), ranks 1..k.

    ``titles`` are those of games, or of each account's games if it has an account_id.
    """
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(F.col("pred").desc(), F.col("igdb_id").asc()))
    top = scored_unrated.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    return (top.join(titles, [c for c in ("account_id", "igdb_id") if c in titles.columns], "left")
            .select("account_id", "rank", "igdb_id", "title", "pred"))
