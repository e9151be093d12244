"""Jobs that train a model and publish it with its ``predictions`` as a new version.

A fifth of the labeled rows form the holdout set, and ``report`` evaluates the model on that set.
"""

from types import ModuleType
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from stakemap.functions.values import is_positive_finite
from stakemap.models import marketcap, peer_groups, text_classifier
from stakemap.schemas import SUMMARY_COLUMN
from stakemap.sources.scratch import materialize, ensure_parallelism
from stakemap.sources.store import VersionedStore, Version, run_concurrently

SENTIMENTS = ("positive", "neutral", "negative")
HOLDOUT_EVERY = 5


class _TrainingTask(NamedTuple):
    """Training configuration. ``learner`` is a module with ``train``, ``predict`` and ``quality``."""

    learner: ModuleType
    label: str
    output: str


def learn_sentiment(holdings: DataFrame, labels: DataFrame, folder: str) -> Version:
    """Train a sentiment classifier on the labeled business summaries and score all summaries."""
    task = _TrainingTask(text_classifier, "known_sentiment", "predicted_sentiment")
    valid_labels = labels.where(col("sentiment").isin(*SENTIMENTS))
    dataset = _select_summaries(holdings).join(valid_labels, "row_id", "left")
    return _train_and_publish(
        task, dataset.withColumnRenamed("sentiment", task.label), f"{folder}/sentiment"
    )


def learn_sectors(holdings: DataFrame, folder: str) -> Version:
    """Train a classifier on business summaries to predict missing sectors."""
    task = _TrainingTask(text_classifier, "sector", "predicted_sector")
    return _train_and_publish(
        task, _select_summaries(holdings, "sector"), f"{folder}/sectors"
    )


def learn_marketcaps(holdings: DataFrame, folder: str) -> Version:
    """Train a model to impute market caps from other fundamentals, so every holding can be ranked."""
    task = _TrainingTask(marketcap, "known_marketcap", "predicted_marketcap")
    known_marketcap = when(is_positive_finite("marketcap"), col("marketcap")).alias(
        task.label
    )
    dataset = materialize(
        ensure_parallelism(
            holdings.select("row_id", known_marketcap, *marketcap.INPUTS)
        )
    )
    return _train_and_publish(task, dataset, f"{folder}/marketcaps")


def load_model(version: Version) -> PipelineModel | text_classifier.WordModel | None:
    """Load the model saved by one of the jobs above, or ``None`` if it had no training data."""
    if version.has("model/words"):
        return text_classifier.WordModel.load(version.spark, f"{version.path}/model")
    return PipelineModel.load(f"{version.path}/model") if version.has("model") else None


def learn_peer_groups(
    holdings: DataFrame, folder: str, groups: int = peer_groups.NUM_PEER_GROUPS
) -> Version:
    """Cluster companies into peer groups, saving the model as tables ``scaling`` and ``centers``."""
    spark = holdings.sparkSession
    version = VersionedStore(spark, f"{folder}/peer_groups").draft()
    features = materialize(peer_groups.build_company_features(holdings))
    version.write({"scaling": peer_groups.fit_scaling(features)})
    scaled_features = peer_groups.standardize(features, version.read("scaling"))
    centers = peer_groups.fit_centers(scaled_features, groups)
    version.write(
        {
            "centers": peer_groups.centers_to_df(spark, centers),
            "predictions": peer_groups.assign_clusters(scaled_features, centers),
        }
    )
    return version.commit()


def _select_summaries(holdings: DataFrame, *columns: str) -> DataFrame:
    return ensure_parallelism(
        holdings.where(col(SUMMARY_COLUMN).isNotNull()).select(
            "row_id", SUMMARY_COLUMN, *columns
        )
    )


def _train_and_publish(task: _TrainingTask, dataset: DataFrame, path: str) -> Version:
    spark, (learner, label_col, prediction_col) = dataset.sparkSession, task
    is_labeled = col(label_col).isNotNull()
    dataset = dataset.withColumn(
        "is_holdout", is_labeled & (col("row_id") % HOLDOUT_EVERY == 0)
    )
    model = learner.train(dataset.where(is_labeled & ~col("is_holdout")), label_col)
    version = VersionedStore(spark, path).draft()

    def write_results() -> None:
        predictions = learner.predict(model, dataset, prediction_col)
        version.write(
            {
                "predictions": predictions.select(
                    "row_id", label_col, "is_holdout", prediction_col
                )
            }
        )
        holdout_df = version.read("predictions").where("is_holdout")
        report = holdout_df.agg(
            count("*").alias("num_holdout"), learner.quality(label_col, prediction_col)
        )
        version.write({"report": report})

    def write_model() -> None:
        if model:
            model.save(f"{version.path}/model")

    run_concurrently(spark, [write_results, write_model])
    return version.commit()
