"""Queries that train a model on each call and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.plans import learning
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load, load_all


def summary_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of every business summary, training on the labelled ones."""
    holdings, labels = load_all(spark, data_dir, "holdings", "summary_labels")
    return learning.learn_sentiment(
        holdings, labels, create_scratch_folder(spark)
    ).read("predictions")


def classify_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holding's sector from its business summary."""
    holdings = load(spark, data_dir, "holdings")
    return learning.learn_sectors(holdings, create_scratch_folder(spark)).read(
        "predictions"
    )


def impute_marketcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holding's market cap from its other fundamentals."""
    holdings = load(spark, data_dir, "holdings")
    return learning.learn_marketcaps(holdings, create_scratch_folder(spark)).read(
        "predictions"
    )


def cluster_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight peer groups by size, headcount and growth."""
    holdings = load(spark, data_dir, "holdings")
    return learning.learn_peer_groups(holdings, create_scratch_folder(spark)).read(
        "predictions"
    )
