"""Naive Bayes classifier that predicts sector or tone from a business summary.

The model is a table with one row per training word and is applied with a join, so the vocabulary
can be any size. Only the most frequent words are broadcast: they make up most of any text and
would skew the join. Weights are integers, so sums do not depend on aggregation order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    lit,
    log,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from stakemap.functions.text import words
from stakemap.operators.joins import create_single_row_df, union_by_name
from stakemap.schemas import SUMMARY_COLUMN
from stakemap.sources.scratch import materialize

# Sentinel token added to every summary. Its counts are the label counts and its weights the priors.
_EVERY_SUMMARY = "*"
_SMOOTHING = 0.25
_UNITS_PER_NAT = 2**24
# Approximate broadcast size budget. Each row holds one weight per label plus the word itself.
_BROADCAST_BYTES = 8 * 2**20
_WEIGHT_BYTES, _WORD_BYTES = 8, 64


@dataclass(frozen=True)
class WordModel:
    """Class labels and a table of ``weights`` per ``word``: log probabilities in label order."""

    labels: list[str]
    words: DataFrame

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables in a new folder."""
        labels = create_single_row_df(
            self.words.sparkSession, lit(self.labels).alias("labels")
        )
        labels.write.parquet(f"{path}/labels")
        self.words.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        """Load a saved model."""
        labels = spark.read.parquet(f"{path}/labels").first().labels
        return cls(labels, spark.read.parquet(f"{path}/words"))


def _explode_words() -> Column:
    return explode(array_union(lit([_EVERY_SUMMARY]), words(SUMMARY_COLUMN))).alias(
        "word"
    )


def train(rows: DataFrame, label_col: str) -> WordModel | None:
    """Train a classifier on the summary text only; return ``None`` if there are no rows."""
    tokens = rows.select(col(label_col).alias("label"), _explode_words())
    counts = materialize(tokens.groupBy("word", "label").count())
    label_totals = sorted(counts.groupBy("label").sum("count").collect())
    if not label_totals:
        return None
    counts_by_word = counts.groupBy("word").agg(
        map_from_entries(collect_list(struct("label", "count"))).alias("counts")
    )
    smoothing_total = _SMOOTHING * counts_by_word.count()

    def build_weight_expr(label: str, total: int) -> Column:
        count = zeroifnull(try_element_at("counts", lit(label)))
        likelihood = (count + _SMOOTHING) / (total + smoothing_total)
        prior_or_likelihood = when(col("word") == _EVERY_SUMMARY, count).otherwise(
            likelihood
        )
        return floor(log(prior_or_likelihood) * _UNITS_PER_NAT)

    weights = array([build_weight_expr(*row) for row in label_totals]).alias("weights")
    return WordModel(
        [label for label, _ in label_totals],
        materialize(counts_by_word.select("word", weights)),
    )


def _with_weights(tokens: DataFrame, model: WordModel) -> DataFrame:
    """Join known tokens to their weights, broadcasting frequent words to avoid shuffling them."""
    max_broadcast_words = _BROADCAST_BYTES // (
        _WEIGHT_BYTES * len(model.labels) + _WORD_BYTES
    )
    frequent_words = model.words.orderBy(array_max("weights").desc(), "word").limit(
        max_broadcast_words
    )
    broadcast_words = broadcast(materialize(frequent_words))
    rare_tokens = tokens.join(broadcast_words, "word", "left_anti")
    # Force a sort-merge join: rare words have similar weights that compress well, so a model can
    # be small on disk but huge in memory.
    return union_by_name(
        [
            tokens.join(broadcast_words, "word"),
            rare_tokens.join(model.words.hint("merge"), "word"),
        ]
    )


def predict(model: WordModel | None, rows: DataFrame, prediction_col: str) -> DataFrame:
    """Add the label predicted from the summary of each ``row_id``, or null if there is no model."""
    if model is None:
        return rows.withColumn(prediction_col, lit(None).cast("string"))
    scores = array([F.sum(col("weights")[index]) for index in range(len(model.labels))])
    best_index = array_position(scores, array_max(scores)).cast("int")
    predictions = (
        _with_weights(rows.select("row_id", _explode_words()), model)
        .groupBy("row_id")
        .agg(element_at(lit(model.labels), best_index).alias(prediction_col))
    )
    return rows.join(predictions, "row_id", "left")


def quality(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for classification accuracy."""
    return expr(f"avg(double({prediction_col} = {label_col})) AS accuracy")
