"""Score text toxicity with gradient-boosted trees and isotonic calibration.

The feature lexicons are learned from the labelled data, so they cover the same languages. Training
features are computed out of fold: each text uses lexicons fitted without its own fold. Otherwise,
target leakage would make the trees overfit to rare words in toxic examples. The trees are trained
on three folds and calibrated on the other two.

Rows are scored independently on their full text, without a shuffle. Null, empty and blank texts
score 0.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from stakemap.llm.batches import (
    to_list_array,
    slice_by_bytes,
    configure_workers,
    sanitize_utf8,
)
from stakemap.llm.frames import filter_rows
from stakemap.llm.labelled import sample_labelled_texts
from stakemap.llm.toxicity_features import (
    INSULTS,
    STEM_LENGTHS,
    Features,
    Lexicon,
    Tokens,
)
from stakemap.sources.folders import Folder
from stakemap.sources.scratch import materialize, ensure_parallelism

THRESHOLD = 0.3
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 48 * 2**20

_NUM_FOLDS = 5
_CALIBRATION_FOLDS = (1, 3)
_CHUNK_BYTES = 2 * 2**20
_MIN_TERM_WEIGHT = 0.2
_TERM_FREQUENCY_CAP = 8
_MIN_LEAF_ROWS = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A feature extractor and a calibrated GBT pipeline. An unfitted model scores every text 0."""

    features: Broadcast | None = None
    stages: PipelineModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model."""
        configure_workers(spark)
        payload = json.loads(Folder(spark, folder).read("features.json"))
        if payload is None:
            return cls()
        features = spark.sparkContext.broadcast(Features.from_plain(payload))
        return cls(features, PipelineModel.load(f"{folder}/stages"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, with its lexicons as human-readable JSON."""
        if self.stages:
            self.stages.save(f"{folder}/stages")
        payload = json.dumps(
            self.features and self.features.value.to_plain(), ensure_ascii=False
        )
        Folder(spark, folder).touch("features.json", payload.encode())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic."""
        return self._with_score(
            ensure_parallelism(docs.select("doc_id", "text"))
        ).select("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all input columns."""
        is_clean = col("score") < threshold
        return filter_rows(
            docs, ["text"], lambda df: self._with_score(df).where(is_clean)
        )

    def _with_score(self, docs: DataFrame) -> DataFrame:
        if self.stages is None:
            return docs.withColumn("score", lit(0.0))
        features_df = docs.withColumn(
            "features", _build_feature_vector(self.features, lit(_NUM_FOLDS))
        )
        score = when(col("text").rlike(r"\S"), col("score")).otherwise(0.0)
        return self.stages.transform(features_df).withColumn("score", score)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    insults: Iterable[str] = INSULTS,
    trees: int = 15,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0 for clean).

    Training uses at most ``sample_rows`` texts and ``sample_bytes`` bytes, which also bounds the
    size of the broadcast lexicons. If there are too few examples for both classes to appear in the
    training and calibration sets, the result is an unfitted model that rejects nothing.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    sample, counts = _assign_stratified_folds(
        sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    )
    if min(counts) < 2:
        return ToxicityModel()

    lexicons = _fit_lexicons(sample, toxic_share=counts[1] / sum(counts))
    features = spark.sparkContext.broadcast(Features(lexicons, tuple(insults)))
    features_df = sample.withColumn(
        "features", _build_feature_vector(features, col("fold"))
    ).drop("text")
    # The sample is bounded, and a fixed order makes training independent of input partitioning.
    examples = materialize(features_df.repartition(1).sortWithinPartitions("key"))

    is_calibration = col("fold").isin(*_CALIBRATION_FOLDS)
    gbt = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=128, seed=0)
    gbt.setMinInstancesPerNode(min(_MIN_LEAF_ROWS, min(counts) // 3 + 1))
    gbt_model = gbt.fit(examples.where(~is_calibration))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    calibration_model = isotonic.fit(
        gbt_model.transform(examples.where(is_calibration))
    )
    return ToxicityModel(features, PipelineModel([gbt_model, calibration_model]))


def _assign_stratified_folds(sample: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the sample with a ``fold`` column stratified by label, and the count per label."""
    rows = sample.select("key", "label").collect()
    keys_by_label = [
        sorted(key for key, label in rows if label == target) for target in (0, 1)
    ]
    fold = lit(0)
    for label, label_keys in enumerate(keys_by_label):
        for fold_keys in filter(len, np.array_split(label_keys, _NUM_FOLDS)[1:]):
            fold += expr(f"int(label = {label} AND key >= {fold_keys[0]})")
    return ensure_parallelism(sample).withColumn("fold", fold), list(
        map(len, keys_by_label)
    )


def _build_feature_vector(features: Broadcast, version: Column) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        feature_chunks = (
            features.value.of(texts[chunk], versions[chunk].to_numpy()).values()
            for chunk in slice_by_bytes(texts, _CHUNK_BYTES)
        )
        return to_list_array(
            np.concatenate([np.column_stack(list(cols)) for cols in feature_chunks])
        )

    return array_to_vector(toxicity_features(sanitize_utf8(), version))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies for each chunk, grouped by fold and label.

    Repeats within a text are counted, but capped so that no single text can dominate a lexicon.
    """
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES):
            tokens = Tokens(batch["text"][chunk])
            metadata = batch.drop_columns("text")[chunk]
            for kind in STEM_LENGTHS:
                terms = tokens.terms(kind).dictionary_encode()
                doc_term_keys = (
                    tokens.owners << 32 | terms.indices.to_numpy()[tokens.spelling]
                )
                unique_keys, frequencies = np.unique(doc_term_keys, return_counts=True)
                counts = (
                    pa.table(metadata.take(unique_keys >> 32))
                    .append_column("term", [unique_keys % 2**32])
                    .append_column(
                        "uses", [np.minimum(frequencies, _TERM_FREQUENCY_CAP)]
                    )
                    .group_by(["fold", "label", "term"], use_threads=False)
                    .aggregate([("uses", "sum"), ("uses", "count")])
                )
                decoded = counts.set_column(
                    2, "term", terms.dictionary.take(counts["term"])
                )
                yield from decoded.append_column(
                    "kind", pa.repeat(kind, len(decoded))
                ).to_batches()


def _fit_lexicons(sample: DataFrame, toxic_share: float) -> dict[str, Lexicon]:
    """Fit the lexicons. Version ``n`` holds out fold ``n``, and the last version uses all folds."""
    schema = "fold int, label int, term string, uses_sum bigint, uses_count bigint, kind string"
    counts = sample.select("text", "fold", "label").mapInArrow(_count_terms, schema)
    weights = array(
        [_term_weight(version, toxic_share) for version in range(_NUM_FOLDS + 1)]
    )
    term_weights = counts.groupBy("kind", "term").agg(weights.alias("weights"))
    entries = term_weights.where("array_max(weights) > 0").toArrow()
    lexicons = {}
    for kind in STEM_LENGTHS:
        kind_entries = entries.filter(pc.field("kind") == kind)
        matrix = (
            pc.list_flatten(kind_entries["weights"])
            .to_numpy()
            .reshape(-1, _NUM_FOLDS + 1)
        )
        lexicons[kind] = Lexicon(kind_entries["term"].combine_chunks(), matrix)
    return lexicons


def _term_weight(held_out_fold: int, toxic_share: float) -> Column:
    """Weight a term from 0 to 1 by how far its toxic rate exceeds the base rate of all texts.

    The term's rate is the lower bound of the Wilson score interval, at two standard deviations,
    for the fraction of its occurrences that are in toxic texts.
    """
    total_freq, toxic_freq, toxic_doc_freq = (
        expr(f"sum(if(fold = {held_out_fold}, 0, {count_sql}))")
        for count_sql in ("uses_sum", "uses_sum * label", "uses_count * label")
    )
    margin = 2 * sqrt(
        try_divide(toxic_freq * (total_freq - toxic_freq), total_freq) + 1
    )
    weight = ((toxic_freq + 2 - margin) / (total_freq + 4) - toxic_share) / (
        1 - toxic_share
    )
    return when((toxic_doc_freq > 1) & (weight >= _MIN_TERM_WEIGHT), weight).otherwise(
        0.0
    )
