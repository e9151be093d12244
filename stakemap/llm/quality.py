"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and one on bad texts. A text that resembles the
good ones compresses better with the first. Logistic regression, fitted on examples held out from
both dictionaries, converts the bytes saved per input byte into a probability.

Texts are compressed in full, in chunks of up to 1 KiB, because back-references within a longer text
would outweigh the dictionary. Short texts carry little signal, so their savings are smoothed
towards a prior (the median saving). Null and empty texts get the prior itself. Each score depends
only on the row's text, so scoring needs no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from stakemap.llm.batches import configure_workers, text_bytes
from stakemap.llm.labelled import sample_labelled_texts
from stakemap.operators.joins import create_single_row_df
from stakemap.sources.scratch import ensure_parallelism

THRESHOLD = 0.7
SAMPLE_ROWS = 8000
SAMPLE_BYTES = 24 * 2**20

_CHUNK_BYTES = 1024
_DICTIONARY_BYTES = 110 * 1024
_COMPRESSION_LEVEL = 3
_PRIOR_SAVING_WEIGHT = 128
_SLOPE_PENALTY = 0.01
_SENTENCE_END = re.compile(rb"(?<=\n)|(?<=\. )")


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, with logistic regression coefficients.

    Without dictionaries, every text scores 1.
    """

    dictionaries: tuple[bytes, ...] = ()
    usual_saving: float = 0.0
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a saved model."""
        dictionaries, *params = spark.read.parquet(folder).first()
        return cls(tuple(map(bytes, dictionaries)), *params)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as a single-row Parquet table."""
        values = vars(self) | {
            "dictionaries": lit([*self.dictionaries]).cast("array<binary>")
        }
        model_df = create_single_row_df(
            spark, *(lit(value).alias(name) for name, value in values.items())
        )
        model_df.write.parquet(folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is good."""
        configure_workers(docs.sparkSession)
        return ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", self._score().alias("score")
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        configure_workers(docs.sparkSession)
        return docs.where(self._score() >= threshold)

    def savings(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return each text's smoothed per-byte saving with the good dictionary over the bad one."""
        bytes_saved, sizes = _compute_compression_savings(self.dictionaries, texts)
        return (bytes_saved + _PRIOR_SAVING_WEIGHT * self.usual_saving) / (
            sizes + _PRIOR_SAVING_WEIGHT
        )

    def _score(self) -> Column:
        @arrow_udf("double")
        def compute_scores(texts: pa.Array) -> pa.Array:
            savings = self.savings(text.as_py() for text in texts)
            return pa.array(_logistic(self.intercept + self.slope * savings))

        return compute_scores(text_bytes()) if self.dictionaries else lit(1.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train a quality model on ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

    At most ``sample_rows`` texts and ``sample_bytes`` bytes are used. If either class has fewer
    than two texts, training is skipped and the model accepts everything.
    """
    sample = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    rows = sorted(sample.select("key", "label", text_bytes()).collect())
    texts_by_label = [
        [bytes(text) for _, label, text in rows if label == target_label]
        for target_label in (0, 1)
    ]
    if min(map(len, texts_by_label)) < 2:
        return QualityModel()

    dictionaries = tuple(
        map(
            _train_dictionary,
            _remove_boilerplate([texts[::2] for texts in texts_by_label]),
        )
    )
    bad_texts, good_texts = (texts[1::2] for texts in texts_by_label)
    bytes_saved, sizes = _compute_compression_savings(
        dictionaries, bad_texts + good_texts
    )
    model = QualityModel(
        dictionaries, usual_saving=float(np.median(bytes_saved / sizes))
    )
    is_good = np.repeat([0, 1], [len(bad_texts), len(good_texts)])
    intercept, slope = _fit_logistic_regression(
        model.savings(bad_texts + good_texts), is_good
    )
    return replace(model, intercept=intercept, slope=slope)


def _pieces(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _remove_boilerplate(corpora: list[list[bytes]]) -> list[list[bytes]]:
    """Drop sentences that occur in multiple texts, unless that would leave a text empty.

    Otherwise, a licence line in only one dictionary would dominate the score of any text with it.
    """
    split_corpora = [[_SENTENCE_END.split(text) for text in texts] for texts in corpora]
    doc_freq = Counter(
        sentence
        for texts in split_corpora
        for sentences in texts
        for sentence in set(sentences)
    )

    def join_unique_sentences(sentences: list[bytes]) -> bytes:
        return b"".join(
            sentence for sentence in sentences if doc_freq[sentence] == 1
        ) or b"".join(sentences)

    return [list(map(join_unique_sentences, texts)) for texts in split_corpora]


def _train_dictionary(texts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to raw content if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(chunks)
    return dictionary.as_bytes()


def _compute_compression_savings(
    dictionaries: tuple[bytes, ...], texts: Iterable[bytes]
) -> np.ndarray:
    """Return a 2 x N array: bytes saved by the good dictionary over the bad, and text sizes."""
    bad_compressor, good_compressor = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    )

    def count_bytes_saved(chunk: bytes) -> int:
        return len(bad_compressor.compress(chunk)) - len(
            good_compressor.compress(chunk)
        )

    return np.reshape(
        [(sum(map(count_bytes_saved, _pieces(text))), len(text)) for text in texts],
        (-1, 2),
    ).T


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    savings: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope using Newton's method.

    L2 regularisation keeps the slope finite when the classes are perfectly separable.
    """
    mean = savings.mean()
    scale = max(savings.std(), 1e-9)
    features = np.column_stack([np.ones(len(savings)), (savings - mean) / scale])
    weights = np.zeros(2)
    penalty = np.diag([1e-9, _SLOPE_PENALTY])
    for _ in range(100):
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - labels) + penalty @ weights
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + penalty, gradient
        )
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0] - weights[1] * mean / scale), float(weights[1] / scale)
