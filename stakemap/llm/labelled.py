"""Select and sample labelled texts for classifier training."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from stakemap.llm.batches import sanitize_utf8
from stakemap.sources.scratch import materialize


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ``doc_id`` values held out for evaluation."""
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out rows."""
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct (``text``, ``label``) rows by hash ``key``, within the row and byte limits.

    Only labels 0 and 1 are valid, and a document with both gets 1. Blank texts carry no signal and
    are skipped, as are texts larger than a quarter of ``max_bytes``. Texts are never truncated.
    """
    valid_labels = labels.where(
        "doc_id IS NOT NULL AND try_cast(label AS double) IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(doc_labels), "doc_id")
        .select(sanitize_utf8().alias("text"), "label")
        .distinct()
        .withColumn("key", xxhash64("text", "label"))
    ).where(col("text").rlike(r"\S") & (octet_length("text") <= max_bytes // 4))
    sizes = (
        examples.select("key", octet_length("text"))
        .orderBy("key")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(size for _, size in sizes)
    sampled_keys = [
        key for (key, _), total in zip(sizes, cumulative_bytes) if total <= max_bytes
    ]
    return examples.where(col("key") <= max(sampled_keys, default=0))
