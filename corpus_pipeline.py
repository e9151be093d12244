"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate and tokenize.

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every
stage except the last filters rows and preserves the input schema, so empty input yields empty
output. Texts are never truncated. Only deduplication uses IDs: it keeps one row per ``doc_id``,
including null. The other stages process each row independently, including duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stakemap.llm import decontamination, quality, simhash, tokenization, toxicity
from stakemap.llm.labelled import get_training_labels
from stakemap.llm.stages import run_resumably
from stakemap.session import build_session
from stakemap.sources.scratch import materialize, create_scratch_folder
from stakemap.sources.tables import load_as_stored

TABLES = ("documents", "labels", "benchmark")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression-based quality classifier, scoring nulls as empty."""
    labels = get_training_labels(load_as_stored(spark, sf_dir, "labels"), "quality")
    return quality.fit_quality(docs, labels).keep_good(docs)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    labels = get_training_labels(load_as_stored(spark, sf_dir, "labels"), "toxic")
    return toxicity.fit_toxicity(docs, labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, load_as_stored(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify the round trip. Null text yields null token IDs."""
    return tokenization.encode(docs, tokenization.read_model())


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the tokens of the documents that pass every stage.

    Each stage's output is materialized as Parquet on shared storage and read by the next stage, so
    losing an executor only requires rerunning its in-flight tasks.
    """
    docs = load_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--out", required=True, help="a new folder for the tokens")
    parser.add_argument(
        "--stages", help="a folder that keeps each stage's result, to resume from"
    )
    args, spark = parser.parse_args(), build_session()
    checkpoint_dir = args.stages or create_scratch_folder(spark)
    for stage_name, stage_df in run_resumably(
        spark, STAGES, args.data, TABLES, checkpoint_dir
    ):
        print(f"{stage_name}: {stage_df.count()} documents")
    stage_df.write.parquet(args.out)


if __name__ == "__main__":
    main()
