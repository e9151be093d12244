"""CLI for the corpus operators. Each job reads Parquet tables and writes to a new directory."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from stakemap.llm import (
    decontamination,
    embedding_dedup,
    resharding,
    revisits,
    simhash,
    tokenization,
    tool_calls,
    url_lists,
    warc,
)
from stakemap.llm.labelled import get_training_labels
from stakemap.llm.quality import fit_quality
from stakemap.llm.shards import Shards
from stakemap.llm.toxicity import fit_toxicity
from stakemap.session import build_session
from stakemap.sources.folders import Folder


def filter_quality(spark: SparkSession, documents: str, labels: str, out: str) -> None:
    """Train a quality classifier on the labels and keep the documents it accepts."""
    docs = spark.read.parquet(documents)
    labels_df = spark.read.parquet(labels)
    fit_quality(docs, get_training_labels(labels_df, "quality")).keep_good(
        docs
    ).write.parquet(out)


def filter_toxicity(spark: SparkSession, documents: str, labels: str, out: str) -> None:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    docs = spark.read.parquet(documents)
    labels_df = spark.read.parquet(labels)
    fit_toxicity(docs, get_training_labels(labels_df, "toxic")).drop_toxic(
        docs
    ).write.parquet(out)


def filter_urls(spark: SparkSession, captures: str, entries: str, out: str) -> None:
    """Drop captures whose URL was blocklisted at fetch time."""
    url_lists.drop_blocked(*map(spark.read.parquet, (captures, entries))).write.parquet(
        out
    )


def dedup_texts(
    spark: SparkSession,
    documents: str,
    out: str,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Deduplicate with SimHash, keeping one document per near-duplicate group."""
    docs = spark.read.parquet(documents)
    simhash.drop_near_duplicates(docs, max_distance=max_distance).write.parquet(out)


def dedup_embeddings(
    spark: SparkSession,
    embeddings: str,
    out: str,
    threshold: float = embedding_dedup.THRESHOLD,
) -> None:
    """Group embeddings by cosine similarity and report the measured recall."""
    result = embedding_dedup.find_near_duplicates(
        spark.read.parquet(embeddings), threshold
    )
    result.groups.write.parquet(out)
    recall = "not measured" if result.recall is None else f"{result.recall:.3f}"
    print(f"Recall {recall} with {result.probes} cells visited per vector")
    print(f"{result.linked_queries} sampled vectors had links for the index to find")


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    out: str,
    window: int = decontamination.WINDOW,
) -> None:
    """Drop documents that contain benchmark text."""
    docs = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    decontamination.remove_contaminated(docs, benchmark_df, window).write.parquet(out)


def encode(spark: SparkSession, documents: str, out: str, model: str = "") -> None:
    """Encode text as token IDs using a SentencePiece model."""
    docs = spark.read.parquet(documents)
    tokenization.encode(docs, tokenization.read_model(model)).write.parquet(out)


def decode(spark: SparkSession, tokens: str, out: str, model: str = "") -> None:
    """Decode token IDs to text using a SentencePiece model."""
    tokens_df = spark.read.parquet(tokens)
    tokenization.decode(tokens_df, tokenization.read_model(model)).write.parquet(out)


def link_tools(spark: SparkSession, messages: str, tools: str, out: str) -> None:
    """Order tool calls and validate them against the tool schemas in a JSON file."""
    schemas = json.loads(Path(tools).read_text(encoding="utf-8"))
    tool_calls.link_tool_calls(spark.read.parquet(messages), schemas).write.parquet(out)


def archive(spark: SparkSession, pages: str, out: str) -> None:
    """Write pages as WARC files with deduplicated payloads."""
    warc.write_archives(
        revisits.deduplicate(warc.build_response_records(spark.read.parquet(pages))),
        out,
    )


def dedup_archives(spark: SparkSession, archives: str, out: str) -> None:
    """Rewrite WARC files with deduplicated payloads."""
    revisits.deduplicate_archives(spark, archives, out)


def reshard(spark: SparkSession, documents: str, out: str, shards: int) -> None:
    """Reshard a table's files or a previous run's output into equal-sized shards."""
    has_manifest = Folder(spark, documents).has("manifest")
    source_shards = (Shards.load if has_manifest else Shards.of_files)(spark, documents)
    resharding.reshard(
        source_shards, resharding.even_capacities(source_shards, shards), out
    )


_JOBS = (
    filter_quality,
    filter_toxicity,
    filter_urls,
    dedup_texts,
    dedup_embeddings,
    decontaminate,
    encode,
    decode,
    link_tools,
    archive,
    dedup_archives,
    reshard,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, deriving its CLI options from its function signature."""
    parser = argparse.ArgumentParser(prog="stakemap.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                default=parameter.default,
                required=parameter.default is parameter.empty,
            )
    options = vars(parser.parse_args(argv))
    options.pop("job")(build_session(), **options)
