"""Queries that apply the corpus operators to a data folder, returning one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
)

from stakemap.llm import (
    decontamination,
    quality,
    resharding,
    revisits,
    simhash,
    tokenization,
    toxicity,
    warc,
)
from stakemap.llm.batches import text_bytes
from stakemap.llm.embedding_dedup import find_near_duplicates
from stakemap.llm.labelled import is_held_out, get_training_labels
from stakemap.llm.shards import Shards, row_size
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load_as_stored

SHARD_COUNT = 8

BENCHMARK_OVERLAP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM items WHERE len(words) > 0
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), doc_suffixes AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM doc_words
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS passage
    FROM doc_suffixes, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
          FROM doc_windows JOIN item_windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs, benchmark = (
        load_as_stored(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_sort(array_distinct("matches.item_id"))
    return decontamination.find_matches(docs, benchmark).select(
        "doc_id",
        "n_words",
        decontamination.count_matched_words().alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs, labels = (
        load_as_stored(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality(docs, get_training_labels(labels, "quality"))
    return _with_prediction(model.score(docs), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs, labels = (
        load_as_stored(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, get_training_labels(labels, "toxic"))
    return _with_prediction(model.score(docs), toxicity.THRESHOLD)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into eight equal-sized shards and return each document's location."""
    old_shards = Shards.of_files(spark, f"{data_dir}/documents.parquet")
    capacities = resharding.even_capacities(old_shards, SHARD_COUNT)
    new_shards = resharding.reshard(
        old_shards, capacities, create_scratch_folder(spark)
    )
    return new_shards.read().select(
        "doc_id",
        row_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(digits, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5) & 31)
    ]), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicated by payload, and read back their metadata."""
    folder = f"{create_scratch_folder(spark)}/archives"
    records = warc.build_response_records(load_as_stored(spark, data_dir, "pages"))
    warc.write_archives(revisits.deduplicate(records), folder)
    return revisits.resolve_revisits(warc.read_headers(spark, folder)).selectExpr(
        "page_id",
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    docs = load_as_stored(spark, data_dir, "documents")
    return tokenization.encode(docs, tokenization.read_model())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        load_as_stored(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return find_near_duplicates(load_as_stored(spark, data_dir, "embeddings")).groups
