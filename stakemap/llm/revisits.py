"""Deduplicate crawl payloads and resolve WARC revisit records to their original responses.

Only headers are shuffled by digest, and they are aggregated before the join, so skew is not a
problem even if a third of all pages share a payload. Payloads are joined only to the replaced
record ids, which Spark broadcasts if they are small enough.

Among responses with the same payload, the original is the one with the largest ``page_id``, then
the latest date, then the largest record id; nulls sort lowest. Duplicate rows of a record are all
treated alike. A revisit whose digest matches no response is left unchanged and resolves to nulls.
Columns outside the record schema are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from stakemap.llm.warc import (
    RECORD_SCHEMA,
    to_headers,
    read_archives,
    read_headers,
    make_record_id,
    write_archives,
)
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.sources.scratch import materialize


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers joined to the ``original`` response for their payload digest.

    ``original`` is a struct of ``page_id``, ``date``, ``record_id``, ``url`` and ``payload_bytes``.
    The input may contain full records or headers only.
    """
    headers = materialize(to_headers(records))
    originals = (
        headers.where("record_type = 'response' AND payload_digest IS NOT NULL")
        .groupBy("payload_digest")
        .agg(
            expr(
                "max(struct(page_id, date, record_id, url, payload_bytes)) AS original"
            )
        )
    )
    return null_safe_join(
        headers.drop("payload_bytes"), originals, ["payload_digest"], "left"
    )


def deduplicate(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Replace each duplicate response with a revisit of the original, under a new record id.

    Payloads under ``min_payload_bytes`` are cheaper to store than to reference, so they remain
    responses. Existing revisits are also updated to reference the original.
    """
    return _replace_duplicates_with_revisits(
        records, resolve_revisits(records), min_payload_bytes
    )


def deduplicate_archives(
    spark: SparkSession, source_path: str, folder: str, min_payload_bytes: int = 0
) -> None:
    """Copy archived responses and revisits to a new folder, deduplicating by payload."""
    records = read_archives(spark, source_path)
    resolved_headers = resolve_revisits(read_headers(spark, source_path))
    write_archives(
        _replace_duplicates_with_revisits(records, resolved_headers, min_payload_bytes),
        folder,
    )


def _replace_duplicates_with_revisits(
    records: DataFrame, resolved_headers: DataFrame, min_payload_bytes: int
) -> DataFrame:
    is_duplicate = expr(f"""record_type = 'response'
        AND NOT record_id <=> original.record_id
        AND original.payload_bytes >= {min_payload_bytes:d}""")
    is_resolved_revisit = expr("record_type = 'revisit' AND original IS NOT NULL")
    replaced_headers = materialize(
        resolved_headers.where(is_duplicate | is_resolved_revisit)
    )
    revisits = replaced_headers.withColumns(
        {
            "record_type": lit("revisit"),
            "record_id": when(is_duplicate, make_record_id("record_id")).otherwise(
                col("record_id")
            ),
            "refers_to_id": col("original.record_id"),
            "refers_to_url": col("original.url"),
            "refers_to_date": col("original.date"),
        }
    )
    join_keys = ["record_id", "record_type", "payload_digest"]
    replaced_keys = replaced_headers.select(
        *join_keys, lit(True).alias("is_replaced")
    ).distinct()
    # Avoid an anti join: Spark would push it below the digest projection and recompute it per join key.
    flagged_records = null_safe_join(
        records.select(*RECORD_SCHEMA.names), replaced_keys, join_keys, "left"
    )
    return union_by_name(
        [flagged_records.where("is_replaced IS NULL"), revisits]
    ).select(*RECORD_SCHEMA.names)
