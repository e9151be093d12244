"""Streaming ingestion of holdings files."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from stakemap.operators import deliveries
from stakemap.operators.joins import union_by_name
from stakemap.operators.summaries import country_summary
from stakemap.sources.growing import append, read_appended
from stakemap.sources.scratch import IterationMaterializer, cached
from stakemap.sources.store import VersionedStore
from stakemap.streaming.runner import start


def get_deliveries_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the store for ingested files.

    It holds the append-only ``records``, ``country_summary``, ``refused`` and ``quarantine`` tables.
    """
    return VersionedStore(spark, f"{folder}/arrived_files")


def transform_files(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the valid records and country summary of each accepted file.

    Rejected files go to ``refused`` and malformed records go to ``quarantine``.
    """
    store = get_deliveries_store(files.sparkSession, folder)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with closing(IterationMaterializer(store.spark)) as materializer:
            new_files_df = _deduplicate_files(
                batch_df, materializer.advance(_find_duplicate_ids(batch_df, store))
            )
            with cached(deliveries.parse_holding_files(new_files_df)) as parsed_df:
                valid_df = deliveries.get_valid_records(
                    deliveries.filter_accepted_files(parsed_df)
                )
                tables = {
                    "file_ids": new_files_df.select("file_id"),
                    "records": valid_df,
                    "country_summary": country_summary(valid_df, by=["file_id"]),
                    "refused": deliveries.get_rejected_files(parsed_df),
                    "quarantine": deliveries.get_malformed_records(parsed_df),
                }
                append(store, tables, tag)

    return start(files, store, process_batch, every)


def _find_duplicate_ids(batch_df: DataFrame, store: VersionedStore) -> DataFrame:
    """Return file IDs that are duplicated in the batch or already ingested (``were_seen``).

    Only IDs are compared, to avoid shuffling file contents.
    """
    id_dfs = [batch_df.selectExpr("file_id", "false AS seen")]
    if not store.is_empty():
        in_range = col("file_id").between(
            *batch_df.agg(F.min("file_id"), F.max("file_id")).first()
        )
        id_dfs.append(
            read_appended(store, "file_ids")
            .where(in_range)
            .withColumn("seen", lit(True))
        )
    counts_df = (
        union_by_name(id_dfs)
        .groupBy("file_id")
        .agg(expr("count(1) AS n"), expr("any(seen) AS seen"))
    )
    return counts_df.where("n > 1").selectExpr("file_id", "seen AS were_seen")


def _deduplicate_files(batch_df: DataFrame, duplicate_ids_df: DataFrame) -> DataFrame:
    new_duplicates_df = batch_df.join(
        duplicate_ids_df.where("NOT were_seen"), "file_id", "left_semi"
    )
    return batch_df.join(duplicate_ids_df, "file_id", "left_anti").union(
        new_duplicates_df.dropDuplicates(["file_id"])
    )
