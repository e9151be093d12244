"""Shared streaming helpers for reading file sources and writing output exactly once."""

import logging
from collections.abc import Callable, Mapping
from contextlib import closing
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stakemap.schemas import TABLE_SCHEMAS
from stakemap.sources.growing import IncrementalTable, append_and_commit
from stakemap.sources.scratch import IterationMaterializer
from stakemap.sources.store import VersionedStore

_log = logging.getLogger(__name__)


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start(
    stream_df: DataFrame,
    store: VersionedStore,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that publishes each micro-batch exactly once.

    ``process_batch`` must publish the batch to the store under the tag it receives. If Spark
    replays an already committed batch after a restart, that batch is skipped.

    By default the query processes all available data and stops. Set ``trigger_interval``, for
    example to ``"1 minute"``, to keep it running.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if store.has_tag(tag):
            _log.info("Skipping %s, which %s already has", tag, store.path)
            # The batch must still be consumed so that stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, tag)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_batches(
    stream_df: DataFrame,
    store: VersionedStore,
    build_tables: Callable[[DataFrame], Mapping[IncrementalTable, DataFrame]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Atomically append to multiple tables per micro-batch, computing each batch only once.

    Spark disables adaptive query execution in stateful streams, so joins there get no skew
    handling. The batch is therefore materialized and read back through the store's own session.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with closing(IterationMaterializer(store.spark)) as materializer:
            append_and_commit(
                store.draft(tag), build_tables(materializer.advance(batch_df))
            )

    return start(stream_df, store, process_batch, trigger_interval)


def replay(
    df: DataFrame,
    order_col: str,
    input_dir: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Backfill by replaying a stored table through a streaming job.

    Rows are written to ``input_dir`` in chunks, split by ranges of the numeric column
    ``order_col``. The job stops after each chunk and resumes from its checkpoint for the next.
    """
    bounds = df.approxQuantile(
        order_col, [i / num_chunks for i in range(1, num_chunks)], 0.01
    )
    reader = df.sparkSession.readStream.schema(df.schema)
    for low, high in pairwise([None, *sorted({int(bound) for bound in bounds}), None]):
        chunk_df = df if low is None else df.where(col(order_col) > low)
        chunk_df = chunk_df if high is None else chunk_df.where(col(order_col) <= high)
        chunk_df.write.mode("append").parquet(input_dir)
        job(reader.parquet(input_dir)).awaitTermination()
