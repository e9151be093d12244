"""Streaming jobs that process geocoder responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from stakemap.functions.values import to_utc_date
from stakemap.operators.geocoding import (
    LOOKUP_BUDGET,
    cache_misses,
    parse_responses,
    find_uncached_locations,
)
from stakemap.operators.joins import union_by_name
from stakemap.operators.ranking import first_by
from stakemap.plans.location_cache import append_to_cache, cache_store, load_cache
from stakemap.schemas import CACHE_COLUMNS
from stakemap.sources.store import VersionedStore
from stakemap.streaming.runner import start


def grow_cache(
    responses: DataFrame, holdings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the first ``ok`` response for each uncached headquarters to the location cache.

    Pending locations are saved on the first run so that micro-batches never scan the holdings.
    """
    spark = responses.sparkSession
    pending_store = VersionedStore(spark, f"{folder}/waiting")
    if pending_store.is_empty():
        pending_store.publish(
            {"waiting": find_uncached_locations(holdings, load_cache(spark, folder))}
        )
    pending_df = pending_store.read("waiting")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        ok_df = parse_responses(batch_df).where("outcome = 'ok'")
        first_ok_df = first_by(ok_df, ["full_location"], ["response_id"])
        new_entries_df = cache_misses(
            first_ok_df.join(pending_df, "full_location"), load_cache(spark, folder)
        )
        append_to_cache(
            new_entries_df.select(*CACHE_COLUMNS, "response_id"), folder, tag
        )

    return start(responses, cache_store(spark, folder), process_batch, every)


def get_usage_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the store for the ``usage`` table, which is fully refreshed by each micro-batch."""
    return VersionedStore(spark, f"{folder}/geocode_usage")


def track_usage(
    responses: DataFrame,
    folder: str,
    budget: int = LOOKUP_BUDGET,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of outcomes and distinct location labels, and flag days over budget.

    Streaming aggregations do not support exact distinct counts, so labels are deduplicated per day
    and unioned in as separate rows.
    """
    dated_df = responses.withColumn("request_date", to_utc_date("requested_at"))
    labels_df = dated_df.select("request_date", "full_location").dropDuplicates()
    outcomes_df = parse_responses(dated_df).select("request_date", "outcome")
    usage_df = (
        union_by_name([outcomes_df, labels_df])
        .groupBy("request_date")
        .agg(
            expr("count_if(outcome = 'ok') AS num_ok"),
            expr("count_if(outcome = 'no_result') AS num_empty"),
            expr("count_if(outcome = 'error') AS num_failed"),
            expr("count_if(outcome != 'error') AS num_charged"),
            expr("count(full_location) AS num_labels"),
        )
        .withColumn("over_budget", col("num_charged") > budget)
    )
    store = get_usage_store(responses.sparkSession, folder)
    return start(
        usage_df,
        store,
        lambda batch_df, tag: store.publish({"usage": batch_df}, tag),
        every,
        "complete",
    )
