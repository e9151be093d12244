"""Streaming jobs that process raw holding updates.

Updates and their duplicates can arrive arbitrarily late, so these jobs use no watermark, which
would drop late rows and evict deduplication state.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stakemap.operators import prices
from stakemap.operators.changes import (
    filter_invalid_updates,
    is_late,
    filter_valid_updates,
)
from stakemap.operators.cleaning import clean
from stakemap.operators.enrich import enrich
from stakemap.operators.live_reports import LiveReport
from stakemap.plans.current_holdings import CurrentHoldings
from stakemap.sources.growing import IncrementalTable
from stakemap.sources.store import VersionedStore
from stakemap.streaming.runner import append_batches, start


def get_enriched_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the store for the append-only ``enriched`` and ``quarantine`` tables."""
    return VersionedStore(spark, f"{folder}/enriched_updates")


def enrich_updates(
    updates: DataFrame, cache: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated upserts, enriched with derived measures and cached coordinates."""
    store = get_enriched_store(updates.sparkSession, folder)

    def build_tables(batch_df: DataFrame) -> dict[IncrementalTable, DataFrame]:
        upserts_df = (
            filter_valid_updates(clean(batch_df))
            .where("op = 'upsert'")
            .drop("op", "received_at")
        )
        return {
            IncrementalTable(store, "enriched"): enrich(upserts_df, cache),
            IncrementalTable(store, "quarantine"): filter_invalid_updates(batch_df),
        }

    return append_batches(
        updates.dropDuplicates(["update_id"]), store, build_tables, every
    )


def merge_updates(
    updates: DataFrame,
    table: CurrentHoldings,
    reports: Sequence[LiveReport] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge updates into the current holdings, publishing any reports with each micro-batch."""
    return start(updates, table.store, partial(table.merge, reports=reports), every)


def get_prices_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the store for daily prices and the append-only ``late`` table."""
    return VersionedStore(spark, f"{folder}/daily_prices")


def _get_daily_prices_table(store: VersionedStore) -> IncrementalTable:
    """Return the price bars table, partitioned by date so that unchanged days are not rewritten."""
    return IncrementalTable(store, "bars", prices.merge_bars, col("price_date"))


def daily_prices(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily prices per company, routing updates more than a day late to ``late``."""
    store = get_prices_store(updates.sparkSession, folder)

    def build_tables(batch_df: DataFrame) -> dict[IncrementalTable, DataFrame]:
        bars_df = prices.to_price_bars(batch_df.where(~is_late()))
        return {
            _get_daily_prices_table(store): bars_df,
            IncrementalTable(store, "late"): batch_df.where(is_late()),
        }

    priced_df = prices.filter_priced_updates(clean(updates)).dropDuplicates(
        ["update_id"]
    )
    return append_batches(priced_df, store, build_tables, every)


def load_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return open, high, low and close (OHLC) prices per symbol and day as of the latest batch."""
    return prices.finalize_bars(
        _get_daily_prices_table(get_prices_store(spark, folder)).read()
    )
