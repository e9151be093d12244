"""Jobs that publish validated and curated holdings tables."""

from pyspark.sql import DataFrame

from stakemap.operators import explore, history, quality
from stakemap.operators.enrich import add_derived_measures
from stakemap.sources.scratch import cached
from stakemap.sources.store import VersionedStore, Version


def validate_holdings(raw_df: DataFrame, folder: str) -> Version:
    """Validate raw holdings and publish ``sound`` and ``quarantine`` to ``<folder>/validated``."""
    store = VersionedStore(raw_df.sparkSession, f"{folder}/validated")
    with cached(quality.apply_validation_rules(raw_df)) as validated_df:
        return store.publish(quality.split_by_validity(validated_df))


def dedupe_holdings(holdings: DataFrame, folder: str) -> Version:
    """Deduplicate holdings and publish ``kept`` and ``set_aside`` to ``<folder>/deduped``."""
    store = VersionedStore(holdings.sparkSession, f"{folder}/deduped")
    with cached(quality.mark_duplicates(holdings)) as marked_df:
        return store.publish(quality.split_duplicates(marked_df))


def publish_profiles(holdings: DataFrame, folder: str) -> DataFrame:
    """Publish company profiles to ``<folder>/profiles``.

    Each file is sorted by symbol and sector to enable data skipping on lookups.
    """
    profiles_df = explore.company_profiles(add_derived_measures(holdings))
    store = VersionedStore(holdings.sparkSession, f"{folder}/profiles")
    version = store.publish(
        {"profiles": profiles_df.sortWithinPartitions("symbol", "sector")}
    )
    return version.read("profiles")


def publish_history(
    holdings: DataFrame, updates_df: DataFrame, folder: str
) -> DataFrame:
    """Publish each company's classification and headquarters history to ``<folder>/history``."""
    store = VersionedStore(holdings.sparkSession, f"{folder}/history")
    return store.publish(
        {"history": history.company_history(holdings, updates_df)}
    ).read("history")
