"""The extract job: snapshot the holdings file and geocode its largest headquarters cities."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import geocoding
from stakemap.operators.cities import TOP_CITIES, top_cities
from stakemap.operators.cleaning import coerce_numbers
from stakemap.operators.snapshots import diff_snapshots
from stakemap.plans.location_cache import load_cache_or_empty, refresh_cache
from stakemap.plans.remote_lookups import Quota, fetch_geocodes
from stakemap.schemas import LOCATION_COLUMNS, require_columns
from stakemap.sources.csv_files import read_holdings_csv
from stakemap.sources.scratch import materialize
from stakemap.sources.services import Service
from stakemap.sources.store import VersionedStore, Version


def snapshot_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the raw snapshot store. Each version contains a ``holdings`` table."""
    return VersionedStore(spark, f"{folder}/raw")


def store_snapshot(holdings: DataFrame, folder: str) -> DataFrame:
    """Publish the holdings as the raw snapshot, without validation, and read them back."""
    store = snapshot_store(holdings.sparkSession, folder)
    return store.publish({"holdings": holdings}).read("holdings")


def snapshot_csv(
    spark: SparkSession, source: str, folder: str, **csv_options
) -> DataFrame:
    """Snapshot a holdings CSV as Parquet, giving downstream stages splittable, columnar input."""
    return store_snapshot(read_holdings_csv(spark, source, **csv_options), folder)


def compare_with_snapshot(
    spark: SparkSession, source: str, folder: str, **csv_options
) -> DataFrame:
    """Diff a new holdings CSV against the snapshot and publish to ``<folder>/snapshot_changes``.

    The snapshot is not modified, so a delivery can be reviewed before it is extracted.
    """
    new_holdings = require_columns(
        read_holdings_csv(spark, source, **csv_options), ["symbol"], "The file"
    )
    changes = diff_snapshots(
        snapshot_store(spark, folder).read("holdings"), new_holdings
    )
    return (
        VersionedStore(spark, f"{folder}/snapshot_changes")
        .publish({"changes": changes})
        .read("changes")
    )


def run_extract(
    spark: SparkSession,
    source: str,
    folder: str,
    geocoder: DataFrame | Service,
    cities: int | None = TOP_CITIES,
    budget: int | None = geocoding.LOOKUP_BUDGET,
    **csv_options,
) -> Version:
    """Snapshot the CSV at ``source`` and add its largest cities to the location cache.

    ``geocoder`` is a table of stored responses or a live service, in which case ``budget`` is a
    daily quota. Returns the new cache version, with the tables ``locations``, ``lookups`` (the
    top cities) and ``report``.
    """
    snapshot = snapshot_csv(spark, source, folder, **csv_options)
    require_columns(snapshot, (*LOCATION_COLUMNS, "marketcap"), "The holdings file")
    ranked_cities = top_cities(coerce_numbers(snapshot), cities)
    lookup_cities = materialize(geocoding.with_lookup_labels(ranked_cities))
    if isinstance(geocoder, DataFrame):
        results = geocoding.get_latest_results(
            geocoder.join(lookup_cities, "full_location", "left_semi")
        )
        return refresh_cache(lookup_cities, results, folder, budget)
    results = _fetch_geocode_results(lookup_cities, geocoder, folder, Quota(budget))
    return refresh_cache(
        lookup_cities, results, folder, None, geocoding.LIVE_STATUS_COUNTS
    )


def _fetch_geocode_results(
    cities: DataFrame, service: Service, folder: str, quota: Quota
) -> DataFrame:
    """Geocode each uncached city, marking those that exceed the quota as ``deferred``."""
    misses = geocoding.cache_misses(
        cities, load_cache_or_empty(cities.sparkSession, folder)
    )
    results = geocoding.get_latest_parsed_results(
        fetch_geocodes(misses, service, folder, quota)
    )
    lookup_keys = misses.select("full_location").distinct()
    return lookup_keys.join(results, "full_location", "left").fillna(
        {"outcome": "deferred"}
    )
