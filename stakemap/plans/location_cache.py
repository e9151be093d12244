"""Jobs that maintain the location cache in ``<folder>/locations``.

Each job publishes the full cache as ``locations`` along with its report tables, and returns the
new version. Readers see the previous version until the write is committed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stakemap.operators import cache_upkeep, geocoding
from stakemap.operators.cities import city_marketcaps
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.operators.repeated_runs import schedule_runs
from stakemap.schemas import (
    CACHE_COLUMNS,
    LOCATION_COLUMNS,
    TABLE_SCHEMAS,
    quoted,
    require_columns,
)
from stakemap.sources.csv_files import read_locations_csv, replace_csv
from stakemap.sources.scratch import materialize
from stakemap.sources.store import VersionedStore, Version, read_versions

MAX_APPENDS = 32


def cache_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the versioned store for the location cache."""
    return VersionedStore(spark, f"{folder}/locations")


def load_cache(
    spark: SparkSession, folder: str, with_response_id: bool = False
) -> DataFrame:
    """Load the latest cache snapshot plus any later streaming appends. The cache must exist."""
    snapshot, *append_versions = cache_store(spark, folder).since("locations")
    cache = require_columns(
        snapshot.read("locations"), CACHE_COLUMNS, "The location cache"
    )
    if append_versions:
        cache = union_by_name([cache, read_versions(append_versions, "added")])
    return cache if with_response_id else cache.drop("response_id")


def load_cache_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cache, or return an empty one if none exists. An unreadable cache still raises."""
    if cache_store(spark, folder).is_empty():
        return spark.createDataFrame([], TABLE_SCHEMAS["location_cache"]).limit(0)
    return load_cache(spark, folder)


def save_cache(cache: DataFrame, folder: str, **reports: DataFrame) -> Version:
    """Publish ``cache`` as a new full snapshot."""
    require_columns(cache, CACHE_COLUMNS, "The location cache")
    return cache_store(cache.sparkSession, folder).publish(
        {"locations": cache, **reports}
    )


def export_cache(spark: SparkSession, folder: str, path: str) -> None:
    """Export the full cache as CSV for manual editing, overwriting any previous export."""
    replace_csv(load_cache(spark, folder), path)


def import_cache(spark: SparkSession, path: str, folder: str) -> Version:
    """Replace the cache with a CSV file or a folder of CSV files. Columns are matched by name."""
    locations = read_locations_csv(spark, path)
    extra_columns = map(quoted, locations.drop(*CACHE_COLUMNS).columns)
    return save_cache(locations.select(*CACHE_COLUMNS, *extra_columns), folder)


def append_to_cache(rows: DataFrame, folder: str, tag: str = "") -> Version:
    """Append rows to the cache, periodically compacting to a full snapshot to keep reads cheap."""
    spark = rows.sparkSession
    store = cache_store(spark, folder)
    tables = {"added": rows}
    if len(store.since("locations")) > MAX_APPENDS:
        tables["locations"] = union_by_name(
            [load_cache(spark, folder, with_response_id=True), rows]
        )
    return store.publish(tables, tag)


def refresh_cache(
    cities: DataFrame,
    answers: DataFrame,
    folder: str,
    budget: int | None = geocoding.LOOKUP_BUDGET,
    statuses: Mapping[str, str] = geocoding.STATUS_COUNTS,
) -> Version:
    """Look up uncached cities by descending market cap until the budget is exhausted.

    Also publishes each city's status as ``lookups`` and the status counts as ``report``.
    """
    cache = load_cache_or_empty(cities.sparkSession, folder)
    candidates = (
        geocoding.with_lookup_labels(cities)
        .groupBy(*LOCATION_COLUMNS, "full_location")
        .agg(F.max("total_marketcap").alias("total_marketcap"))
    )
    queue = geocoding.build_lookup_queue(candidates, cache, answers)
    lookups = materialize(geocoding.apply_budget(queue, budget))
    return save_cache(
        geocoding.append_locations(cache, lookups),
        folder,
        lookups=lookups.select(
            "rank_no", *LOCATION_COLUMNS, "total_marketcap", "status"
        ),
        report=geocoding.build_run_report(lookups, cache, statuses=statuses),
    )


def backfill_cache(holdings: DataFrame, answers: DataFrame, folder: str) -> Version:
    """Look up all uncached locations in one run. Also publishes ``added`` and ``unresolved``."""
    cache = load_cache_or_empty(holdings.sparkSession, folder)
    lookups = materialize(
        geocoding.resolve_locations(
            geocoding.find_uncached_locations(holdings, cache), answers
        )
    )
    return save_cache(
        geocoding.append_locations(cache, lookups),
        folder,
        added=geocoding.build_cache_rows(lookups),
        unresolved=lookups.where("status != 'ok'").select(
            *LOCATION_COLUMNS, "full_location", "status"
        ),
    )


def add_new_locations(holdings: DataFrame, answers: DataFrame, folder: str) -> Version:
    """Backfill only locations with no cache row at all, so joins do not duplicate holdings."""
    cache = load_cache_or_empty(holdings.sparkSession, folder)
    holding_keys, cache_keys = (
        df.select(*LOCATION_COLUMNS).distinct() for df in (holdings, cache)
    )
    return backfill_cache(
        null_safe_join(holding_keys, cache_keys, LOCATION_COLUMNS, "left_anti"),
        answers,
        folder,
    )


def refresh_until_converged(
    holdings: DataFrame,
    answers: DataFrame,
    folder: str,
    budget: int = geocoding.LOOKUP_BUDGET,
) -> Version:
    """Simulate daily refreshes over all cities until a run adds no rows, then save the cache.

    Also publishes the ``added`` rows with their ``run_no``, and a ``report``.
    """
    cache = load_cache_or_empty(holdings.sparkSession, folder)
    misses = geocoding.cache_misses(city_marketcaps(holdings), cache)
    lookups = materialize(geocoding.resolve_locations(misses, answers))
    added = schedule_runs(lookups, budget)
    num_unresolved = (
        lookups.join(added, "full_location", "left_anti").agg(count("*")).scalar()
    )
    report = added.selectExpr(
        "nvl(max(run_no), 0) + 1 AS num_runs", "count(1) AS num_added"
    )
    return save_cache(
        union_by_name([cache, added.drop("run_no")]),
        folder,
        added=added,
        report=report.withColumn("num_unresolved", num_unresolved),
    )


def repair_cache(answers: DataFrame, folder: str) -> Version:
    """Compact the cache to one valid row per location. Also publishes the ``repairs`` table."""
    spark = answers.sparkSession
    repairs = cache_upkeep.repair_cache(load_cache(spark, folder), answers)
    version = cache_store(spark, folder).draft()
    version.write({"repairs": repairs})
    valid_locations = version.read("repairs").where("repair != 'removed'")
    version.write({"locations": valid_locations.select(*CACHE_COLUMNS)})
    return version.commit()
