"""The transform job: build the three serving tables from the raw snapshot and location cache.

They are published atomically to ``<folder>/serving``, so readers never see a mix of two runs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stakemap.functions.ordering import ascending
from stakemap.operators.enrich import enrich
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.operators.summaries import country_summary, sector_summary
from stakemap.plans.extract import snapshot_store
from stakemap.plans.location_cache import load_cache
from stakemap.schemas import LOCATION_COLUMNS, REQUIRED_COLUMNS, quoted, require_columns
from stakemap.sources.csv_files import export_csv, replace_csv
from stakemap.sources.scratch import materialize
from stakemap.sources.store import VersionedStore, Version


class ServingTables(NamedTuple):
    """The tables that the dashboard reads."""

    enriched: DataFrame
    sector_summary: DataFrame
    country_summary: DataFrame


def serving_store(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the serving table store. Each version is tagged with its source snapshot."""
    return VersionedStore(spark, f"{folder}/serving")


def csv_folder(folder: str) -> str:
    """Return the path of the latest CSV export for external tools, with one subfolder per table."""
    return f"{folder}/csv"


def run_transform(
    spark: SparkSession, folder: str, deliver_csv: bool = True
) -> ServingTables:
    """Enrich and summarize the stored snapshot. CSV exports overwrite those in ``csv_folder``."""
    snapshot = snapshot_store(spark, folder).latest()
    holdings = require_columns(
        snapshot.read("holdings"), REQUIRED_COLUMNS, "The raw snapshot"
    )
    cache = load_cache(spark, folder)

    version = serving_store(spark, folder).draft(tag=snapshot.name)
    version.write({"enriched": enrich(holdings, cache), "locations": cache})
    version.write(_build_summaries(version.read("enriched")))
    tables = ServingTables(*map(version.commit().read, ServingTables._fields))
    if deliver_csv:
        publish_csv(tables, folder)
    return tables


def publish_csv(tables: ServingTables, folder: str) -> None:
    """Replace all three tables in ``csv_folder`` in a single operation."""
    export_dfs = (tables.enriched, *map(_sorted_by_key, tables[1:]))
    replace_csv(dict(zip(tables._fields, export_dfs)), csv_folder(folder))


def export_summary(summary: DataFrame, folder: str) -> DataFrame:
    """Export one summary as a single sorted CSV file and return the exported rows."""
    materialized_df = materialize(summary)
    export_csv(_sorted_by_key(materialized_df), folder)
    return materialized_df


def load_serving_tables(spark: SparkSession, folder: str) -> ServingTables:
    """Load the three serving tables from the latest committed run."""
    versions = serving_store(spark, folder).since("enriched")
    base, latest = versions[0], versions[-1]
    enriched = base.read("enriched") if latest is base else _apply_patch(base, latest)
    return ServingTables(
        enriched, latest.read("sector_summary"), latest.read("country_summary")
    )


def reenrich(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the serving tables from the cache and return the changed rows.

    The enriched table is not rewritten. The new version stores a patch with the re-enriched rows
    for locations whose cache entries have changed since the last full run.
    """
    store = serving_store(spark, folder)
    versions = store.since("enriched")
    base, latest = versions[0], versions[-1]
    cache = load_cache(spark, folder)
    changed_locations = materialize(
        _find_changed_locations(latest.read("locations"), cache)
    )
    if changed_locations.isEmpty():
        return base.read("enriched").limit(0)

    patched_locations = (
        changed_locations
        if latest is base
        else _find_changed_locations(base.read("locations"), cache)
    )
    holdings = snapshot_store(spark, folder).version(base.tag).read("holdings")
    version = store.draft(tag=base.tag)
    version.write(
        {
            "patch": enrich(
                null_safe_join(
                    holdings, patched_locations, LOCATION_COLUMNS, "left_semi"
                ),
                cache,
            ),
            "patched_locations": patched_locations,
            "locations": cache,
        }
    )
    version.write(_build_summaries(_apply_patch(base, version)))
    return null_safe_join(
        version.commit().read("patch"), changed_locations, LOCATION_COLUMNS, "left_semi"
    )


def _build_summaries(enriched: DataFrame) -> dict[str, DataFrame]:
    return {
        "sector_summary": sector_summary(enriched),
        "country_summary": country_summary(enriched),
    }


def _sorted_by_key(summary: DataFrame) -> DataFrame:
    """Sort by key in a single partition; one row per sector or country fits in one file."""
    return summary.coalesce(1).sortWithinPartitions(*ascending(summary.columns[0]))


def _apply_patch(base: Version, patch: Version) -> DataFrame:
    unchanged_df = null_safe_join(
        base.read("enriched"),
        patch.read("patched_locations"),
        LOCATION_COLUMNS,
        "left_anti",
    )
    return union_by_name([unchanged_df, patch.read("patch")])


def _find_changed_locations(old_cache: DataFrame, new_cache: DataFrame) -> DataFrame:
    signed_rows = union_by_name(
        [old_cache.withColumn("_gain", lit(-1)), new_cache.withColumn("_gain", lit(1))]
    )
    grouped = signed_rows.groupBy(*map(quoted, signed_rows.drop("_gain").columns))
    return (
        grouped.agg(F.sum("_gain").alias("_gain"))
        .where("_gain != 0")
        .select(*LOCATION_COLUMNS)
        .distinct()
    )
