"""Jobs that process delivered holdings files, treating each file as a separate portfolio."""

from pyspark.sql import DataFrame

from stakemap.operators import deliveries
from stakemap.operators.enrich import enrich
from stakemap.operators.summaries import country_summary, sector_summary
from stakemap.sources.growing import append, read_appended
from stakemap.sources.scratch import cached, ensure_parallelism
from stakemap.sources.store import VersionedStore, Version


def ingest_files(files: DataFrame, folder: str) -> VersionedStore:
    """Incrementally ingest files into ``<folder>/ingested``, skipping those already loaded.

    Appends valid records to ``records``, malformed records to ``quarantine``, and the audit
    results for each loaded file to ``files``.
    """
    store = VersionedStore(files.sparkSession, f"{folder}/ingested")
    files = ensure_parallelism(files)
    if not store.is_empty():
        files = files.join(read_appended(store, "files"), "file_id", "left_anti")
    with cached(deliveries.parse_holding_files(files)) as parsed:
        tables = {
            "records": deliveries.get_valid_records(parsed),
            "quarantine": deliveries.get_malformed_records(parsed),
            "files": deliveries.audit_files(parsed),
        }
        append(store, tables)
    return store


def transform_files(files: DataFrame, cache: DataFrame, folder: str) -> Version:
    """Enrich and summarize each file that has the required columns into ``<folder>/per_file``.

    Publishes ``enriched``, ``sector_summary`` and ``country_summary``, each with ``file_id``.
    Rejected files go to ``refused`` and malformed records to ``quarantine``.
    """
    version = VersionedStore(files.sparkSession, f"{folder}/per_file").draft()
    with cached(deliveries.parse_holding_files(ensure_parallelism(files))) as parsed:
        version.write(
            {
                "enriched": enrich(
                    deliveries.get_valid_records(
                        deliveries.filter_accepted_files(parsed)
                    ),
                    cache,
                ),
                "refused": deliveries.get_rejected_files(parsed),
                "quarantine": deliveries.get_malformed_records(parsed),
            }
        )
    enriched = version.read("enriched")
    version.write(
        {
            "sector_summary": sector_summary(enriched, by=["file_id"]),
            "country_summary": country_summary(enriched, by=["file_id"]),
        }
    )
    return version.commit()
