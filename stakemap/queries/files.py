"""Queries that read and write holdings files and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators.cleaning import coerce_numbers
from stakemap.operators.deliveries import (
    audit_files,
    infer_file_column_types,
    parse_holding_files,
)
from stakemap.operators.enrich import enrich
from stakemap.operators.joins import union_by_name
from stakemap.plans.deliveries import ingest_files, transform_files
from stakemap.plans.extract import snapshot_csv
from stakemap.plans.location_cache import (
    export_cache,
    import_cache,
    load_cache,
    load_cache_or_empty,
)
from stakemap.plans.transform import load_serving_tables, run_transform
from stakemap.queries.staging import (
    create_extracted_folder,
    create_folder_with_cache,
    stage_table_as_csv,
)
from stakemap.queries.views import build_query_sql
from stakemap.sources import csv_files
from stakemap.sources.growing import read_appended
from stakemap.sources.scratch import create_scratch_folder, ensure_parallelism
from stakemap.sources.tables import load


def snapshot_raw_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the raw holdings CSV, converting null markers to null and preserving other text."""
    return snapshot_csv(
        spark,
        stage_table_as_csv(spark, data_dir, "holdings"),
        create_scratch_folder(spark),
    )


SNAPSHOT_RAW_HOLDINGS_SQL = build_query_sql("SELECT * FROM blanked")


def ingest_holding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid records from all delivered files into one typed table."""
    store = ingest_files(
        load(spark, data_dir, "holding_files"), create_scratch_folder(spark)
    )
    return read_appended(store, "records")


def transform_holding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sector summary for each delivered file that has the required columns."""
    files = load(spark, data_dir, "holding_files")
    cache = load(spark, data_dir, "location_cache")
    return transform_files(files, cache, create_scratch_folder(spark)).read(
        "sector_summary"
    )


def holding_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's record count, errors, missing columns and usability."""
    return audit_files(
        parse_holding_files(ensure_parallelism(load(spark, data_dir, "holding_files")))
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and value ranges for each delivered file, including unknown columns."""
    return infer_file_column_types(
        ensure_parallelism(load(spark, data_dir, "holding_files"))
    )


def scan_holdings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdings directly from CSV and cast the numeric columns."""
    csv_path = stage_table_as_csv(spark, data_dir, "holdings")
    return coerce_numbers(csv_files.read_holdings_csv(spark, csv_path))


SCAN_HOLDINGS_CSV_SQL = build_query_sql("SELECT * FROM typed")


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the location cache from CSV."""
    return csv_files.read_locations_csv(
        spark, stage_table_as_csv(spark, data_dir, "location_cache")
    )


SCAN_LOCATIONS_SQL = build_query_sql("SELECT * FROM cache")


def save_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the location cache and read it back."""
    return load_cache(spark, create_folder_with_cache(spark, data_dir))


SAVE_LOCATIONS_SQL = SCAN_LOCATIONS_SQL


def scan_locations_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cached locations from two output folders, one of which has no cache yet."""
    folders = (create_folder_with_cache(spark, data_dir), create_scratch_folder(spark))
    return union_by_name(load_cache_or_empty(spark, folder) for folder in folders)


SCAN_LOCATIONS_OR_EMPTY_SQL = SCAN_LOCATIONS_SQL


def export_location_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location cache after a CSV export and import round trip."""
    folder = create_folder_with_cache(spark, data_dir)
    csv_path = f"{create_scratch_folder(spark)}/cache"
    export_cache(spark, folder, csv_path)
    import_cache(spark, csv_path, folder)
    return load_cache(spark, folder)


EXPORT_LOCATION_CACHE_SQL = SCAN_LOCATIONS_SQL


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched table as CSV and read it back."""
    holdings = ensure_parallelism(load(spark, data_dir, "holdings"))
    enriched = enrich(holdings, load(spark, data_dir, "location_cache"))
    csv_path = csv_files.export_csv(enriched, create_scratch_folder(spark))
    double_columns = [name for name, dtype in enriched.dtypes if dtype == "double"]
    return coerce_numbers(csv_files.read_holdings_csv(spark, csv_path), double_columns)


EXPORT_CSV_SQL = build_query_sql("SELECT * FROM enriched")


def scan_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each serving table after a transform run."""
    folder = create_extracted_folder(spark, data_dir)
    run_transform(spark, folder, deliver_csv=False)
    return union_by_name(
        table.selectExpr(f"'{name}' AS table_name", "count(1) AS num_rows")
        for name, table in load_serving_tables(spark, folder)._asdict().items()
    )


SCAN_OUTPUTS_SQL = build_query_sql("""
    SELECT 'enriched' AS table_name, count(*) AS num_rows FROM enriched
    UNION ALL SELECT 'sector_summary', count(DISTINCT [sector]) FROM enriched
    UNION ALL SELECT 'country_summary', count(DISTINCT [country]) FROM enriched""")
