"""Stage copies of source tables at the input paths the jobs expect."""

from pyspark.sql import SparkSession

from stakemap.operators.cleaning import replace_null_markers
from stakemap.plans.extract import store_snapshot
from stakemap.plans.location_cache import save_cache
from stakemap.sources.csv_files import write_csv
from stakemap.sources.scratch import create_scratch_folder, ensure_parallelism
from stakemap.sources.store import run_concurrently
from stakemap.sources.tables import load, load_raw


def stage_table_as_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a CSV copy of the raw table and return its path."""
    path = f"{create_scratch_folder(spark)}/{table_name}"
    write_csv(ensure_parallelism(load_raw(spark, data_dir, table_name)), path)
    return path


def create_folder_with_cache(spark: SparkSession, data_dir: str) -> str:
    """Create an output folder with its own copy of the location cache."""
    folder = create_scratch_folder(spark)
    save_cache(load(spark, data_dir, "location_cache"), folder)
    return folder


def create_extracted_folder(spark: SparkSession, data_dir: str) -> str:
    """Create an output folder with the raw snapshot and the location cache."""
    folder = create_scratch_folder(spark)
    holdings = replace_null_markers(
        ensure_parallelism(load_raw(spark, data_dir, "holdings"))
    )
    cache = load(spark, data_dir, "location_cache")
    run_concurrently(
        spark,
        [lambda: store_snapshot(holdings, folder), lambda: save_cache(cache, folder)],
    )
    return folder
