"""The full pipeline. Each stage reads persisted upstream output, so it can be rerun on its own."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.plans.dashboard import Dashboard
from stakemap.plans.extract import run_extract
from stakemap.plans.transform import load_serving_tables, run_transform
from stakemap.sources.services import Service


def run_all(
    spark: SparkSession,
    source: str,
    folder: str,
    geocoder: DataFrame | Service,
    **extract_options
) -> DataFrame:
    """Extract and transform the holdings CSV at ``source``, and return the map's city markers."""
    run_extract(spark, source, folder, geocoder, **extract_options)
    run_transform(spark, folder)
    return Dashboard(load_serving_tables(spark, folder)).cities()
