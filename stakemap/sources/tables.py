"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators.cleaning import clean, clean_cache
from stakemap.schemas import TABLE_SCHEMAS

_CLEANERS = {
    "holdings": clean,
    "holding_updates": clean,
    "portfolio_positions": clean,
    "location_cache": clean_cache,
}


def load_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate the schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without cleaning the values."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, converting missing-value markers to null and casting measures to double."""
    df = load_raw(spark, data_dir, name)
    return _CLEANERS[name](df) if name in _CLEANERS else df


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read and clean multiple tables."""
    return [load(spark, data_dir, name) for name in names]
