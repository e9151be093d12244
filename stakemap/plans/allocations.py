"""Sector and country allocations for each portfolio, partitioned by statement date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakemap.operators.joins import union_by_name
from stakemap.operators.portfolios import compute_allocations
from stakemap.sources.store import MissingTableError, VersionedStore

_ALL_DATES = "all"
_COLUMNS = {
    "portfolio_id": "bigint",
    "as_of": "date",
    "dimension": "string",
    "group_name": "string",
    "total_weight": "double",
    "num_companies": "bigint",
}


def _allocation_store(spark: SparkSession, folder: str) -> VersionedStore:
    return VersionedStore(spark, f"{folder}/allocations")


def publish_allocations(
    positions_df: DataFrame, holdings: DataFrame, folder: str, as_of: date | None = None
) -> None:
    """Publish allocations for all dates, or replace only the ``as_of`` partition if given."""
    if as_of:
        positions_df = positions_df.where(col("as_of") == as_of)
    version = _allocation_store(positions_df.sparkSession, folder).draft(
        tag=str(as_of or _ALL_DATES)
    )
    compute_allocations(positions_df, holdings).write.partitionBy("as_of").parquet(
        version.path
    )
    version.commit()


def load_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Load each date's allocations from the latest version that covers that date."""
    reader = spark.read.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    )
    version_dfs, replaced_dates = [], []
    for version in _allocation_store(spark, folder).versions():
        version_dfs.append(
            reader.parquet(version.path).where(~col("as_of").isin(replaced_dates))
        )
        if version.tag == _ALL_DATES:
            break
        replaced_dates.append(date.fromisoformat(version.tag))
    if not version_dfs:
        raise MissingTableError(f"No allocations have been published in {folder}")
    return union_by_name(version_dfs).select(*_COLUMNS)
