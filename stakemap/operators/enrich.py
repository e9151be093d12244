"""Enrich holdings with derived measures and headquarters coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import NumericType, StringType

from stakemap.operators.cleaning import coerce_numbers
from stakemap.operators.joins import salted_left_join
from stakemap.operators.ranking import first_by
from stakemap.schemas import (
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
    column_names,
    quoted,
    require_columns,
)

MARKETCAP_BILLIONS_SQL = "marketcap / 1e9"


def add_derived_measures(holdings: DataFrame) -> DataFrame:
    """Add the market cap in billions and the weight in percent, unrounded."""
    return holdings.withColumns(
        {
            "marketcapbillions": expr(MARKETCAP_BILLIONS_SQL),
            "weightpercent": expr("weight * 100"),
        }
    )


def _row_hash(holdings: DataFrame) -> Column:
    """Hash each row, stable across task retries. Prefers ``row_id`` to avoid reading strings."""
    hashed_types = (NumericType, StringType)
    columns = [
        field.name
        for field in holdings.schema
        if isinstance(field.dataType, hashed_types)
    ]
    return (
        xxhash64("row_id") if "row_id" in columns else xxhash64(*map(quoted, columns))
    )


def attach_locations(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Left join the holdings to the cache on the location columns.

    Duplicate locations in the cache duplicate the matching holdings. Non-key columns present in
    both tables are renamed to ``<name>_x`` (holdings) and ``<name>_y`` (cache).
    """
    overlapping_columns = (column_names(holdings) & column_names(cache)) - set(
        LOCATION_COLUMNS
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        renames = {
            name: name + suffix
            for name in df.columns
            if name.lower() in overlapping_columns
        }
        return df.withColumnsRenamed(renames) if renames else df

    renamed_holdings = add_suffix(holdings, "_x")
    return salted_left_join(
        renamed_holdings,
        add_suffix(cache, "_y"),
        LOCATION_COLUMNS,
        _row_hash(renamed_holdings),
    )


def enrich(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Cast the measures, add derived measures and join the cache. Extra columns pass through."""
    require_columns(
        holdings, (*LOCATION_COLUMNS, *MEASURE_COLUMNS), "The holdings table"
    )
    require_columns(cache, LOCATION_COLUMNS, "The location cache")
    return attach_locations(add_derived_measures(coerce_numbers(holdings)), cache)


def get_first_row_per_symbol(holdings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by symbol, keeping the given columns of the first row in file order."""
    holdings_with_symbol = holdings.where("symbol IS NOT NULL").select(
        "symbol", "row_id", *map(quoted, columns)
    )
    return first_by(holdings_with_symbol, ["symbol"], ["row_id"]).drop("row_id")
