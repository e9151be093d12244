"""Convert raw strings to typed values. No rows are dropped and other strings are unchanged."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from stakemap.functions.values import (
    NULL_MARKERS,
    marker_to_null,
    nan_to_null,
    to_number,
)
from stakemap.schemas import (
    CACHE_COLUMNS,
    COORDINATE_COLUMNS,
    MEASURE_COLUMNS,
    quoted,
    require_columns,
)


def _null_marker_exprs(table: DataFrame, markers: Iterable[str]) -> dict[str, Column]:
    markers = tuple(markers)
    return {
        name: marker_to_null(quoted(name), markers)
        for name, dtype in table.dtypes
        if dtype == "string"
    }


def _numeric_cast_exprs(table: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    target_columns = {name.lower() for name in columns}
    return {
        name: (
            to_number(quoted(name))
            if dtype == "string"
            else nan_to_null(f"double({quoted(name)})")
        )
        for name, dtype in table.dtypes
        if name.lower() in target_columns
    }


def replace_null_markers(
    table: DataFrame, markers: Iterable[str] = NULL_MARKERS
) -> DataFrame:
    """Replace markers with null in all string columns. Omit ``NA`` if it is a real ticker."""
    return table.withColumns(_null_marker_exprs(table, markers))


def coerce_numbers(
    table: DataFrame, columns: Iterable[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast the given columns to double, skipping absent ones. Unparseable values become null."""
    return table.withColumns(_numeric_cast_exprs(table, columns))


def clean(table: DataFrame, numbers: Iterable[str] = MEASURE_COLUMNS) -> DataFrame:
    """Replace null markers with null and cast the measure columns to double."""
    return table.withColumns(
        _null_marker_exprs(table, NULL_MARKERS) | _numeric_cast_exprs(table, numbers)
    )


def clean_cache(cache: DataFrame) -> DataFrame:
    """Validate a location cache's six required columns and clean it. Extra columns are kept."""
    return clean(
        require_columns(cache, CACHE_COLUMNS, "The location cache"), COORDINATE_COLUMNS
    )
