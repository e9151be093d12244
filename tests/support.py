"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stakemap.operators.cleaning import clean
from stakemap.schemas import TABLE_SCHEMAS

_ENTITY_TYPE = pa.struct({"entity_type": pa.string(), "entity": pa.string()})
_ARROW_TYPES = {
    "array<struct<entity_type:string,entity:string>>": pa.list_(_ENTITY_TYPE),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable partition coalescing and broadcast joins so small tables are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Omitted columns default to null."""
    fields = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(", "))
    }
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Build a small DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def make_raw_holdings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build raw holdings with string values and ``row_id`` assigned in input order."""
    string_rows = [
        {key: str(value) for key, value in row.items() if value is not None}
        for row in rows
    ]
    return make_table(
        spark,
        "holdings",
        [{**row, "row_id": n} for n, row in enumerate(string_rows, 1)],
    )


def make_holdings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a cleaned holdings DataFrame with typed columns."""
    return clean(make_raw_holdings(spark, rows))


def make_timestamp(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp, where day 1 is 1 January 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, hours=hour
    )


def make_geocoder_response(lat: float, lon: float) -> str:
    """Return the JSON body of a geocoder response with one result."""
    return json.dumps(
        {"results": [{"geometry": {"location": {"lat": lat, "lng": lon}}}]}
    )


def column(table: DataFrame, name: str) -> list:
    """Collect one column's values into a list."""
    return table.select(name).toArrow().column(0).to_pylist()


def collect_rows(table: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return table.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point summation error.

    Expected rows are dictionaries, or tuples in the column order of ``actual``.
    """
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:20]}"
    if not actual:
        return
    columns = list(actual[0])
    if isinstance(expected[0], Mapping):
        assert set(columns) == set(
            expected[0]
        ), f"columns differ: {set(columns) ^ set(expected[0])}"
        expected = [[row[name] for name in columns] for row in expected]
    sorted_actual = sorted(
        (tuple(map(_normalize_value, row.values())) for row in actual), key=_sort_key
    )
    sorted_expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for left, right in zip(sorted_actual, sorted_expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{columns}\n{left}\n{right}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
