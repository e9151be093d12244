"""Strict JSON parsing and type-checked value extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_json_strict(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the
    string is wrapped in an array with its own hash as a sentinel, which must be the second element.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap_if_valid(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(parsed, "$[0]", "variant"))

    # transform() only binds the array to a lambda variable, to avoid parsing it twice.
    return transform(array(parsed_array), unwrap_if_valid)[0]


def get_json_number(variant: str, path: str) -> Column:
    """Return the JSON number at a path as a double. Other types, even quoted numbers, yield null."""
    return expr(f"""
        IF(schema_of_variant(try_variant_get({variant}, '{path}')) RLIKE '^(BIGINT|DECIMAL|DOUBLE)',
           try_variant_get({variant}, '{path}', 'double'), NULL)""")


def json_is_empty(variant: str, path: str) -> Column:
    """Check whether the value at a path is missing, null or an empty array."""
    return expr(
        f"nvl(to_json(try_variant_get({variant}, '{path}')), 'null') IN ('null', '[]')"
    )


def get_json_string(variant: str, path: str) -> Column:
    """Return the JSON string at a path, or null for any other type."""
    is_string = expr(
        f"schema_of_variant(try_variant_get({variant}, '{path}')) = 'STRING'"
    )
    return when(is_string, try_variant_get(variant, path, "string"))


def json_is_object(variant: str, path: str) -> Column:
    """Check whether the value at a path is a JSON object."""
    return expr(
        f"startswith(to_json(try_variant_get({variant}, '{path}')), '{{') IS TRUE"
    )
