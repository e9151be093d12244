"""Strict parsing of stored API responses. A malformed body never fails the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from stakemap.functions.json_bodies import parse_json_strict

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def with_parsed_response(responses: DataFrame, schema: str) -> DataFrame:
    """Parse the body into the variant ``reply`` if the call succeeded with a complete JSON object.

    Variants do not allow duplicate keys. For a body that has them, only the fields in ``schema``
    (a struct type with variant leaves) are kept, using the last value of each key.
    """
    is_object = (col("http_status") < 400) & col("body").rlike(r"\A\s*+\{")
    parsed_body = when(
        is_object, coalesce(parse_json_strict(col("body")), _project_to_schema(schema))
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse the body again.
    return responses.withColumn("reply", explode(array(parsed_body)))


def _project_to_schema(schema: str) -> Column:
    """Project the body onto ``schema``, appending its hash as a sentinel to detect trailing data."""
    wrapped_json = expr("""concat('{"body":', body, ',"seal":', xxhash64(body), '}')""")
    parsed = from_json(
        wrapped_json, f"body {schema}, seal bigint, misfit string", _STRICT_JSON_OPTIONS
    )
    is_valid = parsed.misfit.isNull() & (parsed.seal == xxhash64("body"))
    return when(is_valid, try_parse_json(to_json(parsed.body)))
