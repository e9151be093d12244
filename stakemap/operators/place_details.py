"""Headquarters details from a places API, looked up by place ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stakemap.functions.json_bodies import (
    json_is_object,
    get_json_number,
    get_json_string,
)
from stakemap.functions.places import has_coordinates, location_lookup_key
from stakemap.operators.ranking import last_by
from stakemap.operators.replies import with_parsed_response
from stakemap.schemas import LOCATION_COLUMNS

_RESPONSE_SCHEMA = "struct<result: struct<name: variant, formatted_address: variant, utc_offset: variant>>"
_DETAIL_COLUMNS = ("place_name", "formatted_address", "utc_offset")


def with_place_ids(cache: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Return each geocoded location with the latest (highest) place ID for its lookup key, if any."""
    locations = cache.where(has_coordinates()).select(*LOCATION_COLUMNS).distinct()
    latest_ids = place_ids.groupBy("full_location").agg(
        F.max("place_id").alias("place_id")
    )
    keyed_locations = locations.withColumn("full_location", location_lookup_key())
    return keyed_locations.join(latest_ids, "full_location", "left").drop(
        "full_location"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's status and body with its ``outcome`` and type-checked detail columns."""
    outcome = (
        when(col("reply").isNull(), "error")
        .when(json_is_object("reply", "$.result"), "ok")
        .otherwise("no_result")
    )
    return with_parsed_response(responses, _RESPONSE_SCHEMA).select(
        *responses.drop("http_status", "body").columns,
        outcome.alias("outcome"),
        get_json_string("reply", "$.result.name").alias("place_name"),
        get_json_string("reply", "$.result.formatted_address").alias(
            "formatted_address"
        ),
        get_json_number("reply", "$.result.utc_offset").alias("utc_offset"),
    )


def get_latest_details(places: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Join each place to its latest response: ``no_id`` if it has no ID, ``deferred`` if not requested."""
    latest_responses = last_by(
        parsed_responses, ["place_id"], ["requested_at", "response_id"]
    )
    outcome_sql = "IF(place_id IS NULL, 'no_id', nvl(outcome, 'deferred')) AS outcome"
    return places.join(latest_responses, "place_id", "left").selectExpr(
        *places.columns, outcome_sql, *_DETAIL_COLUMNS
    )
