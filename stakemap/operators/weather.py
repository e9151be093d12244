"""Current weather at headquarters, from stored weather API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stakemap.functions.json_bodies import get_json_number
from stakemap.operators.cities import point_totals
from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import last_by
from stakemap.operators.replies import with_parsed_response
from stakemap.operators.totals import without_nan
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS

_SHAPE = "struct<current: struct<temperature: variant, wind_speed: variant>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's status and body with its ``outcome``, temperature and wind speed."""
    return with_parsed_response(responses, _SHAPE).select(
        *responses.drop("http_status", "body").columns,
        expr("IF(reply IS NULL, 'error', 'ok') AS outcome"),
        get_json_number("reply", "$.current.temperature").alias("temperature"),
        get_json_number("reply", "$.current.wind_speed").alias("wind_speed"),
    )


def latest_readings(responses: DataFrame) -> DataFrame:
    """Return the latest reading with a temperature per coordinate pair, ignoring failed calls."""
    readings_df = (
        parse_responses(responses).where("temperature IS NOT NULL").drop("outcome")
    )
    return last_by(readings_df, COORDINATE_COLUMNS, ["requested_at", "reading_id"])


def city_weather(
    holdings: DataFrame, cache: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each geocoded location with its total weight and latest weather reading."""
    cities_df = null_safe_join(
        point_totals(holdings, cache),
        latest_readings(responses),
        COORDINATE_COLUMNS,
        "left",
    )
    return without_nan(
        cities_df.select(
            *LOCATION_COLUMNS,
            "total_weight",
            "requested_at",
            "temperature",
            "wind_speed",
        )
    )
