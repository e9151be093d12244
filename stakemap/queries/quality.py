"""Data quality checks for holdings, holding updates and the location cache."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import quality
from stakemap.operators.cache_upkeep import audit_cache, find_suspect_coordinates
from stakemap.operators.changes import summarize_feed_health
from stakemap.operators.geocoding import get_latest_results
from stakemap.plans import curated
from stakemap.queries.views import (
    VALID_COORDINATES_SQL,
    LOOKUP_LABEL_SQL,
    LOCATION_COLUMNS_SQL,
    ATTRIBUTE_COLUMNS_SQL,
    nan_to_null_sql,
    distance_km_sql,
    number,
    same_location_sql,
    build_query_sql,
    trim_sql,
    text,
    total,
    to_utc_sql,
)
from stakemap.schemas import ATTRIBUTE_COLUMNS, HOLDING_COLUMNS, MEASURE_COLUMNS
from stakemap.sources.scratch import create_scratch_folder, ensure_parallelism
from stakemap.sources.tables import load, load_all, load_as_stored, load_raw

_CELLS = f"""
    SELECT *, {text("raw_text")} AS cleaned,
           CASE WHEN column_name IN {MEASURE_COLUMNS} THEN {number("raw_text")} END AS value,
           column_name IN {MEASURE_COLUMNS} AND cleaned IS NOT NULL AND value IS NULL AS is_unreadable
    FROM holdings UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE row_id)))"""


def validate_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in the quarantined holdings."""
    raw = ensure_parallelism(load_as_stored(spark, data_dir, "holdings"))
    validated = curated.validate_holdings(raw, create_scratch_folder(spark))
    return quality.explode_validation_errors(validated.read("quarantine"))


VALIDATE_HOLDINGS_SQL = build_query_sql(
    """
    SELECT row_id, column_name, raw_text, CASE
        WHEN column_name IN ('symbol', 'sector', 'country', 'marketcap', 'weight')
             AND cleaned IS NULL THEN 'missing'
        WHEN is_unreadable THEN 'unreadable'
        WHEN column_name IN ('currentprice', 'marketcap', 'fulltimeemployees') AND value < 0
             THEN 'negative'
        WHEN column_name = 'weight' AND (value < 0 OR value > 1) THEN 'out_of_range'
        WHEN column_name = 'symbol' AND row_id NOT IN (SELECT row_id FROM first_rows)
             THEN 'repeated'
        END AS problem
    FROM cells WHERE problem IS NOT NULL""",
    cells=_CELLS,
)


def holdings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each holdings column, counting missing values and numeric parse failures."""
    return quality.profile_columns(
        ensure_parallelism(load_raw(spark, data_dir, "holdings"))
    )


HOLDINGS_COLUMN_PROFILE_SQL = build_query_sql(
    f"""
    SELECT column_name, count(row_id) - count(raw_text) AS num_null,
           count(raw_text) - count(cleaned) AS num_markers,
           count(*) FILTER (is_unreadable) AS num_unreadable,
           count(cleaned) - num_unreadable AS num_values,
           IF(column_name IN {MEASURE_COLUMNS}, count(DISTINCT value), count(DISTINCT cleaned))
               AS num_distinct,
           min(value) AS min_value, max(value) AS max_value
    FROM (SELECT unnest({[*HOLDING_COLUMNS, "exchange_code"]}) AS column_name)
    LEFT JOIN cells USING (column_name) GROUP BY column_name""",
    cells=_CELLS,
)


def dedupe_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate holdings by symbol, keeping the first row and flagging conflicting duplicates."""
    store = curated.dedupe_holdings(
        load(spark, data_dir, "holdings"), create_scratch_folder(spark)
    )
    deduped = store.read("kept")
    return deduped.select(
        "symbol", *ATTRIBUTE_COLUMNS, "row_id", "num_rows", "is_conflicting"
    )


DEDUPE_HOLDINGS_SQL = build_query_sql(f"""
    SELECT symbol, {ATTRIBUTE_COLUMNS_SQL}, row_id, num_rows, is_conflicting
    FROM first_rows JOIN (
        SELECT symbol, count(*) AS num_rows, count(DISTINCT ({ATTRIBUTE_COLUMNS_SQL})) > 1 AS is_conflicting
        FROM typed GROUP BY symbol) USING (symbol)""")


def location_cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid or duplicate cache entries and the rows and weight added by join fan-out."""
    return audit_cache(*load_all(spark, data_dir, "location_cache", "holdings"))


LOCATION_CACHE_AUDIT_SQL = build_query_sql(f"""
    SELECT c.*, count(row_id) AS num_holdings, count(row_id) * (cache_rows - 1) AS extra_rows,
           {nan_to_null_sql("coalesce(sum(weight), 0) * (cache_rows - 1)")} AS extra_weight
    FROM (SELECT {LOCATION_COLUMNS_SQL}, count(*) AS cache_rows,
                 count(*) FILTER (({VALID_COORDINATES_SQL}) IS NOT TRUE) AS bad_coordinates,
                 count(*) FILTER (full_location IS DISTINCT FROM {LOOKUP_LABEL_SQL}) AS bad_labels
          FROM cache GROUP BY ALL) c
    LEFT JOIN typed h ON {same_location_sql("h", "c")}
    WHERE cache_rows > 1 OR bad_coordinates > 0 OR bad_labels > 0
    GROUP BY c.city, c.state, c.country, cache_rows, bad_coordinates, bad_labels""")


def suspect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached coordinates over 25 km from the geocoder result and flag lat/lon swaps."""
    cache, responses = load_all(spark, data_dir, "location_cache", "geocode_responses")
    return find_suspect_coordinates(cache, get_latest_results(responses))


SUSPECT_COORDINATES_SQL = build_query_sql(f"""
    SELECT p.*, a.lat AS answer_lat, a.lon AS answer_lon,
           {distance_km_sql("p.lat", "p.lon", "a.lat", "a.lon")} AS distance_km,
           IF({distance_km_sql("p.lon", "p.lat", "a.lat", "a.lon")} <= 25, 'swapped', 'distant')
               AS finding
    FROM points p JOIN (SELECT * FROM answers WHERE {VALID_COORDINATES_SQL}) a ON full_location = {LOOKUP_LABEL_SQL}
    WHERE distance_km > 25""")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of the usual sector, industry and country spellings."""
    return quality.spelling_variants(load(spark, data_dir, "holdings"))


SPELLING_VARIANTS_SQL = build_query_sql(f"""
    SELECT *, first(value) OVER (PARTITION BY column_name, lower({trim_sql("value")})
                                 ORDER BY num_holdings DESC, value) AS usual_value
    FROM (SELECT column_name, value, count(*) AS num_holdings, {total("weight")} AS total_weight
          FROM typed UNPIVOT (value FOR column_name IN (sector, industry, country)) GROUP BY ALL)
    QUALIFY value != usual_value""")


def update_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, duplicate, invalid and late holding updates per day."""
    return summarize_feed_health(load_raw(spark, data_dir, "holding_updates"))


UPDATE_FEED_HEALTH_SQL = build_query_sql(f"""
    SELECT {to_utc_sql("received_at")}::DATE AS received_on, count(DISTINCT update_id) AS num_updates,
           count(*) - num_updates AS num_copies,
           count(DISTINCT update_id) FILTER (NOT is_valid) AS num_invalid,
           count(DISTINCT update_id) FILTER (
               {to_utc_sql("received_at")} > {to_utc_sql("changed_at")} + INTERVAL 24 HOUR) AS num_late
    FROM (SELECT *, update_id IN (SELECT update_id FROM valid_updates) AS is_valid
          FROM holding_updates)
    GROUP BY received_on""")
