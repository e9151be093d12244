"""Queries that populate and repair the location cache."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import cache_upkeep, geocoding
from stakemap.operators.cities import marketcap_sort_order, city_marketcaps
from stakemap.operators.ranking import number_rows
from stakemap.plans import location_cache
from stakemap.plans.remote_lookups import fetch_place_details, geocode_live
from stakemap.queries.staging import create_folder_with_cache
from stakemap.queries.views import (
    VALID_COORDINATES_SQL,
    LOOKUP_LABEL_SQL,
    LOCATION_COLUMNS_SQL,
    RESPONSE_SQL,
    json_number_sql,
    same_location_sql,
    build_query_sql,
)
from stakemap.schemas import CACHE_COLUMNS, LOCATION_COLUMNS
from stakemap.sources.services import RecordedService
from stakemap.sources.tables import load, load_all

REPORTED_BUDGETS = (5, 50, 5000)


def _load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_marketcaps(load(spark, data_dir, "holdings"))


def _load_geocode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.get_latest_results(load(spark, data_dir, "geocode_responses"))


def _load_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.cache_misses(
        _load_cities(spark, data_dir), load(spark, data_dir, "location_cache")
    )


def _load_lookup_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    cache = load(spark, data_dir, "location_cache")
    return geocoding.build_lookup_queue(
        _load_cities(spark, data_dir), cache, _load_geocode_results(spark, data_dir)
    )


def parse_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded geocoder response into coordinates, an empty result or an error."""
    responses = load(spark, data_dir, "geocode_responses")
    return geocoding.parse_responses(responses).drop("requested_at")


PARSE_GEOCODE_RESPONSES_SQL = build_query_sql(
    "SELECT * EXCLUDE (requested_at) FROM outcomes"
)


def find_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all uncached headquarters cities for geocoding by descending market cap."""
    misses = _load_cache_misses(spark, data_dir).select(
        *LOCATION_COLUMNS, "full_location", "total_marketcap"
    )
    return number_rows(misses, marketcap_sort_order(), name="queue_no")


FIND_CACHE_MISSES_SQL = build_query_sql(f"""
    SELECT {LOCATION_COLUMNS_SQL}, full_location, total_marketcap, row_number() OVER (ORDER BY rank_no) AS queue_no
    FROM ranked_cities ANTI JOIN cache USING (full_location)""")


def resolve_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding result for each uncached city."""
    lookups = geocoding.resolve_locations(
        _load_cache_misses(spark, data_dir), _load_geocode_results(spark, data_dir)
    )
    return lookups.select(*CACHE_COLUMNS, "status")


RESOLVE_COORDINATES_SQL = build_query_sql(
    f"""
    SELECT {LOCATION_COLUMNS_SQL}, full_location, lat, lon, status FROM lookups WHERE status != 'cached'"""
)


def apply_lookup_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each city is cached, looked up or deferred in a run with a budget of 50."""
    return geocoding.apply_budget(_load_lookup_queue(spark, data_dir)).select(
        *LOCATION_COLUMNS, "rank_no", "status"
    )


APPLY_LOOKUP_BUDGET_SQL = build_query_sql(f"""
    SELECT {LOCATION_COLUMNS_SQL}, rank_no, IF(status != 'cached' AND spent >= 50, 'deferred', status) AS status
    FROM lookups""")


def geocode_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cache refresh outcomes over all cities for small, default and large budgets."""
    cache = load(spark, data_dir, "location_cache")
    return geocoding.compare_budgets(
        _load_lookup_queue(spark, data_dir), cache, REPORTED_BUDGETS
    )


GEOCODE_RUN_REPORT_SQL = build_query_sql(" UNION ALL ".join(f"""
        SELECT {budget} AS budget, count(*) FILTER (status = 'cached') AS num_cached,
               count(*) FILTER (status = 'ok' AND spent < {budget}) AS num_added,
               count(*) FILTER (status = 'no_result' AND spent < {budget}) AS num_empty,
               count(*) FILTER (status = 'error' AND spent < {budget}) AS num_failed,
               count(*) FILTER (status != 'cached' AND spent >= {budget}) AS num_deferred,
               num_added + (SELECT count(*) FROM cache) AS cache_size
        FROM lookups""" for budget in REPORTED_BUDGETS))


def append_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache with all successfully geocoded cache misses appended, without saving it."""
    cache = load(spark, data_dir, "location_cache")
    return geocoding.append_locations(cache, resolve_coordinates(spark, data_dir))


APPEND_LOCATIONS_SQL = build_query_sql(
    f"""
    SELECT * FROM cache
    UNION ALL SELECT {LOCATION_COLUMNS_SQL}, full_location, lat, lon FROM lookups WHERE status = 'ok'"""
)


def refresh_location_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved cache after one refresh over all cities with a budget of 50."""
    cities = _load_cities(spark, data_dir)
    geocode_results = _load_geocode_results(spark, data_dir)
    saved_tables = location_cache.refresh_cache(
        cities, geocode_results, create_folder_with_cache(spark, data_dir)
    )
    return saved_tables.read("locations")


REFRESH_LOCATION_CACHE_SQL = f"{APPEND_LOCATIONS_SQL} AND spent < 50"


def geocode_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all headquarters in one run and return the saved cache with new rows flagged."""
    holdings = load(spark, data_dir, "holdings")
    folder = create_folder_with_cache(spark, data_dir)
    saved_tables = location_cache.backfill_cache(
        holdings, _load_geocode_results(spark, data_dir), folder
    )
    new_locations = (
        saved_tables.read("added")
        .selectExpr("full_location", "true AS is_new")
        .distinct()
    )
    flagged_locations = saved_tables.read("locations").join(
        new_locations, "full_location", "left"
    )
    return flagged_locations.selectExpr(*CACHE_COLUMNS, "nvl(is_new, false) AS is_new")


GEOCODE_BACKFILL_SQL = build_query_sql(f"""
    SELECT *, false AS is_new FROM cache
    UNION ALL SELECT {LOCATION_COLUMNS_SQL}, full_location, lat, lon, true
    FROM uncached JOIN answers USING (full_location) WHERE outcome = 'ok'""")


def geocode_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations added by daily refreshes with a budget of 50, tagged by run."""
    holdings = load(spark, data_dir, "holdings")
    folder = create_folder_with_cache(spark, data_dir)
    saved_tables = location_cache.refresh_until_converged(
        holdings, _load_geocode_results(spark, data_dir), folder
    )
    return saved_tables.read("added")


def geocode_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run one day's geocoder calls by replaying recorded responses."""
    responses = load(spark, data_dir, "geocode_responses")
    service = RecordedService(
        responses, ["full_location"], ["requested_at", "response_id"]
    )
    holdings = load(spark, data_dir, "holdings")
    folder = create_folder_with_cache(spark, data_dir)
    return geocode_live(holdings, service, folder).drop("requested_at")


def place_details_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each geocoded headquarters' name, address and UTC offset in recorded responses."""
    place_ids, responses = load_all(spark, data_dir, "place_ids", "place_responses")
    service = RecordedService(responses, ["place_id"], ["requested_at", "response_id"])
    return fetch_place_details(
        place_ids, service, create_folder_with_cache(spark, data_dir)
    )


PLACE_DETAILS_LOOKUP_SQL = build_query_sql(
    f"""
    SELECT {LOCATION_COLUMNS_SQL}, place_id,
           CASE WHEN place_id IS NULL THEN 'no_id'
                WHEN response_id IS NOT NULL AND reply IS NULL THEN 'error'
                WHEN json_type(reply, '$.result') = 'OBJECT' THEN 'ok'
                ELSE 'no_result' END AS outcome,
           CASE WHEN json_type(reply, '$.result.name') = 'VARCHAR'
                THEN reply ->> '$.result.name' END AS place_name,
           CASE WHEN json_type(reply, '$.result.formatted_address') = 'VARCHAR'
                THEN reply ->> '$.result.formatted_address' END AS formatted_address,
           {json_number_sql("$.result.utc_offset")} AS utc_offset
    FROM places LEFT JOIN latest USING (place_id)""",
    places=f"""
    SELECT {LOCATION_COLUMNS_SQL}, max(place_id) AS place_id
    FROM cache LEFT JOIN place_ids ON place_ids.full_location = {LOOKUP_LABEL_SQL}
    WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL""",
    latest=f"""
    SELECT place_id, response_id, {RESPONSE_SQL} FROM place_responses QUALIFY row_number() OVER (
        PARTITION BY place_id ORDER BY requested_at DESC, response_id DESC) = 1""",
)


def repair_location_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cache to one valid row per location and report the action taken for each."""
    folder = create_folder_with_cache(spark, data_dir)
    return location_cache.repair_cache(
        _load_geocode_results(spark, data_dir), folder
    ).read("repairs")


REPAIR_LOCATION_CACHE_SQL = build_query_sql(
    f"""
    SELECT c.*, coalesce(p.lat, a.lat) AS lat, coalesce(p.lon, a.lon) AS lon,
           CASE WHEN p.lat IS NOT NULL THEN 'kept'
                WHEN a.lat IS NOT NULL THEN 'replaced' ELSE 'removed' END AS repair
    FROM (SELECT {LOCATION_COLUMNS_SQL}, {LOOKUP_LABEL_SQL} AS full_location, count(*) AS old_rows
          FROM cache GROUP BY ALL) c
    LEFT JOIN points p ON {same_location_sql("c", "p")}
    LEFT JOIN (SELECT * FROM answers WHERE {VALID_COORDINATES_SQL}) a ON a.full_location = c.full_location"""
)


def fuzzy_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match headquarters to cached locations that differ by case, whitespace or one typo."""
    return cache_upkeep.fuzzy_match_locations(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )
