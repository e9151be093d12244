"""Queries that run the pipeline's extract, transform and dashboard stages."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators.geocoding import get_latest_results
from stakemap.plans.dashboard import DashboardControls, run_dashboard, run_selections
from stakemap.plans.end_to_end import run_all
from stakemap.plans.extract import run_extract
from stakemap.plans.location_cache import add_new_locations
from stakemap.plans.transform import reenrich, run_transform
from stakemap.queries.staging import (
    create_extracted_folder,
    create_folder_with_cache,
    stage_table_as_csv,
)
from stakemap.queries.views import (
    ALLOCATION_METRICS_SQL,
    MARKETCAP_ORDER_SQL,
    LABEL,
    LOCATION_COLUMNS_SQL,
    same_location_sql,
    build_query_sql,
    total,
)
from stakemap.schemas import CACHE_COLUMNS
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load

_EXTRACTED = f"""
    SELECT * FROM cache UNION ALL
    SELECT {LOCATION_COLUMNS_SQL}, full_location, lat, lon FROM lookups WHERE rank_no <= 20 AND status = 'ok'"""


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location cache after an extract run adds the top 20 cities by market cap."""
    csv_path = stage_table_as_csv(spark, data_dir, "holdings")
    folder = create_folder_with_cache(spark, data_dir)
    responses = load(spark, data_dir, "geocode_responses")
    return run_extract(spark, csv_path, folder, responses).read("locations")


EXTRACT_JOB_SQL = build_query_sql(_EXTRACTED)


def extract_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage in an empty folder and return the new location cache."""
    csv_path = stage_table_as_csv(spark, data_dir, "holdings")
    responses = load(spark, data_dir, "geocode_responses")
    return run_extract(spark, csv_path, create_scratch_folder(spark), responses).read(
        "locations"
    )


EXTRACT_FIRST_RUN_SQL = build_query_sql(f"""
    SELECT {LOCATION_COLUMNS_SQL}, full_location, lat, lon FROM ranked_cities JOIN answers USING (full_location)
    WHERE rank_no <= 20 AND outcome = 'ok'""")


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage and return the stored enriched table."""
    return run_transform(spark, create_extracted_folder(spark, data_dir)).enriched


TRANSFORM_JOB_SQL = build_query_sql("SELECT * FROM enriched")


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every dashboard panel on initial page load."""
    folder = create_extracted_folder(spark, data_dir)
    run_transform(spark, folder, deliver_csv=False)
    return run_dashboard(spark, folder)


DASHBOARD_JOB_SQL = build_query_sql(
    f"""
    SELECT 'headline' AS panel, unnest([1, 2, 3, 4])::BIGINT AS sort_no,
           unnest(['companies', 'sectors', 'countries', 'total_weight']) AS item,
           unnest([count(DISTINCT symbol), count(DISTINCT sector), count(DISTINCT country),
                   {total("weight")}]) AS amount
    FROM enriched
    UNION ALL
    SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY amount DESC, item), item, amount
    FROM bars
    UNION ALL
    (SELECT 'company', 1, symbol, weight FROM typed WHERE sector IS NOT NULL AND symbol IS NOT NULL
     ORDER BY sector, symbol, row_id LIMIT 1)
    UNION ALL
    SELECT 'cities', rank_no, {LABEL}, total_marketcap FROM shown
    UNION ALL
    SELECT 'center', unnest([1, 2]), unnest(['lat', 'lon']), unnest([avg(lat), avg(lon)])
    FROM shown HAVING count(*) > 0""",
    bars=f"""
    SELECT 'sectors' AS panel, sector AS item, {total("weight")} AS amount
    FROM enriched GROUP BY ALL
    UNION ALL SELECT 'countries', country, {total("weight")} FROM enriched GROUP BY ALL""",
    shown=f"""
    SELECT *, row_number() OVER (ORDER BY {MARKETCAP_ORDER_SQL}, lat, lon) AS rank_no FROM markers
    QUALIFY rank_no <= 20""",
)


SAMPLE_VIEWS = {
    "opening": DashboardControls(),
    "chosen": DashboardControls(
        country="Veldoria", sector="Digital Systems", map_sector="Life Sciences"
    ),
}


def dashboard_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filter options and city details for the default view and a sample user selection."""
    folder = create_extracted_folder(spark, data_dir)
    run_transform(spark, folder, deliver_csv=False)
    return run_selections(spark, folder, SAMPLE_VIEWS)


DASHBOARD_SELECTION_JOB_SQL = build_query_sql(
    f"""
    SELECT view_name, panel, coalesce(value, heading) AS item,
           row_number() OVER (PARTITION BY view_name, panel ORDER BY value NULLS FIRST) AS sort_no,
           value IS NOT DISTINCT FROM selected AS is_selected
    FROM entries WHERE item IS NOT NULL
    UNION ALL BY NAME
    SELECT view_name, 'city_details' AS panel, {LABEL} AS item, false AS is_selected, {ALLOCATION_METRICS_SQL},
           row_number() OVER (PARTITION BY view_name ORDER BY {MARKETCAP_ORDER_SQL}, lat, lon) AS sort_no
    FROM views JOIN enriched ON on_map IS NULL OR on_map = sector
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY view_name, {LOCATION_COLUMNS_SQL}, lat, lon QUALIFY sort_no <= 20""",
    views="""
    SELECT 'chosen' AS view_name, max(country) FILTER (country = 'Veldoria') AS land,
           'Digital Systems' AS wanted, max(sector) FILTER (sector = 'Life Sciences') AS on_map
    FROM enriched UNION ALL SELECT 'opening', NULL, NULL, NULL""",
    offered="""
    SELECT view_name, sector, symbol, coalesce(
        max(sector) FILTER (sector = wanted) OVER own, min(sector) OVER own) AS picked
    FROM views JOIN enriched ON land IS NULL OR land = country
    WINDOW own AS (PARTITION BY view_name)""",
    entries="""
    SELECT view_name, 'country' AS panel, 'All Countries' AS heading, value, land AS selected
    FROM views, (SELECT country AS value FROM enriched UNION SELECT NULL)
    UNION SELECT view_name, 'map_sector', 'All Sectors', value, on_map
    FROM views, (SELECT sector AS value FROM enriched UNION SELECT NULL)
    UNION SELECT view_name, 'sector', NULL, sector, picked FROM offered
    UNION SELECT view_name, 'symbol', NULL, symbol, min(symbol) OVER (PARTITION BY view_name)
    FROM offered WHERE sector = picked""",
)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and transform the holdings file, then return the cities shown on the map."""
    csv_path = stage_table_as_csv(spark, data_dir, "holdings")
    folder = create_folder_with_cache(spark, data_dir)
    return run_all(spark, csv_path, folder, load(spark, data_dir, "geocode_responses"))


END_TO_END_JOB_SQL = build_query_sql(
    f"""
    SELECT row_number() OVER (ORDER BY {MARKETCAP_ORDER_SQL}, lat, lon) AS rank_no, *
    FROM (SELECT h.city, h.state, h.country, lat, lon, {ALLOCATION_METRICS_SQL}
          FROM typed h JOIN grown c ON {same_location_sql("h", "c")}
          WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
    QUALIFY rank_no <= 20""",
    grown=_EXTRACTED,
)


def reenrich_new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing locations to the cache and return the enriched rows that gain coordinates."""
    folder = create_extracted_folder(spark, data_dir)
    enriched = run_transform(spark, folder, deliver_csv=False).enriched
    add_new_locations(
        enriched, get_latest_results(load(spark, data_dir, "geocode_responses")), folder
    )
    return reenrich(spark, folder).select("row_id", "symbol", *CACHE_COLUMNS)


REENRICH_NEW_LOCATIONS_SQL = build_query_sql(f"""
    SELECT row_id, symbol, u.*, lat, lon
    FROM uncached u JOIN answers a ON a.full_location = u.full_location AND outcome = 'ok'
    JOIN typed h ON {same_location_sql("h", "u")}
    WHERE NOT EXISTS (SELECT 1 FROM cache c WHERE {same_location_sql("c", "u")})""")
