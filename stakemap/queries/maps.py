"""Geospatial queries over company headquarters cities."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import cities, proximity, weather
from stakemap.queries.views import (
    ALLOCATION_METRICS_SQL,
    MARKETCAP_ORDER_SQL,
    LABEL,
    LOCATION_COLUMNS_SQL,
    RESPONSE_SQL,
    json_number_sql,
    distance_km_sql,
    safe_divide_sql,
    same_location_sql,
    build_query_sql,
    total,
    to_utc_sql,
)
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS
from stakemap.sources.geojson import export_points, read_points
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load, load_all

_MAPS = f"""
    SELECT row_number() OVER (PARTITION BY sector_choice ORDER BY {MARKETCAP_ORDER_SQL}, lat, lon)
           AS rank_no, *
    FROM (SELECT sector AS sector_choice, {LOCATION_COLUMNS_SQL}, lat, lon, {ALLOCATION_METRICS_SQL} FROM enriched
          WHERE sector IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
          UNION ALL SELECT NULL, * FROM markers)
    QUALIFY rank_no <= 20"""
_SITES = f"""
    SELECT *, row_number() OVER (ORDER BY {LOCATION_COLUMNS_SQL}) AS site
    FROM (SELECT p.*, coalesce(sum(marketcap), 0) AS marketcap, sum(weight) AS weight,
                 count(symbol) AS companies
          FROM points p LEFT JOIN typed h ON {same_location_sql("h", "p")} GROUP BY ALL)"""
_NEIGHBOURS = f"""
    SELECT a.site, b.site AS neighbour
    FROM sites a JOIN sites b ON {distance_km_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 25"""


def _load_holdings_and_cache(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "holdings", "location_cache")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 headquarters cities by total market cap."""
    return cities.top_cities(load(spark, data_dir, "holdings"))


TOP_CITIES_SQL = build_query_sql(f"""
    SELECT rank_no, {LOCATION_COLUMNS_SQL}, total_marketcap, {LABEL} AS full_location
    FROM ranked_cities WHERE rank_no <= 20""")


def city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 geocoded cities by market cap, overall and per sector."""
    return cities.city_maps_by_sector(*_load_holdings_and_cache(spark, data_dir))


CITY_MAP_SQL = build_query_sql(_MAPS)


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map center for each sector filter option."""
    return cities.map_center(city_map(spark, data_dir), ["sector_choice"])


MAP_CENTER_SQL = build_query_sql(
    """
    SELECT sector_choice, count(*) AS num_cities, avg(lat) AS center_lat, avg(lon) AS center_lon
    FROM maps GROUP BY ALL""",
    maps=_MAPS,
)


def city_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export geocoded city totals to GeoJSON and read the features back."""
    rollup = cities.city_rollup(*_load_holdings_and_cache(spark, data_dir))
    path = export_points(rollup, create_scratch_folder(spark))
    features = read_points(spark, path, rollup.drop(*COORDINATE_COLUMNS).schema)
    metric_columns = rollup.drop(*LOCATION_COLUMNS, *COORDINATE_COLUMNS).columns
    return features.select(
        *LOCATION_COLUMNS, "x", "y", "geometry_type", *metric_columns
    )


CITY_GEOJSON_EXPORT_SQL = build_query_sql(
    """
    SELECT * EXCLUDE (lat, lon), lon AS x, lat AS y, 'Point' AS geometry_type FROM markers"""
)


def map_tile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings by web map tile at zoom levels 4 to 10."""
    return cities.tile_totals(*_load_holdings_and_cache(spark, data_dir))


MAP_TILE_TOTALS_SQL = build_query_sql(f"""
    SELECT zoom::INT AS zoom,
           least(floor((lon + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
           least(floor((1 - asinh(tan(radians(greatest(-85.0511, least(85.0511, lat))))) / pi())
                       / 2 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_y,
           count(DISTINCT [h.city, h.state, h.country]) AS num_locations, {ALLOCATION_METRICS_SQL}
    FROM typed h
    JOIN (SELECT *, unnest(range(4, 11)) AS zoom FROM points) p ON {same_location_sql("h", "p")}
    GROUP BY ALL""")


def nearby_marketcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company count and market cap within 25 km of each geocoded city."""
    return proximity.nearby_totals(*_load_holdings_and_cache(spark, data_dir))


NEARBY_MARKETCAP_SQL = build_query_sql(
    f"""
    SELECT a.city, a.state, a.country, count(*) AS num_locations,
           sum(b.companies)::BIGINT AS num_companies,
           {total("b.marketcap")} AS total_marketcap, {total("b.weight")} AS total_weight
    FROM neighbours JOIN sites a USING (site) JOIN sites b ON b.site = neighbour GROUP BY ALL""",
    sites=_SITES,
    neighbours=_NEIGHBOURS,
)


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign geocoded cities to metro areas: connected components with edges of up to 25 km."""
    return proximity.metro_areas(*_load_holdings_and_cache(spark, data_dir))


METRO_AREAS_SQL = build_query_sql(
    f"""
    SELECT {LOCATION_COLUMNS_SQL}, metro[1] AS metro_city, metro[2] AS metro_state, metro[3] AS metro_country,
           num_locations, metro_marketcap, metro_weight
    FROM (SELECT a.city, a.state, a.country, count(*) AS num_locations,
                 first([b.city, b.state, b.country] ORDER BY
                       nullif(b.marketcap, 'nan'::DOUBLE) DESC, b.site) AS metro,
                 {total("b.marketcap")} AS metro_marketcap, {total("b.weight")} AS metro_weight
          FROM reach JOIN sites a USING (site) JOIN sites b ON b.site = neighbour GROUP BY ALL)""",
    sites=_SITES,
    neighbours=_NEIGHBOURS,
    reach="""
    SELECT * FROM neighbours
    UNION SELECT r.site, n.neighbour FROM reach r JOIN neighbours n ON n.site = r.neighbour""",
)


def city_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading and total holding weight for each geocoded city."""
    responses = load(spark, data_dir, "weather_responses")
    return weather.city_weather(*_load_holdings_and_cache(spark, data_dir), responses)


CITY_CURRENT_WEATHER_SQL = build_query_sql(
    f"""
    SELECT {LOCATION_COLUMNS_SQL}, {total("weight")} AS total_weight, requested_at, temperature, wind_speed
    FROM sites LEFT JOIN readings USING (lat, lon) GROUP BY ALL""",
    sites=_SITES,
    readings=f"""
    SELECT lat, lon, {to_utc_sql("requested_at")} AS requested_at,
           {json_number_sql("$.current.temperature")} AS temperature,
           {json_number_sql("$.current.wind_speed")} AS wind_speed
    FROM (SELECT *, {RESPONSE_SQL} FROM weather_responses) WHERE temperature IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon ORDER BY requested_at DESC, reading_id DESC) = 1""",
)


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geocoding coverage per country, by holding count and weight."""
    return cities.map_coverage(*_load_holdings_and_cache(spark, data_dir))


GEOCODE_COVERAGE_SQL = build_query_sql(f"""
    SELECT country, count(*) AS num_holdings, count(DISTINCT [city, state]) AS num_locations,
           {total("weight")} AS total_weight, count(*) FILTER (mapped) AS mapped_holdings,
           count(DISTINCT [city, state]) FILTER (mapped) AS mapped_locations,
           {total("CASE WHEN mapped THEN weight END")} AS mapped_weight,
           {safe_divide_sql("mapped_weight", "total_weight")} AS mapped_share
    FROM (SELECT *, EXISTS (SELECT 1 FROM markers m WHERE {same_location_sql("m", "h")}) AS mapped
          FROM typed h)
    GROUP BY country""")
