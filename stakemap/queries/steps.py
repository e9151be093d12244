"""Queries that run individual pipeline steps so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.functions import places
from stakemap.operators import cities, enrich, explore
from stakemap.operators.cleaning import replace_null_markers, clean, coerce_numbers
from stakemap.operators.geocoding import with_lookup_labels
from stakemap.operators.ranking import top_n
from stakemap.queries.dashboard import PROFILE_FIGURES, PROFILE_LABELS
from stakemap.queries.views import (
    MARKETCAP_ORDER_SQL,
    LABEL,
    LOCATION_COLUMNS_SQL,
    ATTRIBUTE_COLUMNS_SQL,
    build_query_sql,
    trim_sql,
    total,
)
from stakemap.schemas import (
    ATTRIBUTE_COLUMNS,
    CACHE_COLUMNS,
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
)
from stakemap.sources.tables import load, load_all, load_raw

_CITY_TOTALS = f"""
    SELECT {LOCATION_COLUMNS_SQL}, {total("marketcap")} AS total_marketcap
    FROM typed WHERE marketcap IS NOT NULL GROUP BY ALL"""


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the holdings with null."""
    return replace_null_markers(load_raw(spark, data_dir, "holdings"))


NULL_TOKENS_SQL = build_query_sql("SELECT * FROM blanked")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each holding's six measures as doubles."""
    return coerce_numbers(
        load_raw(spark, data_dir, "holdings").select("row_id", *MEASURE_COLUMNS)
    )


COERCE_NUMERIC_SQL = build_query_sql(
    f"SELECT row_id, {', '.join(MEASURE_COLUMNS)} FROM typed"
)


def marketcap_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's market cap in billions."""
    derived = enrich.add_derived_measures(load(spark, data_dir, "holdings"))
    return derived.select("row_id", "marketcapbillions")


MARKETCAP_BILLIONS_SQL = build_query_sql(
    "SELECT row_id, marketcap / 1e9 AS marketcapbillions FROM typed"
)


def weight_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's weight as a percentage."""
    derived = enrich.add_derived_measures(load(spark, data_dir, "holdings"))
    return derived.select("row_id", "weightpercent")


WEIGHT_PERCENT_SQL = build_query_sql(
    "SELECT row_id, weight * 100 AS weightpercent FROM typed"
)


def location_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each holding's headquarters location as a single string."""
    label = places.location_label().alias("full_location")
    return load(spark, data_dir, "holdings").select("row_id", label)


LOCATION_LABEL_SQL = build_query_sql(
    f"SELECT row_id, {LABEL} AS full_location FROM typed"
)


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each holding to its matching location cache rows."""
    joined = enrich.attach_locations(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )
    return joined.select("row_id", *CACHE_COLUMNS)


JOIN_LOCATIONS_SQL = build_query_sql(
    f"SELECT row_id, {LOCATION_COLUMNS_SQL}, full_location, lat, lon FROM enriched"
)


def enrich_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched holdings without writing them to storage."""
    return enrich.enrich(*load_all(spark, data_dir, "holdings", "location_cache"))


ENRICH_HOLDINGS_SQL = build_query_sql("SELECT * FROM enriched")


def filter_has_marketcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with a non-null market cap, as used in the city ranking."""
    filtered = cities.with_marketcap(load(spark, data_dir, "holdings"))
    return filtered.select("row_id", *LOCATION_COLUMNS, "marketcap")


FILTER_HAS_MARKETCAP_SQL = build_query_sql(
    f"""
    SELECT row_id, {LOCATION_COLUMNS_SQL}, marketcap FROM typed WHERE marketcap IS NOT NULL"""
)


def filter_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with non-null coordinates."""
    return cities.geocoded(join_locations(spark, data_dir))


FILTER_GEOCODED_SQL = f"{JOIN_LOCATIONS_SQL} WHERE lat IS NOT NULL AND lon IS NOT NULL"


def filter_country(
    spark: SparkSession, data_dir: str, country: str = "Veldoria"
) -> DataFrame:
    """Filter holdings by country."""
    return clean(
        explore.filter_holdings(load_raw(spark, data_dir, "holdings"), country=country)
    )


FILTER_COUNTRY_SQL = build_query_sql("SELECT * FROM typed WHERE country = 'Veldoria'")


def filter_sector(
    spark: SparkSession, data_dir: str, sector: str = "Digital Systems"
) -> DataFrame:
    """Filter holdings by sector."""
    return clean(
        explore.filter_holdings(load_raw(spark, data_dir, "holdings"), sector=sector)
    )


FILTER_SECTOR_SQL = build_query_sql(
    "SELECT * FROM typed WHERE sector = 'Digital Systems'"
)


def filter_nonblank_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare cached locations for re-geocoding by trimming labels and dropping blank ones."""
    return with_lookup_labels(load(spark, data_dir, "location_cache"))


FILTER_NONBLANK_LABEL_SQL = build_query_sql(f"""
    SELECT * REPLACE ({trim_sql("full_location")} AS full_location) FROM cache
    WHERE {trim_sql("full_location")} != ''""")


def city_marketcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market cap by headquarters location."""
    return cities.city_marketcaps(load(spark, data_dir, "holdings"))


CITY_MARKETCAP_SQL = build_query_sql(_CITY_TOTALS)


def top_by_marketcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 locations by market cap, without location labels."""
    return top_n(
        city_marketcap(spark, data_dir),
        cities.marketcap_sort_order(),
        cities.TOP_CITIES,
    )


TOP_BY_MARKETCAP_SQL = build_query_sql(f"""
    SELECT *, row_number() OVER (ORDER BY {MARKETCAP_ORDER_SQL}) AS rank_no FROM ({_CITY_TOTALS})
    QUALIFY rank_no <= 20""")


def city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings by geocoded city."""
    return cities.city_rollup(*load_all(spark, data_dir, "holdings", "location_cache"))


CITY_ROLLUP_SQL = build_query_sql("SELECT * FROM markers")


def city_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point geometry of each geocoded city."""
    points = city_rollup(spark, data_dir).withColumn("point", places.point_geometry())
    return points.selectExpr(
        *LOCATION_COLUMNS,
        "point.type AS geometry_type",
        "point.coordinates[0] AS x",
        "point.coordinates[1] AS y",
    )


CITY_POINTS_SQL = build_query_sql(
    f"""
    SELECT {LOCATION_COLUMNS_SQL}, 'Point' AS geometry_type, lon AS x, lat AS y FROM markers"""
)


def project_city_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city details table displayed below the all-sectors map."""
    map_cities = cities.city_map(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )
    return cities.city_details(map_cities)


PROJECT_CITY_DETAILS_SQL = build_query_sql(
    f"""
    SELECT * EXCLUDE (lat, lon) FROM markers ORDER BY {MARKETCAP_ORDER_SQL}, lat, lon LIMIT 20"""
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sectors in sorted order."""
    return explore.distinct_values(load(spark, data_dir, "holdings"), "sector")


DISTINCT_VALUES_SQL = build_query_sql("""
    SELECT row_number() OVER (ORDER BY sector) AS sort_no, sector AS choice
    FROM typed WHERE sector IS NOT NULL GROUP BY sector""")


def options_with_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country filter options, including 'All Countries'."""
    return explore.options_with_all(load(spark, data_dir, "holdings"), "country")


OPTIONS_WITH_ALL_SQL = build_query_sql("""
    SELECT 1 + row_number() OVER (ORDER BY country) AS sort_no, country AS choice
    FROM typed WHERE country IS NOT NULL GROUP BY country
    UNION ALL SELECT 1, 'All Countries'""")


def first_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row in file order for each symbol."""
    return enrich.get_first_row_per_symbol(
        load(spark, data_dir, "holdings"), *ATTRIBUTE_COLUMNS
    )


FIRST_BY_SYMBOL_SQL = build_query_sql(
    f"SELECT symbol, {ATTRIBUTE_COLUMNS_SQL} FROM first_rows"
)


def project_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each holding's profile fields, with fallbacks for missing text."""
    return explore.select_profile_fields(load(spark, data_dir, "holdings"))


PROJECT_COMPANY_PROFILE_SQL = build_query_sql("""
    SELECT sector, symbol, row_id, coalesce(longname, symbol) AS longname,
           coalesce(industry, '') AS industry, coalesce(city, '') AS city,
           coalesce(state, '') AS state, coalesce(country, '') AS country,
           coalesce(longbusinesssummary, 'No summary available.') AS longbusinesssummary,
           weight, marketcap, revenuegrowth
    FROM typed""")


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each holding's weight, market cap and growth for display."""
    holdings = enrich.add_derived_measures(load(spark, data_dir, "holdings"))
    profiles = explore.format_profiles(holdings)
    return profiles.select("row_id", "weight_text", "marketcap_text", "growth_text")


FORMAT_METRICS_SQL = build_query_sql(f"SELECT row_id, {PROFILE_FIGURES} FROM typed")


def company_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's title, sector and headquarters display labels."""
    profiles = explore.format_profiles(load(spark, data_dir, "holdings"))
    return profiles.select("row_id", "title", "sector_line", "headquarters_line")


COMPANY_LABELS_SQL = build_query_sql(f"SELECT row_id, {PROFILE_LABELS} FROM typed")
