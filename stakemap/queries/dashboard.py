"""Queries for the dashboard's headline metrics, allocation charts and drill-down."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import explore, summaries
from stakemap.operators.cleaning import clean
from stakemap.operators.enrich import add_derived_measures
from stakemap.operators.joins import union_by_name
from stakemap.plans.curated import publish_profiles
from stakemap.plans.transform import export_summary
from stakemap.queries.views import LABEL, SECTOR_METRICS_SQL, build_query_sql, total
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load, load_all, load_raw

PROFILE_FIGURES = """
    printf('%.2f', weight) AS weight_text,
    printf('%.2f', marketcap / 1e9) AS marketcap_text,
    printf('%.2f%%', revenuegrowth * 100) AS growth_text"""
PROFILE_LABELS = f"""
    coalesce(longname, symbol) || ' (' || symbol || ')' AS title,
    'Sector: ' || sector || ' | Industry: ' || coalesce(industry, '') AS sector_line,
    'Headquarters: ' || {LABEL} AS headquarters_line"""
_PROFILE = f"""
    row_id, {PROFILE_FIGURES}, {PROFILE_LABELS},
    coalesce(longbusinesssummary, 'No summary available.') AS summary"""


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight, mean growth, mean market cap and company count by sector; export as CSV."""
    summary = summaries.sector_summary(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )
    return export_summary(summary, create_scratch_folder(spark))


SECTOR_SUMMARY_SQL = build_query_sql(
    f"SELECT sector, {SECTOR_METRICS_SQL} FROM enriched GROUP BY ALL"
)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weight and company count by headquarters country as CSV, then rank the countries."""
    summary = summaries.country_summary(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )
    return summaries.rank_countries(
        export_summary(summary, create_scratch_folder(spark))
    )


COUNTRY_SUMMARY_SQL = build_query_sql(f"""
    SELECT country, {total("weight")} AS total_weight, count(symbol) AS num_companies,
           row_number() OVER (ORDER BY total_weight DESC, country) AS rank_no
    FROM enriched GROUP BY country""")


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct company, sector and country counts and the total portfolio weight."""
    return summaries.headline_metrics(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )


HEADLINE_METRICS_SQL = build_query_sql(f"""
    SELECT count(DISTINCT symbol) AS total_companies, count(DISTINCT sector) AS total_sectors,
           count(DISTINCT country) AS total_countries, {total("weight")} AS total_weight,
           printf('%.2f', total_weight) AS total_weight_text
    FROM enriched""")


def rank_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by each chart metric, in ascending and descending order."""
    summary = summaries.sector_summary(
        *load_all(spark, data_dir, "holdings", "location_cache")
    )
    return summaries.rank_sectors(
        summary, summaries.SECTOR_METRICS, summaries.SORT_DIRECTIONS
    )


RANK_SECTORS_SQL = build_query_sql(
    """
    SELECT metric, 'ascending' AS direction, sector, metric_value,
           row_number() OVER (PARTITION BY metric ORDER BY metric_value, sector) AS rank_no
    FROM metrics
    UNION ALL
    SELECT metric, 'descending', sector, metric_value,
           row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, sector)
    FROM metrics""",
    metrics=f"""
    SELECT sector, unnest(['total_weight', 'avg_marketcap_bil', 'num_companies']) AS metric,
           unnest([total_weight, avg_marketcap_bil, num_companies]) AS metric_value
    FROM (SELECT sector, {SECTOR_METRICS_SQL} FROM enriched GROUP BY ALL)""",
)


def rank_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by total weight for the country chart, directly from the holdings."""
    tables = load_all(spark, data_dir, "holdings", "location_cache")
    return summaries.rank_countries(summaries.country_summary(*tables))


RANK_COUNTRIES_SQL = COUNTRY_SUMMARY_SQL


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the country filter and the map's sector filter, with "All" first."""
    holdings = load(spark, data_dir, "holdings")
    return union_by_name(
        explore.options_with_all(holdings, column).selectExpr(
            f"'{column}' AS list_name", "*"
        )
        for column in explore.ALL_CHOICES
    )


FILTER_OPTIONS_SQL = build_query_sql("""
    SELECT list_name, 1 + row_number() OVER (PARTITION BY list_name ORDER BY choice) AS sort_no,
           choice
    FROM (SELECT 'country' AS list_name, country AS choice FROM typed
          UNION SELECT 'sector', sector FROM typed)
    WHERE choice IS NOT NULL
    UNION ALL VALUES ('country', 1, 'All Countries'), ('sector', 1, 'All Sectors')""")


def sector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drill-down sector options for each country selection."""
    return explore.sector_options_by_country(load(spark, data_dir, "holdings"))


SECTOR_OPTIONS_SQL = build_query_sql("""
    SELECT *, row_number() OVER (PARTITION BY country_choice ORDER BY sector) AS sort_no
    FROM (SELECT country AS country_choice, sector FROM typed UNION SELECT NULL, sector FROM typed)
    WHERE sector IS NOT NULL""")


def symbol_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drill-down symbol options for each country and sector selection."""
    return explore.symbol_options_by_choice(load(spark, data_dir, "holdings"))


SYMBOL_OPTIONS_SQL = build_query_sql("""
    SELECT *, row_number() OVER (PARTITION BY country_choice, sector ORDER BY symbol) AS sort_no
    FROM (SELECT country AS country_choice, sector, symbol FROM typed
          UNION SELECT NULL, sector, symbol FROM typed)
    WHERE sector IS NOT NULL AND symbol IS NOT NULL""")


def company_drilldown(
    spark: SparkSession,
    data_dir: str,
    sector: str = "Digital Systems",
    symbol: str = "ZQABX",
    country: str | None = "Veldoria",
) -> DataFrame:
    """Return the formatted profile of the selected company."""
    raw_holdings = load_raw(spark, data_dir, "holdings")
    # Cleaning only turns text into null, so it is safe to filter first for predicate pushdown.
    holdings = add_derived_measures(
        clean(explore.filter_holdings(raw_holdings, country, sector, symbol))
    )
    return explore.company_drilldown(holdings, sector, symbol, country).drop(
        "sector", "symbol"
    )


COMPANY_DRILLDOWN_SQL = build_query_sql(f"""
    SELECT {_PROFILE} FROM typed
    WHERE country = 'Veldoria' AND sector = 'Digital Systems' AND symbol = 'ZQABX'
    ORDER BY row_id LIMIT 1""")


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted profile of every selectable company."""
    return publish_profiles(
        load(spark, data_dir, "holdings"), create_scratch_folder(spark)
    )


COMPANY_PROFILES_SQL = build_query_sql(f"""
    SELECT sector, symbol, {_PROFILE} FROM typed WHERE sector IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY sector, symbol)""")
