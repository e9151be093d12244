"""Allocation, concentration and peer comparison queries over the full portfolio."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import allocation, estimates, issuers, peers
from stakemap.queries.views import (
    ALLOCATION_METRICS_SQL,
    nan_to_null_sql,
    safe_divide_sql,
    build_query_sql,
    total,
    words,
)
from stakemap.sources.tables import load


def allocation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocation metrics for every combination of sector and country filters."""
    return allocation.allocation_cube(load(spark, data_dir, "holdings"))


ALLOCATION_CUBE_SQL = build_query_sql(f"""
    SELECT ['sector_country', 'sector', 'country', 'all'][grouping(sector, country) + 1] AS grain,
           sector, country, {ALLOCATION_METRICS_SQL}, count(DISTINCT symbol) AS distinct_companies,
           {safe_divide_sql("total_weight", "(SELECT sum(weight) FROM typed)")} AS weight_share
    FROM typed GROUP BY CUBE (sector, country) HAVING count(*) > 0""")


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up holdings by country, state and city, with share and rank within each parent."""
    return allocation.geography_rollup(load(spark, data_dir, "holdings"))


GEOGRAPHY_ROLLUP_SQL = build_query_sql(f"""
    SELECT * EXCLUDE (cap, parent),
           {safe_divide_sql("cap", "sum(cap) OVER (PARTITION BY parent)")} AS parent_share,
           row_number() OVER (
               PARTITION BY parent ORDER BY total_marketcap DESC, country, state, city) AS rank_no
    FROM (SELECT ['city', 'state', NULL, 'country'][grouping(state, city) + 1] AS grain,
                 [[country, state], [country], NULL, []][grouping(state, city) + 1] AS parent,
                 country, state, city, {ALLOCATION_METRICS_SQL}, coalesce(sum(marketcap), 0) AS cap
          FROM typed GROUP BY country, ROLLUP (state, city))""")


def top_holdings_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's top ten holdings by weight, with their share of the sector."""
    return allocation.top_holdings_per_sector(load(spark, data_dir, "holdings"))


TOP_HOLDINGS_PER_SECTOR_SQL = build_query_sql(f"""
    SELECT sector, row_number() OVER heaviest AS rank_no, row_id, symbol, longname, weight,
           {safe_divide_sql("weight", "sum(weight) OVER whole")} AS sector_share,
           {safe_divide_sql("sum(weight) OVER heaviest", "sum(weight) OVER whole")} AS running_share
    FROM typed WHERE weight IS NOT NULL
    WINDOW whole AS (PARTITION BY sector),
           heaviest AS (PARTITION BY sector ORDER BY weight DESC, row_id)
    QUALIFY rank_no <= 10""")


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight concentration per country: HHI, top-ten share and Gini coefficient."""
    return allocation.country_concentration(load(spark, data_dir, "holdings"))


COUNTRY_CONCENTRATION_SQL = build_query_sql("""
    SELECT country, count(*) AS num_companies, sum(share ** 2) AS hhi,
           sum(share) FILTER (i > n - 10) AS top10_share, sum((2 * i - n - 1) * share / n) AS gini
    FROM (SELECT country, sum(weight) / sum(sum(weight)) OVER (PARTITION BY country) AS share,
                 row_number() OVER (PARTITION BY country ORDER BY sum(weight)) AS i,
                 count(*) OVER (PARTITION BY country) AS n
          FROM typed WHERE symbol IS NOT NULL AND weight > 0 AND isfinite(weight)
          GROUP BY country, symbol)
    GROUP BY country""")


def marketcap_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by market cap and classify them as large, mid or small cap."""
    return allocation.size_bands(load(spark, data_dir, "holdings"))


MARKETCAP_SIZE_BANDS_SQL = build_query_sql(
    """
    SELECT symbol, marketcap, count(*) OVER ahead + 1 AS rank_no,
           coalesce(sum(marketcap) OVER ahead, 0) / sum(marketcap) OVER () AS share_before,
           CASE WHEN share_before < 0.7 THEN 'large' WHEN share_before < 0.9 THEN 'mid'
                ELSE 'small' END AS size_band
    FROM first_rows WHERE marketcap > 0 AND isfinite(marketcap)
    WINDOW ahead AS (
        ORDER BY marketcap DESC, symbol ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
)


def industry_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted growth, valuation and median market cap by sector and industry."""
    return peers.industry_fundamentals(load(spark, data_dir, "holdings"))


INDUSTRY_FUNDAMENTALS_SQL = build_query_sql(f"""
    SELECT sector, industry, {total("weight")} AS total_weight, count(symbol) AS num_companies,
           {safe_divide_sql("sum(revenuegrowth * weight) FILTER (grows)", "sum(weight) FILTER (grows)")}
               AS weighted_growth,
           {safe_divide_sql("sum(marketcap) FILTER (earns)", "sum(ebitda) FILTER (earns)")} AS cap_to_ebitda,
           {safe_divide_sql("sum(ebitda) FILTER (employs)", "sum(fulltimeemployees) FILTER (employs)")}
               AS ebitda_per_employee,
           {nan_to_null_sql("(quantile_disc(marketcap, 0.5) - quantile_disc(-marketcap, 0.5)) / 2")}
               AS median_marketcap
    FROM (SELECT *, revenuegrowth IS NOT NULL AND weight > 0 AS grows,
                 marketcap > 0 AND ebitda > 0 AS earns,
                 ebitda IS NOT NULL AND fulltimeemployees > 0 AS employs FROM typed)
    GROUP BY ALL""")


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's market cap and revenue growth percentiles within its sector."""
    return peers.peer_percentiles(load(spark, data_dir, "holdings"))


PEER_PERCENTILES_SQL = build_query_sql("""
    SELECT symbol, sector,
           CASE WHEN marketcap IS NOT NULL THEN rank() OVER (
               PARTITION BY sector ORDER BY marketcap DESC) END AS marketcap_rank,
           CASE WHEN marketcap IS NOT NULL THEN cume_dist() OVER (
               PARTITION BY sector, marketcap IS NULL ORDER BY marketcap)
           END AS marketcap_percentile,
           CASE WHEN revenuegrowth IS NOT NULL THEN cume_dist() OVER (
               PARTITION BY sector, revenuegrowth IS NULL ORDER BY revenuegrowth)
           END AS growth_percentile
    FROM first_rows WHERE sector IS NOT NULL""")


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue growth outliers that distort a sector's unweighted mean."""
    return peers.growth_outliers(load(spark, data_dir, "holdings"))


GROWTH_OUTLIERS_SQL = build_query_sql("""
    SELECT *, (revenuegrowth - sector_median) / nullif(1.4826 * sector_mad, 0) AS score
    FROM (SELECT *, median(abs(revenuegrowth - sector_median)) OVER (PARTITION BY sector)
                    AS sector_mad
          FROM (SELECT row_id, symbol, sector, revenuegrowth,
                       median(revenuegrowth) OVER (PARTITION BY sector) AS sector_median
                FROM typed WHERE isfinite(revenuegrowth)))
    WHERE abs(score) > 3.5""")


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group share classes and renamed listings by issuer."""
    return issuers.issuer_groups(load(spark, data_dir, "holdings"))


ISSUER_GROUPS_SQL = build_query_sql(
    f"""
    SELECT r.symbol, min(other) AS issuer_symbol, count(DISTINCT other) AS num_symbols,
           {total("weight")} AS issuer_weight
    FROM reach r JOIN listings l ON l.symbol = other GROUP BY ALL""",
    listings=f"""
    SELECT symbol, country, weight, nullif(array_to_string({words("longname")}, ''), '') AS name
    FROM typed WHERE symbol IS NOT NULL""",
    reach="""
    SELECT symbol, symbol AS other FROM listings
    UNION
    SELECT r.symbol, b.symbol FROM reach r JOIN listings a ON a.symbol = other
    JOIN listings b ON a.name = b.name AND a.country IS NOT DISTINCT FROM b.country""",
)


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and cities for every sector and country filter combination."""
    return estimates.estimate_company_counts(load(spark, data_dir, "holdings"))


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market cap, growth and weight quantiles for each sector."""
    return estimates.estimate_sector_quantiles(load(spark, data_dir, "holdings"))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cities with approximately 0.5% or more of total market cap."""
    return estimates.find_heavy_hitter_cities(load(spark, data_dir, "holdings"))
