"""Queries over month-end portfolio statements."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import portfolios
from stakemap.operators.overlap import find_overlapping_portfolios
from stakemap.operators.returns import sector_returns
from stakemap.plans.allocations import load_allocations, publish_allocations
from stakemap.queries.views import (
    LOCATION_COLUMNS_SQL,
    nan_to_null_sql,
    safe_divide_sql,
    same_location_sql,
    build_query_sql,
    total,
)
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load, load_all


def portfolio_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector and country allocations per portfolio and statement date."""
    folder = create_scratch_folder(spark)
    publish_allocations(
        *load_all(spark, data_dir, "portfolio_positions", "holdings"), folder
    )
    return load_allocations(spark, folder)


PORTFOLIO_ALLOCATIONS_SQL = build_query_sql(f"""
    SELECT portfolio_id, as_of, dimension, group_name, {total("weight")} AS total_weight,
           count(DISTINCT symbol) AS num_companies
    FROM (SELECT p.*, unnest(['sector', 'country']) AS dimension,
                 unnest([sector, country]) AS group_name
          FROM positions p LEFT JOIN first_rows USING (symbol))
    GROUP BY ALL""")


def portfolio_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's top 20 geocoded headquarters cities by weight."""
    tables = load_all(
        spark, data_dir, "portfolio_positions", "holdings", "location_cache"
    )
    return portfolios.top_cities(*tables)


PORTFOLIO_TOP_CITIES_SQL = build_query_sql(f"""
    SELECT *, row_number() OVER (
               PARTITION BY portfolio_id ORDER BY round(total_weight, 12) DESC, {LOCATION_COLUMNS_SQL}) AS rank_no
    FROM (SELECT portfolio_id, as_of, c.*, {total("p.weight")} AS total_weight,
                 count(DISTINCT symbol) AS num_companies
          FROM positions p JOIN latest_dates USING (portfolio_id, as_of)
          JOIN first_rows h USING (symbol) JOIN points c ON {same_location_sql("h", "c")} GROUP BY ALL)
    QUALIFY rank_no <= 20""")


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's turnover and position changes between consecutive statements."""
    return portfolios.compute_turnover(load(spark, data_dir, "portfolio_positions"))


PORTFOLIO_TURNOVER_SQL = build_query_sql(
    """
    SELECT portfolio_id, as_of, previous_as_of, count(*) - count(was) AS num_added,
           count(*) - count(share) AS num_dropped, count(share + was) AS num_kept,
           sum(abs(coalesce(share, 0) - coalesce(was, 0))) / 2 AS turnover
    FROM (SELECT * FROM steps JOIN shares USING (portfolio_id, as_of))
    FULL JOIN (SELECT d.*, symbol, share AS was FROM steps d JOIN shares s
               ON s.portfolio_id = d.portfolio_id AND s.as_of = previous_as_of)
    USING (portfolio_id, as_of, previous_as_of, symbol) GROUP BY ALL""",
    steps="""
    SELECT *, lag(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS previous_as_of
    FROM (SELECT DISTINCT portfolio_id, as_of FROM shares) QUALIFY previous_as_of IS NOT NULL""",
)


def portfolio_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's active share against the benchmark, by company and by sector."""
    return portfolios.compute_active_share(
        *load_all(spark, data_dir, "portfolio_positions", "holdings")
    )


# Constituents absent from a statement contribute their full benchmark weight (`broad`),
# which totals 1 minus the benchmark weight of the constituents it holds.
_DISTANCE = "(sum(abs(share - coalesce(broad, 0))) + 1 - coalesce(sum(broad), 0)) / 2"

PORTFOLIO_ACTIVE_SHARE_SQL = build_query_sql(
    f"""
    SELECT * FROM (
        SELECT portfolio_id, as_of, count(*) AS num_companies, {_DISTANCE} AS active_share
        FROM shares LEFT JOIN broad_shares USING (symbol) GROUP BY ALL)
    JOIN (
        SELECT portfolio_id, as_of, {_DISTANCE} AS sector_active_share
        FROM (SELECT portfolio_id, as_of, [sector] AS kind, sum(share) AS share
              FROM shares LEFT JOIN first_rows USING (symbol) GROUP BY ALL)
        LEFT JOIN (SELECT [sector] AS kind, sum(broad) AS broad
                   FROM broad_shares JOIN first_rows USING (symbol) GROUP BY ALL) USING (kind)
        GROUP BY ALL)
    USING (portfolio_id, as_of)""",
    broad_shares="""
    SELECT symbol, sum(weight) / sum(sum(weight)) OVER () AS broad FROM typed
    WHERE symbol IS NOT NULL GROUP BY symbol HAVING sum(weight) > 0 AND isfinite(sum(weight))""",
)


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all portfolio pairs with at least 50% overlap by weight."""
    return find_overlapping_portfolios(load(spark, data_dir, "portfolio_positions"))


PORTFOLIO_OVERLAP_SQL = build_query_sql(
    """
    SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b,
           sum(least(a.share, b.share)) AS overlap, count(*) AS common_companies
    FROM held a JOIN held b ON a.symbol = b.symbol AND a.portfolio_id < b.portfolio_id
    GROUP BY ALL HAVING round(overlap, 9) >= 0.5""",
    held="SELECT * FROM shares JOIN latest_dates USING (portfolio_id, as_of)",
)


def fund_look_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each statement's underlying companies through up to eight levels of nested funds."""
    return portfolios.compute_look_through(load(spark, data_dir, "portfolio_positions"))


FUND_LOOK_THROUGH_SQL = build_query_sql(
    f"""
    SELECT portfolio_id, as_of, symbol, {nan_to_null_sql("sum(weight)")} AS effective_weight,
           min(links) AS min_links
    FROM paths WHERE symbol IS NOT NULL GROUP BY ALL""",
    paths="""
    SELECT portfolio_id, as_of, symbol, fund_id, weight, 0 AS links FROM positions
    WHERE weight IS NOT NULL
    UNION ALL
    SELECT a.portfolio_id, a.as_of, p.symbol, p.fund_id, a.weight * p.weight, links + 1
    FROM paths a JOIN positions p ON p.portfolio_id = a.fund_id AND p.as_of = a.as_of
    WHERE a.symbol IS NULL AND p.weight IS NOT NULL AND links < 8""",
)


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's normalized weights before and after a 10% cap per company."""
    return portfolios.cap_weights(load(spark, data_dir, "portfolio_positions"))


def portfolio_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector contributions to each statement's price return over the following month."""
    tables = load_all(
        spark, data_dir, "portfolio_positions", "holdings", "holding_updates"
    )
    return sector_returns(*tables)


PORTFOLIO_SECTOR_RETURNS_SQL = build_query_sql(
    f"""
    SELECT portfolio_id, as_of, sector, sum(share) AS share,
           {total("IF(gain IS NULL, NULL, share)")} AS priced_share,
           {total("share * gain")} AS contribution,
           {safe_divide_sql("contribution", "priced_share")} AS sector_return
    FROM (SELECT *, CASE WHEN opening > 0 AND closing > 0 AND isfinite(opening + closing)
                              AND last_day(as_of + INTERVAL 1 MONTH)
                                  <= (SELECT max(changed_at)::DATE FROM valid_updates)
                         THEN closing / opening - 1 END AS gain FROM priced)
    GROUP BY portfolio_id, as_of, sector""",
    priced="""
    SELECT s.*, first(sector ORDER BY recency) FILTER (day <= as_of) AS sector,
           first(currentprice ORDER BY recency) FILTER (day <= as_of) AS opening,
           first(currentprice ORDER BY recency)
               FILTER (day <= last_day(as_of + INTERVAL 1 MONTH)) AS closing
    FROM shares s LEFT JOIN (
        SELECT symbol, IF(op = 'upsert', sector, NULL) AS sector,
               IF(op = 'upsert', currentprice, NULL) AS currentprice,
               coalesce(changed_at::DATE, '-infinity') AS day,
               row_number() OVER (ORDER BY changed_at DESC, update_id DESC) AS recency
        FROM timeline) USING (symbol)
    GROUP BY ALL""",
)
