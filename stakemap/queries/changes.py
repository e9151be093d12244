"""Merge, history and point-in-time queries over holding updates."""

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import history
from stakemap.operators.portfolios import deduplicate_positions
from stakemap.plans.curated import publish_history
from stakemap.plans.current_holdings import CurrentHoldings, merge_by_month
from stakemap.queries.views import (
    ALLOCATION_METRICS_SQL,
    LOCATION_COLUMNS_SQL,
    build_query_sql,
    total,
)
from stakemap.schemas import ATTRIBUTE_COLUMNS, SUMMARY_COLUMN
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load, load_all, load_raw

_NEWEST_FIRST = "ORDER BY changed_at DESC, update_id DESC"


def _load_holdings_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "holdings", "holding_updates")


def merge_holding_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all upserts and deletes into the stored holdings table and return the result."""
    holdings = load(spark, data_dir, "holdings")
    table = CurrentHoldings.start_from(
        holdings, create_scratch_folder(spark), (*ATTRIBUTE_COLUMNS, SUMMARY_COLUMN)
    )
    table.merge(load_raw(spark, data_dir, "holding_updates"))
    return table.read()


MERGE_HOLDING_UPDATES_SQL = build_query_sql(
    """
    SELECT c.*, longbusinesssummary FROM current_rows c LEFT JOIN first_rows USING (symbol)"""
)


def incremental_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored country summary after each monthly batch of updates."""
    updates = load_raw(spark, data_dir, "holding_updates")
    return merge_by_month(
        load(spark, data_dir, "holdings"), updates, create_scratch_folder(spark)
    )


INCREMENTAL_COUNTRY_SUMMARY_SQL = build_query_sql(
    f"""
    SELECT batch_month, country, {total("weight")} AS total_weight, count(*) AS num_companies
    FROM (SELECT * FROM months JOIN timeline
          ON received_at IS NULL OR date_trunc('month', received_at) <= batch_month
          QUALIFY row_number() OVER (PARTITION BY batch_month, symbol {_NEWEST_FIRST}) = 1)
    WHERE op = 'upsert' GROUP BY ALL""",
    months="""
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS batch_month
    FROM holding_updates""",
)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company's classification and headquarters."""
    return publish_history(
        *_load_holdings_and_updates(spark, data_dir), create_scratch_folder(spark)
    )


COMPANY_HISTORY_SQL = build_query_sql(
    f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY changed_at NULLS FIRST)
           AS version_no, sector, industry, {LOCATION_COLUMNS_SQL}, changed_at AS valid_from, valid_to
    FROM (SELECT *, lead(changed_at) OVER (PARTITION BY symbol ORDER BY changed_at NULLS FIRST)
                    AS valid_to FROM turns)
    WHERE op = 'upsert'""",
    turns=f"""
    SELECT * FROM (
        SELECT *, CASE WHEN op = 'upsert' THEN [sector, industry, {LOCATION_COLUMNS_SQL}] END AS tracked
        FROM timeline
        QUALIFY row_number() OVER (PARTITION BY symbol, changed_at ORDER BY update_id DESC) = 1)
    QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY symbol ORDER BY changed_at NULLS FIRST)""",
)


def daily_sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day sector allocation for each day with changes."""
    return history.daily_sector_allocation(*_load_holdings_and_updates(spark, data_dir))


DAILY_SECTOR_ALLOCATION_SQL = build_query_sql(f"""
    SELECT as_of, sector, {ALLOCATION_METRICS_SQL}
    FROM (SELECT DISTINCT changed_at::DATE AS as_of FROM valid_updates)
    JOIN (SELECT *, lag(changed_at) OVER (PARTITION BY symbol {_NEWEST_FIRST}) AS replaced_at
          FROM timeline)
    ON coalesce(changed_at::DATE, '-infinity') <= as_of
    AND as_of < coalesce(replaced_at::DATE, 'infinity')
    WHERE op = 'upsert' GROUP BY ALL""")


def positions_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to its company's sector, price and market cap as of the statement date."""
    positions = load(spark, data_dir, "portfolio_positions").where("symbol IS NOT NULL")
    return history.join_point_in_time(
        deduplicate_positions(positions, "symbol"),
        *_load_holdings_and_updates(spark, data_dir),
    )


POSITIONS_POINT_IN_TIME_SQL = build_query_sql(f"""
    SELECT position_id, portfolio_id, as_of, p.symbol,
           CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'delete' THEN 'deleted'
                WHEN update_id IS NULL THEN 'holdings' ELSE 'update' END AS origin,
           update_id, IF(op = 'upsert', sector, NULL) AS sector,
           IF(op = 'upsert', currentprice, NULL) AS currentprice,
           IF(op = 'upsert', marketcap, NULL) AS marketcap
    FROM positions p LEFT JOIN timeline t
    ON t.symbol = p.symbol AND coalesce(changed_at::DATE, '-infinity') <= as_of
    WHERE p.symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_id {_NEWEST_FIRST}) = 1""")
