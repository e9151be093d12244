"""Queries that replay a full table through a streaming job and return its stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakemap.operators import live_reports
from stakemap.operators.live_reports import LiveReport
from stakemap.plans.current_holdings import CurrentHoldings
from stakemap.plans.location_cache import load_cache
from stakemap.queries.staging import create_folder_with_cache
from stakemap.queries.views import (
    MARKETCAP_ORDER_SQL,
    LOCATION_COLUMNS_SQL,
    SECTOR_METRICS_SQL,
    same_location_sql,
    build_query_sql,
    total,
)
from stakemap.schemas import ATTRIBUTE_COLUMNS
from stakemap.sources.growing import read_appended
from stakemap.sources.scratch import create_scratch_folder
from stakemap.sources.tables import load, load_raw
from stakemap.streaming import deliveries, geocoder, updates
from stakemap.streaming.runner import replay


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay a table through a streaming job, ordered by its first column (the ID)."""
    df = load_raw(spark, data_dir, table)
    replay(df, df.columns[0], f"{create_scratch_folder(spark)}/inbox", job)


def _init_current_holdings(
    spark: SparkSession, data_dir: str, *columns: str
) -> CurrentHoldings:
    holdings = load(spark, data_dir, "holdings")
    return CurrentHoldings.start_from(holdings, create_scratch_folder(spark), columns)


def _run_live_report(
    spark: SparkSession, data_dir: str, report: LiveReport, *columns: str
) -> DataFrame:
    table = _init_current_holdings(spark, data_dir, *report.by, *columns)
    job = partial(updates.merge_updates, table=table, reports=[report])
    _replay_table(spark, data_dir, "holding_updates", job)
    return table.store.read(report.name)


def stream_holding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a country summary for each holdings file as it arrives."""
    folder = create_scratch_folder(spark)
    _replay_table(
        spark,
        data_dir,
        "holding_files",
        partial(deliveries.transform_files, folder=folder),
    )
    return read_appended(
        deliveries.get_deliveries_store(spark, folder), "country_summary"
    )


def stream_enrich_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming upserts with derived measures and cached coordinates."""
    folder = create_scratch_folder(spark)
    cache = load(spark, data_dir, "location_cache")
    job = partial(updates.enrich_updates, cache=cache, folder=folder)
    _replay_table(spark, data_dir, "holding_updates", job)
    return read_appended(updates.get_enriched_store(spark, folder), "enriched")


STREAM_ENRICH_UPDATES_SQL = build_query_sql(
    f"""
    SELECT u.* EXCLUDE (op, received_at), marketcap / 1e9 AS marketcapbillions,
           weight * 100 AS weightpercent, full_location, lat, lon
    FROM valid_updates u LEFT JOIN cache c ON {same_location_sql("u", "c")} WHERE op = 'upsert'"""
)


def stream_current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of upserts and deletes into the current holdings table."""
    table = _init_current_holdings(spark, data_dir, *ATTRIBUTE_COLUMNS)
    _replay_table(
        spark, data_dir, "holding_updates", partial(updates.merge_updates, table=table)
    )
    return table.read()


STREAM_CURRENT_HOLDINGS_SQL = build_query_sql("SELECT * FROM current_rows")


def stream_sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sector summary from a stream of holding updates."""
    report = live_reports.sector_summary()
    return _run_live_report(
        spark, data_dir, report, "weight", "revenuegrowth", "marketcap"
    )


STREAM_SECTOR_SUMMARY_SQL = build_query_sql(f"""
    SELECT sector, {SECTOR_METRICS_SQL} FROM current_rows GROUP BY ALL""")


def stream_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 headquarters cities by market cap from a stream of holding updates."""
    report = live_reports.top_cities(load(spark, data_dir, "location_cache"))
    return _run_live_report(spark, data_dir, report, "marketcap")


STREAM_TOP_CITIES_SQL = build_query_sql(f"""
    SELECT c.*, lat, lon
    FROM (SELECT {LOCATION_COLUMNS_SQL}, {total("marketcap")} AS total_marketcap, count(*) AS num_companies,
                 row_number() OVER (ORDER BY {MARKETCAP_ORDER_SQL}) AS rank_no
          FROM current_rows WHERE marketcap IS NOT NULL GROUP BY {LOCATION_COLUMNS_SQL}) c
    LEFT JOIN points p ON {same_location_sql("c", "p")} WHERE rank_no <= 20""")


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per company, excluding late updates."""
    folder = create_scratch_folder(spark)
    _replay_table(
        spark, data_dir, "holding_updates", partial(updates.daily_prices, folder=folder)
    )
    return updates.load_daily_prices(spark, folder)


STREAM_DAILY_PRICES_SQL = build_query_sql("""
    SELECT symbol, changed_at::DATE AS price_date,
           first(currentprice ORDER BY changed_at, update_id) AS open_price,
           max(currentprice) AS high_price, min(currentprice) AS low_price,
           last(currentprice ORDER BY changed_at, update_id) AS close_price, count(*) AS num_updates
    FROM valid_updates
    WHERE op = 'upsert' AND currentprice > 0 AND received_at <= changed_at + INTERVAL 24 HOUR
    GROUP BY ALL""")


def stream_location_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming geocoder results to the location cache, with each new row's response ID."""
    folder = create_folder_with_cache(spark, data_dir)
    holdings = load(spark, data_dir, "holdings")
    job = partial(geocoder.grow_cache, holdings=holdings, folder=folder)
    _replay_table(spark, data_dir, "geocode_responses", job)
    return load_cache(spark, folder, with_response_id=True)


STREAM_LOCATION_CACHE_SQL = build_query_sql(f"""
    SELECT *, NULL::BIGINT AS response_id FROM cache
    UNION ALL
    SELECT {LOCATION_COLUMNS_SQL}, full_location, lat, lon, response_id
    FROM uncached JOIN outcomes USING (full_location) WHERE outcome = 'ok'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY full_location)""")


def stream_geocode_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily geocoder usage and failures against the lookup budget."""
    folder = create_scratch_folder(spark)
    _replay_table(
        spark,
        data_dir,
        "geocode_responses",
        partial(geocoder.track_usage, folder=folder),
    )
    return geocoder.get_usage_store(spark, folder).read("usage")


STREAM_GEOCODE_USAGE_SQL = build_query_sql("""
    SELECT requested_at::DATE AS request_date, count(*) FILTER (outcome = 'ok') AS num_ok,
           count(*) FILTER (outcome = 'no_result') AS num_empty,
           count(*) FILTER (outcome = 'error') AS num_failed, num_ok + num_empty AS num_charged,
           count(DISTINCT full_location) AS num_labels, num_charged > 50 AS over_budget
    FROM outcomes GROUP BY request_date""")
