"""Analytics over the month-end statements of many portfolios.

A *statement* is one portfolio's positions on one date. Its *shares* are its weights summed per
symbol, filtered to positive finite values and normalized to sum to 1. Statement sizes can be
heavily skewed, so totals are computed with an aggregation and a join, never with a window.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    least,
    lit,
    min_by,
    signum,
    try_divide,
    when,
)

from stakemap.functions.ordering import descending_with_tiebreakers
from stakemap.functions.values import is_positive_finite, nan_to_null
from stakemap.operators.cities import TOP_CITIES, deduplicate_location_points
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.operators.ranking import top_n
from stakemap.operators.totals import (
    COMPANY_COUNT_METRIC,
    WEIGHT_METRIC,
    compute_subtotals,
    without_nan,
)
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS, STATEMENT_KEY
from stakemap.sources.scratch import materialize

WEIGHT_CAP = 0.1
MAX_FUND_DEPTH = 8


def deduplicate_positions(positions: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered positions, returning the position ID, statement key and given columns."""
    return positions.select("position_id", *STATEMENT_KEY, *columns).distinct()


def get_latest_statements(positions: DataFrame) -> DataFrame:
    """Return the positions in each portfolio's most recent statement."""
    latest_dates = positions.groupBy("portfolio_id").agg(F.max("as_of").alias("as_of"))
    return null_safe_join(positions, latest_dates, STATEMENT_KEY, "left_semi")


def symbol_weights(positions: DataFrame) -> DataFrame:
    """Sum lot weights per statement and symbol. Funds and cash are grouped under the null symbol."""
    lots = deduplicate_positions(positions, "symbol", "weight")
    return lots.groupBy(*STATEMENT_KEY, "symbol").agg(F.sum("weight").alias("weight"))


def statement_shares(positions: DataFrame) -> DataFrame:
    """Compute each statement's ``share`` per symbol, counting those symbols as ``num_companies``."""
    weights = symbol_weights(positions.where("symbol IS NOT NULL"))
    valid_weights = weights.where(is_positive_finite("weight"))
    totals = compute_subtotals(
        valid_weights, STATEMENT_KEY, WEIGHT_METRIC | COMPANY_COUNT_METRIC
    )
    return materialize(
        null_safe_join(valid_weights, totals, STATEMENT_KEY).selectExpr(
            *STATEMENT_KEY, "symbol", "weight / total_weight AS share", "num_companies"
        )
    )


def compute_allocations(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each statement's weight and company count by sector and by country."""
    classifications = get_first_row_per_symbol(holdings, "sector", "country")
    by_dimension = null_safe_join(
        symbol_weights(positions), classifications, ["symbol"], "left"
    ).unpivot(
        [*STATEMENT_KEY, "symbol", "weight"],
        ["sector", "country"],
        "dimension",
        "group_name",
    )
    group_keys = [*STATEMENT_KEY, "dimension", "group_name"]
    return without_nan(
        compute_subtotals(
            by_dimension, group_keys, WEIGHT_METRIC | COMPANY_COUNT_METRIC
        )
    )


def top_cities(
    positions: DataFrame, holdings: DataFrame, cache: DataFrame, n: int = TOP_CITIES
) -> DataFrame:
    """Return the top ``n`` geocoded headquarters cities by weight in each latest statement."""
    headquarters = null_safe_join(
        get_first_row_per_symbol(holdings, *LOCATION_COLUMNS),
        deduplicate_location_points(cache),
        LOCATION_COLUMNS,
    )
    geocoded = null_safe_join(
        symbol_weights(get_latest_statements(positions)), headquarters, ["symbol"]
    )
    cities = without_nan(
        compute_subtotals(
            geocoded,
            [*STATEMENT_KEY, *LOCATION_COLUMNS, *COORDINATE_COLUMNS],
            WEIGHT_METRIC | COMPANY_COUNT_METRIC,
        )
    )
    ranked = top_n(
        cities,
        descending_with_tiebreakers("round(total_weight, 12)", *LOCATION_COLUMNS),
        n,
        ["portfolio_id"],
    )
    return ranked.select("portfolio_id", "rank_no", *cities.columns[1:])


def compute_turnover(positions: DataFrame) -> DataFrame:
    """Compute turnover and count the symbols added, dropped and kept since the previous statement."""
    shares = statement_shares(positions)
    previous_as_of = lag("as_of").over(
        Window.partitionBy("portfolio_id").orderBy("as_of")
    )
    # Each period needs the shares of both the current and the previous statement.
    periods = (
        shares.select(*STATEMENT_KEY)
        .distinct()
        .withColumn("previous_as_of", previous_as_of)
        .where("previous_as_of IS NOT NULL")
        .selectExpr("*", "stack(2, as_of, 1, previous_as_of, -1) AS (held_on, sign)")
    )
    period_keys = [*STATEMENT_KEY, "previous_as_of"]
    return (
        null_safe_join(
            shares.withColumnRenamed("as_of", "held_on"),
            periods,
            ["portfolio_id", "held_on"],
        )
        .groupBy(*period_keys, "symbol")
        .agg(expr("sum(sign) AS presence"), expr("sum(sign * share) AS change"))
        .groupBy(*period_keys)
        .agg(
            expr("count_if(presence > 0) AS num_added"),
            expr("count_if(presence < 0) AS num_dropped"),
            expr("count_if(presence = 0) AS num_kept"),
            expr("least(sum(abs(change)) / 2, 1) AS turnover"),
        )
    )


def compute_active_share(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each statement's active share by company and by sector, with ``holdings`` as benchmark.

    Half the sum of absolute differences equals the mean of both sides' totals minus their overlap,
    so only the statement's own symbols are needed. A side totals 1, or 0 if it has no shares.
    """
    benchmark = materialize(
        holdings.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            min_by("sector", "row_id").alias("sector"), F.sum("weight").alias("weight")
        )
        .withColumn("weight", when(is_positive_finite("weight"), col("weight")))
    )
    benchmark_weight = benchmark.agg(F.sum("weight")).first()[0]
    max_active_share = 1 if benchmark_weight else 0.5
    benchmark = benchmark.select(
        "symbol", "sector", (col("weight") / benchmark_weight).alias("broad")
    )
    sector_shares = (
        null_safe_join(statement_shares(positions), benchmark, ["symbol"], "left")
        .groupBy(*STATEMENT_KEY, "num_companies", "sector")
        .agg(
            expr("sum(share) AS share"),
            expr("sum(least(share, nvl(broad, 0))) AS common"),
        )
    )
    benchmark_sectors = benchmark.groupBy("sector").agg(F.sum("broad").alias("broad"))
    return (
        null_safe_join(sector_shares, benchmark_sectors, ["sector"], "left")
        .groupBy(*STATEMENT_KEY, "num_companies")
        .agg(
            expr(f"greatest({max_active_share} - sum(common), 0) AS active_share"),
            expr(
                f"greatest({max_active_share} - sum(greatest(least(share, nvl(broad, 0)), common)), 0)"
                " AS sector_active_share"
            ),
        )
    )


def cap_weights(positions: DataFrame, cap: float = WEIGHT_CAP) -> DataFrame:
    """Cap every share, redistributing the excess pro rata until none exceeds the cap.

    If the ``j`` largest shares are capped, the rest are scaled by ``(1 - j * cap) / their sum``.
    The final weights use the largest such factor, and fewer than ``1 / cap`` shares can be capped.
    A statement with too few companies to stay under the cap gets equal weights.
    """
    max_rank = math.ceil(1 / cap)
    shares = statement_shares(positions)
    top_shares = top_n(
        shares, descending_with_tiebreakers("share", "symbol"), max_rank, STATEMENT_KEY
    )
    # Collapse lower-ranked shares into one row, limiting window partitions to ``max_rank + 1`` rows.
    shares_by_rank = (
        null_safe_join(
            shares,
            top_shares.drop("share", "num_companies"),
            [*STATEMENT_KEY, "symbol"],
            "left",
        )
        .groupBy(*STATEMENT_KEY, expr(f"nvl(rank_no - 1, {max_rank})").alias("cut"))
        .agg(F.sum("share").alias("share"))
    )
    uncapped_total = F.sum("share").over(
        Window.partitionBy(*STATEMENT_KEY).orderBy(desc("cut"))
    )
    scale_factors = (
        shares_by_rank.withColumn(
            "factor", try_divide(1 - col("cut") * cap, uncapped_total)
        )
        .groupBy(*STATEMENT_KEY)
        .agg(F.max("factor").alias("factor"))
    )
    capped_weight = when(
        col("num_companies") <= 1 / cap, 1 / col("num_companies")
    ).otherwise(least(lit(cap), col("factor") * col("share")))
    return null_safe_join(shares, scale_factors, STATEMENT_KEY).select(
        *STATEMENT_KEY,
        "symbol",
        col("share").alias("original_weight"),
        capped_weight.alias("capped_weight"),
    )


def compute_look_through(
    positions: DataFrame, max_depth: int = MAX_FUND_DEPTH
) -> DataFrame:
    """Compute each statement's effective weight in every company held directly or through funds.

    Paths are never enumerated. Each iteration propagates aggregated statement-to-fund weights by
    one hop, and only the final result is expanded into the funds' companies. Cycles are followed
    up to ``max_depth`` hops. Paths are aggregated separately by sign until the end, so infinite
    weights combine as they would if each path were evaluated individually.
    """
    weighted_positions = positions.where("weight IS NOT NULL")
    edges = materialize(
        deduplicate_positions(weighted_positions, "symbol", "fund_id", "weight")
        .withColumn("fund_id", expr("IF(symbol IS NULL, fund_id, NULL)"))
        .groupBy(*STATEMENT_KEY, "symbol", "fund_id", signum("weight").alias("sign"))
        .agg(F.sum("weight").alias("weight"))
    )
    fund_edges = (
        edges.where("fund_id IS NOT NULL").drop("symbol").withColumn("links", lit(1))
    )
    company_edges = (
        edges.where("symbol IS NOT NULL").drop("fund_id").withColumn("links", lit(0))
    )

    fund_exposures = fund_edges.where(lit(max_depth > 0))
    for _ in range(max_depth - 1):
        fund_exposures = _combine_direct_and_indirect(
            fund_edges, fund_exposures, "fund_id", signum("weight").alias("sign")
        )
    return _combine_direct_and_indirect(company_edges, fund_exposures, "symbol").select(
        *STATEMENT_KEY,
        "symbol",
        nan_to_null("weight").alias("effective_weight"),
        col("links").alias("min_links"),
    )


def _combine_direct_and_indirect(
    direct: DataFrame,
    fund_exposures: DataFrame,
    target_column: str,
    *extra_keys: Column,
) -> DataFrame:
    """Sum each statement's direct holdings and its indirect holdings through funds."""
    fund_holdings = direct.selectExpr(
        "portfolio_id AS fund_id",
        "as_of",
        f"{target_column} AS held",
        "weight AS part",
        "links AS more",
    )
    indirect = null_safe_join(
        fund_exposures, fund_holdings, ["fund_id", "as_of"]
    ).selectExpr(
        *STATEMENT_KEY,
        f"held AS {target_column}",
        "weight * part AS weight",
        "links + more AS links",
    )
    return (
        union_by_name([direct, indirect])
        .groupBy(*STATEMENT_KEY, target_column, *extra_keys)
        .agg(F.sum("weight").alias("weight"), F.min("links").alias("links"))
    )
