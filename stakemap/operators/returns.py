"""Portfolio price returns, attributed by sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stakemap.functions.values import (
    is_positive_finite,
    safe_divide,
    total,
    to_utc_date,
)
from stakemap.operators.changes import filter_valid_updates
from stakemap.operators.history import join_point_in_time
from stakemap.operators.portfolios import statement_shares
from stakemap.schemas import STATEMENT_KEY


def sector_returns(
    positions_df: DataFrame, holdings: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Compute the buy-and-hold price return over the following month per statement and sector.

    ``contribution`` is the sector's part of the statement's return and is additive across sectors.
    A company is attributed to its sector as of the statement date, and contributes only if it has
    both a start and an end price; ``priced_share`` is the part of the sector's ``share`` that does.
    Nothing is priced if the month ends after the latest update date, since its closing prices are
    not known yet.
    """
    period_bounds_df = statement_shares(positions_df).selectExpr(
        "portfolio_id",
        "as_of AS held_from",
        "symbol",
        "share",
        "explode(array(as_of, last_day(add_months(as_of, 1)))) AS as_of",
    )
    last_update_date = (
        filter_valid_updates(updates_df)
        .agg(F.max(to_utc_date("changed_at")))
        .first()[0]
    )
    has_price = is_positive_finite("currentprice") & (
        col("as_of") <= lit(last_update_date)
    )
    price = when(has_price, col("currentprice"))
    is_start = col("as_of") == col("held_from")
    company_returns_df = (
        join_point_in_time(
            period_bounds_df, holdings, updates_df, ["sector", "currentprice"]
        )
        .groupBy("portfolio_id", "held_from", "symbol")
        .agg(
            F.max("share").alias("share"),
            F.max(when(is_start, col("sector"))).alias("sector"),
            (F.max(when(~is_start, price)) / F.max(when(is_start, price)) - 1).alias(
                "gain"
            ),
        )
    )
    return (
        company_returns_df.withColumnRenamed("held_from", "as_of")
        .groupBy(*STATEMENT_KEY, "sector")
        .agg(
            total("share").alias("share"),
            total("nvl2(gain, share, NULL)").alias("priced_share"),
            total("share * gain").alias("contribution"),
        )
        .withColumn("sector_return", safe_divide("contribution", "priced_share"))
    )
