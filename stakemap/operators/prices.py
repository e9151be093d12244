"""Daily OHLC bars from holding updates. Bars for the same symbol and day can be merged in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stakemap.functions.values import to_utc_date
from stakemap.operators.changes import filter_valid_updates


def filter_priced_updates(updates: DataFrame) -> DataFrame:
    """Return valid upserts with a positive price."""
    return filter_valid_updates(updates).where("op = 'upsert' AND currentprice > 0")


def to_price_bars(priced_updates: DataFrame) -> DataFrame:
    """Convert each update to a single-tick bar."""
    tick = expr("struct(changed_at, update_id, currentprice AS price)")
    return priced_updates.select(
        "symbol",
        to_utc_date("changed_at").alias("price_date"),
        tick.alias("opening"),
        tick.alias("closing"),
        col("currentprice").alias("high_price"),
        col("currentprice").alias("low_price"),
        expr("1L AS num_updates"),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one per symbol and day."""
    return bars.groupBy("symbol", "price_date").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("num_updates").alias("num_updates"),
    )


def finalize_bars(bars: DataFrame) -> DataFrame:
    """Flatten merged bars into open, high, low and close price columns."""
    return bars.selectExpr(
        "symbol",
        "price_date",
        "opening.price AS open_price",
        "high_price",
        "low_price",
        "closing.price AS close_price",
        "num_updates",
    )
