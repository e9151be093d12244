"""Approximate aggregations that trade accuracy for a single pass and a small shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from stakemap.functions.values import is_finite, is_positive_finite
from stakemap.operators.allocation import filter_grain
from stakemap.schemas import LOCATION_COLUMNS

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
QUANTILE_MEASURES = ("marketcap", "revenuegrowth", "weight")

# 2**14 HyperLogLog registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_company_counts(holdings: DataFrame) -> DataFrame:
    """Estimate distinct companies and cities for every combination of sector and country filters.

    Sketches are built once per sector and country, and merged for the coarser grains.
    """
    city_hash_sql = f"IF(city IS NULL, NULL, xxhash64({', '.join(LOCATION_COLUMNS)}, state IS NULL))"
    sketches = holdings.groupBy("sector", "country").agg(
        count("*").alias("num_holdings"),
        expr(f"hll_sketch_agg(symbol, {_HLL_LG_CONFIG_K}) AS companies"),
        expr(f"hll_sketch_agg({city_hash_sql}, {_HLL_LG_CONFIG_K}) AS cities"),
    )
    counts = sketches.cube("sector", "country").agg(
        filter_grain().alias("grain"),
        expr("sum(num_holdings) AS num_holdings"),
        expr("hll_sketch_estimate(hll_union_agg(companies)) AS est_companies"),
        expr("hll_sketch_estimate(hll_union_agg(cities)) AS est_cities"),
    )
    return counts.select("grain", *counts.drop("grain").columns)


def estimate_sector_quantiles(
    holdings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of market cap, revenue growth and weight for each sector."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = (
        holdings.unpivot("sector", list(QUANTILE_MEASURES), "measure_name", "value")
        .where(is_finite("value"))
        .groupBy("sector", "measure_name")
        .agg(
            count("*").alias("num_values"),
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias("values"),
        )
    )
    exploded_percentiles = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return estimates.select("*", exploded_percentiles.alias("pct", "est_value")).select(
        "sector", "measure_name", "pct", "num_values", "est_value"
    )


def find_heavy_hitter_cities(
    holdings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the locations with at least ``min_share`` of total market cap, within ``tolerance``.

    Partial aggregation already reduces each task to one row per location, so the totals are exact.
    The tolerance only prevents rounding errors from dropping a city at the threshold.
    """
    valid_holdings = holdings.where(is_positive_finite("marketcap"))
    return (
        valid_holdings.groupBy(*LOCATION_COLUMNS)
        .agg(F.sum("marketcap").alias("est_marketcap"))
        .withColumn("all_marketcap", valid_holdings.select(F.sum("marketcap")).scalar())
        .where(
            col("est_marketcap") >= (min_share - tolerance / 2) * col("all_marketcap")
        )
    )
