"""Peer comparisons of companies within their industry and sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from stakemap.functions.values import is_finite, safe_divide
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import SortedGroups, compute_exact_medians
from stakemap.operators.totals import (
    COMPANY_COUNT_METRIC,
    WEIGHT_METRIC,
    build_agg_exprs,
    without_nan,
)
from stakemap.sources.scratch import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826
OUTLIER_SCORE = 3.5

# Ratios of sums, as (numerator, denominator, filter applied to both).
_RATIOS = {
    "weighted_growth": (
        "revenuegrowth * weight",
        "weight",
        "revenuegrowth IS NOT NULL AND weight > 0",
    ),
    "cap_to_ebitda": ("marketcap", "ebitda", "marketcap > 0 AND ebitda > 0"),
    "ebitda_per_employee": (
        "ebitda",
        "fulltimeemployees",
        "ebitda IS NOT NULL AND fulltimeemployees > 0",
    ),
}


def industry_fundamentals(holdings: DataFrame) -> DataFrame:
    """Compute weight, weighted growth, valuation and median market cap per sector and industry."""
    group_keys = ["sector", "industry"]
    ratios = [
        safe_divide(
            f"sum({numerator}) FILTER (WHERE {predicate})",
            f"sum({denominator}) FILTER (WHERE {predicate})",
        ).alias(name)
        for name, (numerator, denominator, predicate) in _RATIOS.items()
    ]
    metrics = holdings.groupBy(*group_keys).agg(
        *build_agg_exprs(WEIGHT_METRIC | COMPANY_COUNT_METRIC), *ratios
    )
    median_marketcaps = compute_exact_medians(
        holdings, group_keys, col("marketcap"), "median_marketcap"
    )
    return null_safe_join(without_nan(metrics), median_marketcaps, group_keys, "left")


def peer_percentiles(holdings: DataFrame) -> DataFrame:
    """Compute each company's market cap rank and percentile, and growth percentile, in its sector."""
    companies = materialize(
        get_first_row_per_symbol(
            holdings, "sector", "marketcap", "revenuegrowth"
        ).where("sector IS NOT NULL")
    )
    value_counts = (
        companies.unpivot("sector", ["marketcap", "revenuegrowth"], "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("measure", "sector", "value")
        .count()
    )
    percentiles = (
        SortedGroups.sort(value_counts, [desc("value")], ["measure", "sector"])
        .with_sums(peers=col("count"))
        .rows()
        .withColumn("percentile", expr("(peers_total - peers_before) / peers_total"))
    )
    marketcap_ranks = percentiles.where("measure = 'marketcap'").selectExpr(
        "sector",
        "value AS marketcap",
        "peers_before + 1 AS marketcap_rank",
        "percentile AS marketcap_percentile",
    )
    growth_percentiles = percentiles.where("measure = 'revenuegrowth'").selectExpr(
        "sector", "value AS revenuegrowth", "percentile AS growth_percentile"
    )
    with_ranks = null_safe_join(
        companies, marketcap_ranks, ["marketcap", "sector"], "left"
    )
    with_percentiles = null_safe_join(
        with_ranks, growth_percentiles, ["revenuegrowth", "sector"], "left"
    )
    return with_percentiles.drop("marketcap", "revenuegrowth")


def growth_outliers(holdings: DataFrame, threshold: float = OUTLIER_SCORE) -> DataFrame:
    """Return holdings whose growth has an absolute robust z-score above ``threshold`` in their sector."""
    growth = holdings.where(is_finite("revenuegrowth")).select(
        "row_id", "symbol", "sector", "revenuegrowth"
    )
    sector_medians = materialize(
        compute_exact_medians(growth, ["sector"], col("revenuegrowth"), "sector_median")
    )
    with_median = null_safe_join(growth, sector_medians, ["sector"])
    sector_mads = materialize(
        compute_exact_medians(
            with_median,
            ["sector"],
            expr("abs(revenuegrowth - sector_median)"),
            "sector_mad",
        )
    )
    z_score = safe_divide(
        "revenuegrowth - sector_median", f"{MAD_TO_SIGMA}D * sector_mad"
    )
    scored = null_safe_join(with_median, sector_mads, ["sector"]).withColumn(
        "score", z_score
    )
    return scored.where(F.abs("score") > threshold)
