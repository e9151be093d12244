"""Portfolio summaries by sector and country.

Each summary takes either enriched rows, or typed holdings together with the location cache.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, struct

from stakemap.functions.formatting import two_decimals
from stakemap.functions.ordering import ascending, descending_with_tiebreakers
from stakemap.functions.values import nan_to_null, safe_divide
from stakemap.operators.enrich import MARKETCAP_BILLIONS_SQL
from stakemap.operators.ranking import window_row_number
from stakemap.operators.totals import (
    COMPANY_COUNT_METRIC,
    WEIGHT_METRIC,
    compute_subtotals,
    without_nan,
)
from stakemap.schemas import column_names

SECTOR_METRICS = ("total_weight", "avg_marketcap_bil", "num_companies")
SORT_DIRECTIONS = ("ascending", "descending")


def sector_summary(
    holdings: DataFrame, cache: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sector weight, unweighted mean growth, mean cap in billions and company count."""
    billions_sql = (
        "marketcapbillions"
        if "marketcapbillions" in column_names(holdings)
        else MARKETCAP_BILLIONS_SQL
    )
    metrics = {
        **WEIGHT_METRIC,
        **COMPANY_COUNT_METRIC,
        "growth_sum": "sum(revenuegrowth)",
        "growth_count": "count(revenuegrowth)",
        "billions_sum": f"sum({billions_sql})",
        "billions_count": f"count({billions_sql})",
    }
    return finalize_sector_summary(
        compute_subtotals(holdings, [*by, "sector"], metrics, cache), by
    )


def finalize_sector_summary(
    subtotals_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the sector summary, deriving its means from pre-aggregated sums and counts."""
    return subtotals_df.select(
        *by,
        "sector",
        nan_to_null("total_weight").alias("total_weight"),
        safe_divide("growth_sum", "growth_count").alias("avg_revenue_growth"),
        safe_divide("billions_sum", "billions_count").alias("avg_marketcap_bil"),
        "num_companies",
    )


def country_summary(
    holdings: DataFrame, cache: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the total weight and company count per headquarters country."""
    return without_nan(
        compute_subtotals(
            holdings, [*by, "country"], WEIGHT_METRIC | COMPANY_COUNT_METRIC, cache
        )
    )


def headline_metrics(holdings: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Return one row with exact distinct company, sector and country counts, and total weight."""
    weight_df = without_nan(
        compute_subtotals(holdings, [], WEIGHT_METRIC, cache)
    ).select(
        struct("total_weight", two_decimals("total_weight").alias("total_weight_text"))
    )
    counts_df = holdings.selectExpr(
        "count(DISTINCT symbol) AS total_companies",
        "count(DISTINCT sector) AS total_sectors",
        "count(DISTINCT country) AS total_countries",
    )
    return counts_df.withColumn("weight", weight_df.scalar()).select(
        *counts_df.columns, "weight.*"
    )


def rank_sectors(
    summary_df: DataFrame,
    metrics: Sequence[str] = ("total_weight",),
    directions: Sequence[str] = ("descending",),
) -> DataFrame:
    """Rank a summary's sectors for the chart, once per metric and sort direction.

    Nulls sort last in both directions, and ties are broken by sector name.
    """
    for requested, allowed in (
        (metrics, SECTOR_METRICS),
        (directions, SORT_DIRECTIONS),
    ):
        if not requested or not set(requested) <= set(allowed):
            raise ValueError(
                f"Cannot rank by {requested!r}; choose from {', '.join(allowed)}"
            )
    map_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    order_by = [
        expr(
            "IF(direction = 'ascending', metric_value, -metric_value)"
        ).asc_nulls_last(),
        *ascending("sector"),
    ]
    return (
        summary_df.selectExpr(
            "sector", f"explode(map({map_args})) AS (metric, metric_value)"
        )
        .withColumn("direction", explode(lit(list(directions))))
        .select("metric", "direction", "sector", "metric_value")
        .withColumn("rank_no", window_row_number(order_by, ["metric", "direction"]))
    )


def rank_countries(summary_df: DataFrame) -> DataFrame:
    """Rank a summary's countries by descending weight."""
    return summary_df.withColumn(
        "rank_no",
        window_row_number(descending_with_tiebreakers("total_weight", "country")),
    )


def get_or_compute_sector_summary(
    stored_df: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Return the chart metrics from the stored summary, recomputing them if any is missing."""
    has_metrics = column_names(stored_df).issuperset(SECTOR_METRICS)
    return (stored_df if has_metrics else sector_summary(enriched_df)).select(
        "sector", *SECTOR_METRICS
    )


def get_or_compute_country_summary(
    stored_df: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Return the chart weights from the stored summary, recomputing them if they are missing."""
    has_weight = "total_weight" in column_names(stored_df)
    return (stored_df if has_weight else country_summary(enriched_df)).select(
        "country", "total_weight"
    )
