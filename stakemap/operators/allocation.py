"""Portfolio allocation at multiple grains, and concentration metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from stakemap.functions.ordering import ascending, descending_with_tiebreakers
from stakemap.functions.values import is_positive_finite, safe_divide
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import SortedGroups, top_n
from stakemap.operators.totals import (
    COMPANY_COUNT_METRIC,
    MARKETCAP_METRIC,
    WEIGHT_METRIC,
    compute_subtotals,
    build_rollup_exprs,
    without_nan,
)
from stakemap.sources.scratch import materialize

# A company falls in the first band whose threshold exceeds the total share of larger companies.
SIZE_BANDS = {"large": 0.7, "mid": 0.9}

_MEASURES = WEIGHT_METRIC | MARKETCAP_METRIC | COMPANY_COUNT_METRIC


def filter_grain() -> Column:
    """Return the name of a row's grain within ``cube("sector", "country")``."""
    return expr(
        "elt(int(grouping_id()) + 1, 'sector_country', 'sector', 'country', 'all')"
    )


def allocation_cube(holdings: DataFrame) -> DataFrame:
    """Compute totals, distinct company counts and weight share over a sector and country cube."""
    cube = materialize(
        compute_subtotals(holdings, ["sector", "country", "symbol"], _MEASURES)
        .cube("sector", "country")
        .agg(
            filter_grain().alias("grain"),
            *build_rollup_exprs(_MEASURES),
            count_distinct("symbol").alias("distinct_companies"),
        )
    )
    grand_total = cube.where("grain = 'all'").select("total_weight").scalar()
    return without_nan(
        cube.withColumn("whole", grand_total).select(
            "grain",
            "sector",
            "country",
            *_MEASURES,
            "distinct_companies",
            safe_divide("total_weight", "whole").alias("weight_share"),
        )
    )


def geography_rollup(holdings: DataFrame) -> DataFrame:
    """Roll up by country, state and city, with market cap share and rank within each parent."""
    levels = ("country", "state", "city")
    grain = expr(
        "elt(1 + grouping(city) + grouping(state), 'city', 'state', 'country')"
    )
    rollup = (
        compute_subtotals(holdings, levels, _MEASURES)
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(grain.alias("grain"), *build_rollup_exprs(_MEASURES))
        .selectExpr(
            "*",
            "IF(grain = 'country', NULL, country) AS parent_country",
            "IF(grain = 'city', state, NULL) AS parent_state",
        )
    )
    ranked_by_parent = SortedGroups.sort(
        rollup,
        descending_with_tiebreakers("nanvl(total_marketcap, NULL)", *levels),
        ["grain", "parent_country", "parent_state"],
    ).with_sums(groups=lit(1), marketcap=col("total_marketcap"))
    return without_nan(
        ranked_by_parent.rows().select(
            "grain",
            *levels,
            *_MEASURES,
            safe_divide("total_marketcap", "marketcap_total").alias("parent_share"),
            expr("groups_before + 1 AS rank_no"),
        )
    )


def top_holdings_per_sector(holdings: DataFrame, n: int = 10) -> DataFrame:
    """Return each sector's top ``n`` holdings by weight, with individual and cumulative shares."""
    weighted = holdings.where("weight IS NOT NULL")
    projected = weighted.select("sector", "row_id", "symbol", "longname", "weight")
    running_weight = F.sum("weight").over(
        Window.partitionBy("sector").orderBy("rank_no")
    )
    top_holdings = top_n(
        projected, descending_with_tiebreakers("weight", "row_id"), n, ["sector"]
    )
    return null_safe_join(
        top_holdings.withColumn("so_far", running_weight),
        compute_subtotals(weighted, ["sector"], WEIGHT_METRIC),
        ["sector"],
    ).select(
        "sector",
        "rank_no",
        *projected.columns[1:],
        safe_divide("weight", "total_weight").alias("sector_share"),
        safe_divide("so_far", "total_weight").alias("running_share"),
    )


def country_concentration(holdings: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-10 share and Gini index of company weights per country."""
    valid_holdings = holdings.where(
        col("symbol").isNotNull() & is_positive_finite("weight")
    )
    companies = compute_subtotals(valid_holdings, ["country", "symbol"], WEIGHT_METRIC)
    shares = (
        SortedGroups.sort(companies, ascending("total_weight", "symbol"), ["country"])
        .with_sums(companies=lit(1), weight=col("total_weight"))
        .rows()
        .selectExpr(
            "country",
            "companies_before + 1 AS place",
            "companies_total AS n",
            "total_weight / weight_total AS share",
        )
    )
    return without_nan(
        shares.groupBy("country").agg(
            expr("count(1) AS num_companies"),
            expr("sum(share * share) AS hhi"),
            expr("sum(share) FILTER (WHERE place > n - 10) AS top10_share"),
            expr("sum((2 * place - n - 1) * share / n) AS gini"),
        )
    )


def size_bands(holdings: DataFrame) -> DataFrame:
    """Rank companies by market cap and band them by the cumulative share of those ranked higher."""
    companies = get_first_row_per_symbol(holdings, "marketcap").where(
        is_positive_finite("marketcap")
    )
    ranked = SortedGroups.sort(
        companies, descending_with_tiebreakers("marketcap", "symbol")
    ).with_sums(companies=lit(1), marketcap=col("marketcap"))
    when_clauses = " ".join(
        f"WHEN share_before < {threshold}D THEN '{band}'"
        for band, threshold in SIZE_BANDS.items()
    )
    return (
        ranked.rows()
        .withColumn("share_before", safe_divide("marketcap_before", "marketcap_total"))
        .selectExpr(
            "symbol",
            "marketcap",
            "companies_before + 1 AS rank_no",
            "share_before",
            f"CASE {when_clauses} ELSE 'small' END AS size_band",
        )
    )
