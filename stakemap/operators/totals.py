"""Additive holdings metrics used to build the summaries and maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stakemap.functions.values import nan_to_null
from stakemap.operators.joins import null_safe_join
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS

# Output column names mapped to SQL aggregates. The company count includes duplicate symbols.
WEIGHT_METRIC = {"total_weight": "coalesce(sum(weight), 0D)"}
MARKETCAP_METRIC = {"total_marketcap": "coalesce(sum(marketcap), 0D)"}
COMPANY_COUNT_METRIC = {"num_companies": "count(symbol)"}
HOLDING_COUNT_METRIC = {"num_holdings": "count(1)"}
ALLOCATION_METRICS = MARKETCAP_METRIC | WEIGHT_METRIC | COMPANY_COUNT_METRIC


def build_agg_exprs(metrics: Mapping[str, str]) -> list[Column]:
    """Build the aliased aggregate expressions that compute the metrics from holdings."""
    return [expr(f"{agg_sql} AS {name}") for name, agg_sql in metrics.items()]


def build_rollup_exprs(metrics: Mapping[str, str] | Sequence[str]) -> list[Column]:
    """Build the aggregate expressions that roll metric subtotals up to a coarser grain."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]


def compute_subtotals(
    holdings: DataFrame,
    by: Sequence[str],
    metrics: Mapping[str, str],
    cache: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the metrics per group. Undefined sums stay NaN so that they propagate to rollups.

    With a ``cache``, this is equivalent to aggregating the holdings enriched from it, and ``by``
    may include the coordinates. Both tables are pre-aggregated by location to avoid join skew from
    cities with many holdings or from heavily duplicated cache rows.
    """
    if cache is None:
        return holdings.groupBy(*by).agg(*build_agg_exprs(metrics))
    holding_keys = [
        name for name in by if name not in (*LOCATION_COLUMNS, *COORDINATE_COLUMNS)
    ]
    coordinate_keys = [name for name in by if name in COORDINATE_COLUMNS]
    location_totals_df = compute_subtotals(
        holdings, [*holding_keys, *LOCATION_COLUMNS], metrics
    )
    cache_counts_df = compute_subtotals(
        cache, [*LOCATION_COLUMNS, *coordinate_keys], {"copies": "count(1)"}
    )
    if not coordinate_keys:
        cache_counts_df = cache_counts_df.where("copies > 1")
    joined_df = null_safe_join(
        location_totals_df, cache_counts_df, LOCATION_COLUMNS, "left"
    ).selectExpr(*by, *[f"{name} * nvl(copies, 1) AS {name}" for name in metrics])
    return (
        joined_df
        if set(LOCATION_COLUMNS) <= set(by)
        else joined_df.groupBy(*by).agg(*build_rollup_exprs(metrics))
    )


def without_nan(table: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Call before ranking, as NaN sorts above infinity."""
    return table.withColumns(
        {name: nan_to_null(name) for name, dtype in table.dtypes if dtype == "double"}
    )


def with_all_choice(df: DataFrame, column: str) -> DataFrame:
    """Explode each row over ``<column>_choice``: null (meaning all) and its own value, if any."""
    choices = expr(
        f"explode(IF({column} IS NULL, array({column}), array(NULL, {column})))"
    )
    return df.withColumn(f"{column}_choice", choices)
