"""Reports on current holdings, maintained incrementally from changed rows."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stakemap.functions.ordering import descending_with_tiebreakers
from stakemap.operators.cities import TOP_CITIES, top_cities_with_points
from stakemap.operators.enrich import MARKETCAP_BILLIONS_SQL
from stakemap.operators.ranking import top_n
from stakemap.operators.summaries import finalize_sector_summary
from stakemap.operators.totals import without_nan
from stakemap.schemas import LOCATION_COLUMNS


class LiveReport(NamedTuple):
    """The values to aggregate per group, and how to build a report from their sums and counts.

    When the number of groups grows with the table, ``shortlist`` prunes each ``bucket`` to the
    groups that could appear in the report, so unchanged buckets need not be rescanned.
    """

    name: str
    by: Sequence[str]
    values: Mapping[str, str]
    finish: Callable[[DataFrame], DataFrame]
    shortlist: Callable[[DataFrame], DataFrame] | None = None


# "company" is the constant 1, so its count is the number of companies.
_ALLOCATION = {"weight": "weight", "company": "1"}
_ALLOCATION_NAMES = {"weight_sum": "total_weight", "company_count": "num_companies"}


def sector_summary() -> LiveReport:
    """Define the sector report: weight, mean growth, mean market cap in billions and company count."""
    return LiveReport(
        "sector_summary",
        ["sector"],
        {**_ALLOCATION, "growth": "revenuegrowth", "billions": MARKETCAP_BILLIONS_SQL},
        lambda aggregates: finalize_sector_summary(
            aggregates.withColumnsRenamed(_ALLOCATION_NAMES)
        ),
    )


def country_summary() -> LiveReport:
    """Define the report of total weight and company count per headquarters country."""

    def finalize(aggregates: DataFrame) -> DataFrame:
        renamed = aggregates.withColumnsRenamed(_ALLOCATION_NAMES)
        return without_nan(renamed.select("country", *_ALLOCATION_NAMES.values()))

    return LiveReport("country_summary", ["country"], _ALLOCATION, finalize)


def top_cities(cache: DataFrame, n: int = TOP_CITIES) -> LiveReport:
    """Define the report of top headquarters cities by market cap, with coordinates where cached."""

    def finalize(aggregates: DataFrame) -> DataFrame:
        cities = aggregates.toDF(*LOCATION_COLUMNS, "total_marketcap", "num_companies")
        return top_cities_with_points(without_nan(cities), cache, n)

    def select_top_per_bucket(aggregates: DataFrame) -> DataFrame:
        order = descending_with_tiebreakers(
            "nanvl(marketcap_sum, NULL)", *LOCATION_COLUMNS
        )
        return top_n(aggregates, order, n, ["bucket"]).drop("rank_no")

    return LiveReport(
        "top_cities",
        LOCATION_COLUMNS,
        {"marketcap": "marketcap"},
        finalize,
        select_top_per_bucket,
    )
