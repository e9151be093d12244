"""Populate the location cache from geocoder responses, subject to a lookup budget.

A lookup ends as ``ok``, ``no_result`` or ``error``. The first two count against the budget. Only
``ok`` is cached, so the others are retried on the next run. A city that is not looked up has the
status ``cached`` or ``deferred``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, when

from stakemap.functions.json_bodies import json_is_empty, get_json_number
from stakemap.functions.places import has_coordinates, location_lookup_key
from stakemap.functions.values import strip
from stakemap.operators.cities import marketcap_sort_order
from stakemap.operators.joins import create_single_row_df, union_by_name
from stakemap.operators.ranking import SortedGroups, last_by
from stakemap.operators.replies import with_parsed_response
from stakemap.schemas import (
    CACHE_COLUMNS,
    COORDINATE_COLUMNS,
    LOCATION_COLUMNS,
    column_names,
)

LOOKUP_BUDGET = 50

# Maps each lookup status to its count column in the run report.
STATUS_COUNTS = {
    "cached": "num_cached",
    "ok": "num_added",
    "no_result": "num_empty",
    "error": "num_failed",
    "deferred": "num_deferred",
}
# A live lookup can also be lost to an executor failure.
LIVE_STATUS_COUNTS = STATUS_COUNTS | {"lost": "num_lost"}

_RESPONSE_SCHEMA = """struct<results: array<struct<
    geometry: struct<location: struct<lat: variant, lng: variant>>>>>"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each HTTP status and body into an ``outcome`` and the first result's coordinates."""
    location_path = "$.results[0].geometry.location"
    outcome = (
        when(col("reply").isNull(), "error")
        .when(has_coordinates(), "ok")
        .when(json_is_empty("reply", "$.results"), "no_result")
        .otherwise("error")
    )
    return (
        with_parsed_response(responses, _RESPONSE_SCHEMA)
        .withColumns(
            {
                "lat": get_json_number("reply", f"{location_path}.lat"),
                "lon": get_json_number("reply", f"{location_path}.lng"),
            }
        )
        .select(
            *[
                name
                for name in responses.columns
                if name not in ("http_status", "body")
            ],
            outcome.alias("outcome"),
            *[
                when(has_coordinates(), col(name)).alias(name)
                for name in COORDINATE_COLUMNS
            ],
        )
    )


def get_latest_results(responses: DataFrame) -> DataFrame:
    """Return the outcome and coordinates of the latest response for each location label."""
    return get_latest_parsed_results(parse_responses(responses))


def get_latest_parsed_results(parsed: DataFrame) -> DataFrame:
    """Like ``get_latest_results``, but for responses that are already parsed."""
    latest = last_by(parsed, ["full_location"], ["requested_at", "response_id"])
    return latest.select("full_location", "outcome", *COORDINATE_COLUMNS)


def with_lookup_labels(cities: DataFrame) -> DataFrame:
    """Add the ``full_location`` lookup label. If it exists, trim it and drop blank-label rows."""
    if "full_location" not in column_names(cities):
        return cities.withColumn("full_location", location_lookup_key())
    return cities.withColumn("full_location", strip("full_location")).where(
        "full_location != ''"
    )


def cache_misses(cities: DataFrame, cache: DataFrame) -> DataFrame:
    """Return cities whose label is not cached. A cached row without coordinates is still a hit."""
    return with_lookup_labels(cities).join(
        _cached_labels(cache), "full_location", "left_anti"
    )


def find_uncached_locations(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Return all uncached headquarters locations, including those without a market cap."""
    return cache_misses(holdings.select(*LOCATION_COLUMNS).distinct(), cache)


def _cached_labels(cache: DataFrame) -> DataFrame:
    return cache.selectExpr("full_location", "true AS is_cached").distinct()


def resolve_locations(cities: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``status`` and coordinates to labelled cities. Unmatched cities get ``no_result``."""
    joined = cities.join(results, "full_location", "left")
    return joined.withColumn("status", expr("nvl(outcome, 'no_result')")).drop(
        "outcome"
    )


def build_lookup_queue(
    cities: DataFrame,
    cache: DataFrame,
    results: DataFrame,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Build the lookup queue with no budget applied, by default in descending market cap order.

    Adds ``rank_no``, ``status``, the coordinates, and ``charged_before``, the number of earlier
    lookups that count against the budget. It determines whether any given budget defers the city.
    """
    labelled = with_lookup_labels(cities).join(
        _cached_labels(cache), "full_location", "left"
    )
    lookups = (
        resolve_locations(labelled, results)
        .withColumn("status", expr("IF(is_cached, 'cached', status)"))
        .drop("is_cached")
    )
    queue = SortedGroups.sort(lookups, order or marketcap_sort_order()).with_sums(
        cities=lit(1), charged=expr("int(status IN ('ok', 'no_result'))")
    )
    return queue.rows().selectExpr(
        "cities_before + 1 AS rank_no",
        *[name for name in lookups.columns if name != "rank_no"],
        "charged_before",
    )


def apply_budget(
    queue: DataFrame, budget: Column | int | None = LOOKUP_BUDGET
) -> DataFrame:
    """Defer the remaining cache misses once the budget is exhausted. ``None`` means no limit."""
    if budget is None:
        return queue
    is_over_budget = (col("status") != "cached") & (col("charged_before") >= budget)
    return queue.withColumn(
        "status", when(is_over_budget, "deferred").otherwise(col("status"))
    )


def build_cache_rows(lookups: DataFrame) -> DataFrame:
    """Build cache rows from the successful lookups."""
    return lookups.where("status = 'ok'").select(*CACHE_COLUMNS)


def append_locations(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Append successful lookups to the cache. Existing rows are never updated or evicted."""
    return union_by_name([cache, build_cache_rows(lookups)])


def build_run_report(
    lookups: DataFrame,
    old_cache: DataFrame,
    by: Sequence[str] = (),
    statuses: Mapping[str, str] = STATUS_COUNTS,
) -> DataFrame:
    """Count lookups by status and report the resulting cache size."""
    counts = lookups.groupBy(*by).agg(
        *[
            expr(f"count_if(status = '{status}') AS {name}")
            for status, name in statuses.items()
        ]
    )
    old_size = old_cache.select(count("*")).scalar()
    return counts.withColumn("cache_size", old_size + col("num_added"))


def compare_budgets(
    queue: DataFrame, cache: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Build a run report for each budget in a single pass over the queue."""
    exploded_budgets = explode(lit(sorted(set(budgets))))
    runs = apply_budget(queue.withColumn("budget", exploded_budgets), col("budget"))
    # Null-status rows are not counted, but keep every budget in the report if the queue is empty.
    placeholders = create_single_row_df(
        queue.sparkSession, exploded_budgets.alias("budget")
    )
    return build_run_report(
        union_by_name([runs.select("budget", "status"), placeholders]),
        cache,
        ["budget"],
    )
