"""Jobs that call remote services from the cluster under a shared daily quota.

A run reserves quota in ``<folder>/quota`` before sending requests and releases it for failed calls
once the responses are stored. A crash in between can waste quota but never exceeds it.
If a task dies, its requests get the outcome ``lost`` and still count, as they may have been sent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from stakemap.functions.ordering import ascending, descending_with_tiebreakers
from stakemap.operators import geocoding, place_details, weather
from stakemap.operators.cities import city_marketcaps, deduplicate_location_points
from stakemap.operators.joins import null_safe_join, create_single_row_df
from stakemap.operators.ranking import top_n
from stakemap.plans.location_cache import load_cache, load_cache_or_empty, save_cache
from stakemap.schemas import COORDINATE_COLUMNS
from stakemap.sources.growing import append, read_appended
from stakemap.sources.scratch import materialize
from stakemap.sources.services import STATUS_LOST, Service
from stakemap.sources.store import VersionedStore


@dataclass(frozen=True)
class Quota:
    """A daily limit on successful calls (``None`` for unlimited). ``day`` defaults to today in UTC."""

    calls: int | None = geocoding.LOOKUP_BUDGET
    day: date = field(default_factory=lambda: datetime.now(timezone.utc).date())

    def left(self, spark: SparkSession, folder: str) -> int | None:
        """Return the remaining quota, shared by all jobs that use this folder."""
        return (
            None
            if self.calls is None
            else max(self.calls - self._booked(spark, folder), 0)
        )

    def book(self, spark: SparkSession, folder: str, num_calls: int) -> None:
        """Reserve calls against the day's quota, or release them if ``num_calls`` is negative."""
        total = lit(self._booked(spark, folder) + num_calls).alias("calls")
        self._ledger(spark, folder).publish(
            {"booked": create_single_row_df(spark, total)}
        )

    def _ledger(self, spark: SparkSession, folder: str) -> VersionedStore:
        return VersionedStore(spark, f"{folder}/quota/{self.day}")

    def _booked(self, spark: SparkSession, folder: str) -> int:
        ledger = self._ledger(spark, folder)
        return 0 if ledger.is_empty() else ledger.read("booked").first().calls


@dataclass(frozen=True)
class _LookupSpec:
    """Defines a lookup type by its response store name, request keys and response parser."""

    name: str
    keys: Sequence[str]
    parse: Callable[[DataFrame], DataFrame]

    def outcomes(self, responses: DataFrame) -> DataFrame:
        parsed = self.parse(
            responses.withColumn("is_lost", col("http_status") == STATUS_LOST)
        )
        return parsed.withColumn("outcome", expr("IF(is_lost, 'lost', outcome)")).drop(
            "is_lost"
        )


_GEOCODING_LOOKUP = _LookupSpec(
    "geocode_replies", ["full_location"], geocoding.parse_responses
)
_PLACE_DETAILS_LOOKUP = _LookupSpec(
    "place_replies", ["place_id"], place_details.parse_responses
)


def fetch_geocodes(
    misses: DataFrame, service: Service, folder: str, quota: Quota | None = None
) -> DataFrame:
    """Geocode each ``full_location`` by descending market cap, up to the quota.

    Returns the parsed responses from all runs, which are stored in ``<folder>/geocode_replies``.
    """
    candidates = misses.groupBy("full_location").agg(
        F.max("total_marketcap").alias("priority")
    )
    order_by = descending_with_tiebreakers("priority", "full_location")
    return _GEOCODING_LOOKUP.outcomes(
        _call(service, _GEOCODING_LOOKUP, candidates, order_by, folder, quota)
    )


def geocode_live(
    holdings: DataFrame, service: Service, folder: str, quota: Quota | None = None
) -> DataFrame:
    """Geocode uncached headquarters within the quota, cache matches and return parsed responses."""
    cache = load_cache_or_empty(holdings.sparkSession, folder)
    misses = materialize(geocoding.cache_misses(city_marketcaps(holdings), cache))
    responses = fetch_geocodes(misses, service, folder, quota)
    lookups = geocoding.resolve_locations(
        misses, geocoding.get_latest_parsed_results(responses)
    )
    save_cache(geocoding.append_locations(cache, lookups), folder)
    return responses


def fetch_place_details(
    place_ids: DataFrame, service: Service, folder: str, quota: Quota | None = None
) -> DataFrame:
    """Fetch details for cached locations, one request per place ID, with no quota by default.

    Responses are stored in ``<folder>/place_replies``. Details for every location that has
    coordinates are published to ``<folder>/place_details`` and returned.
    """
    spark = place_ids.sparkSession
    places = materialize(
        place_details.with_place_ids(load_cache(spark, folder), place_ids)
    )
    candidates = places.select("place_id").dropna().distinct()
    responses = _call(
        service,
        _PLACE_DETAILS_LOOKUP,
        candidates,
        ascending("place_id"),
        folder,
        quota or Quota(None),
    )
    details = place_details.get_latest_details(
        places, _PLACE_DETAILS_LOOKUP.outcomes(responses)
    )
    return (
        VersionedStore(spark, f"{folder}/place_details")
        .publish({"details": details})
        .read("details")
    )


def fetch_weather(
    spark: SparkSession, service: Service, folder: str, quota: Quota | None = None
) -> DataFrame:
    """Fetch the weather for each cached ``lat``/``lon`` pair, at most once per day.

    Returns the day's responses in the schema that ``weather.city_weather`` expects.
    """
    quota = quota or Quota()
    points = (
        deduplicate_location_points(load_cache(spark, folder))
        .select(*COORDINATE_COLUMNS)
        .distinct()
    )
    lookup = _LookupSpec(
        f"weather_replies/{quota.day}", COORDINATE_COLUMNS, weather.parse_responses
    )
    responses = _call(
        service, lookup, points, ascending(*COORDINATE_COLUMNS), folder, quota
    )
    return responses.withColumnRenamed("response_id", "reading_id")


def _call(
    service: Service,
    lookup: _LookupSpec,
    candidates: DataFrame,
    order_by: Sequence[Column],
    folder: str,
    quota: Quota | None,
) -> DataFrame:
    """Send pending requests in order and return the full response history.

    Errors do not consume quota, so batches continue until it is exhausted or nothing is pending.
    """
    spark = candidates.sparkSession
    quota = quota or Quota()
    store = VersionedStore(spark, f"{folder}/{lookup.name}")
    remaining_calls = quota.left(spark, folder)
    while True:
        requests = materialize(
            _get_pending_requests(
                store, lookup, candidates, order_by, remaining_calls, quota.day
            )
        )
        num_requests = requests.count()
        if remaining_calls:
            quota.book(spark, folder, num_requests)
        responses = append(store, {"replies": service(requests)}).read("replies")
        num_errors = (
            lookup.outcomes(responses).where("outcome = 'error'").count()
            if remaining_calls
            else 0
        )
        if num_errors:
            quota.book(spark, folder, -num_errors)
        if not num_errors or num_requests < remaining_calls:
            return read_appended(store, "replies").drop("quota_day")
        remaining_calls = num_errors


def _get_pending_requests(
    store: VersionedStore,
    lookup: _LookupSpec,
    candidates: DataFrame,
    order_by: Sequence[Column],
    limit: int | None,
    day: date,
) -> DataFrame:
    """Return the first ``limit`` pending requests. Failed or lost ones are retried the next day."""
    last_id = lit(0)
    if not store.is_empty():
        prior_responses = read_appended(store, "replies")
        should_skip = col("outcome").isin("ok", "no_result") | (col("quota_day") == day)
        processed_requests = lookup.outcomes(prior_responses).where(should_skip)
        candidates = null_safe_join(
            candidates, processed_requests, lookup.keys, "left_anti"
        )
        last_id = zeroifnull(prior_responses.agg(F.max("response_id")).scalar())
    response_id = (last_id + col("rank_no")).alias("response_id")
    return top_n(candidates, order_by, limit).select(
        response_id, *lookup.keys, lit(day).alias("quota_day")
    )
