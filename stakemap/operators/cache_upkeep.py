"""Audit and repair location cache errors caused by manual edits and stale lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    struct,
    to_json,
    when,
)

from stakemap.functions.places import (
    distance_km,
    has_valid_coordinates,
    location_lookup_key,
)
from stakemap.functions.values import fold, nan_to_null
from stakemap.operators.cities import deduplicate_location_points
from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import first_by
from stakemap.operators.totals import (
    HOLDING_COUNT_METRIC,
    WEIGHT_METRIC,
    compute_subtotals,
)
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS

_MATCHED_LOCATION_COLUMNS = tuple(f"matched_{name}" for name in LOCATION_COLUMNS)


def audit_cache(cache: DataFrame, holdings: DataFrame) -> DataFrame:
    """Report duplicate or invalid cache locations and the rows and weight added by join fan-out."""
    flagged_locations = (
        cache.groupBy(*LOCATION_COLUMNS)
        .agg(
            count("*").alias("cache_rows"),
            count_if(~has_valid_coordinates()).alias("bad_coordinates"),
            count_if(~col("full_location").eqNullSafe(location_lookup_key())).alias(
                "bad_labels"
            ),
        )
        .where("cache_rows > 1 OR bad_coordinates > 0 OR bad_labels > 0")
    )
    holding_totals = compute_subtotals(
        holdings, LOCATION_COLUMNS, HOLDING_COUNT_METRIC | WEIGHT_METRIC
    )
    return null_safe_join(
        flagged_locations, holding_totals, LOCATION_COLUMNS, "left"
    ).select(
        *flagged_locations.columns,
        expr("nvl(num_holdings, 0) AS num_holdings"),
        expr("nvl(num_holdings, 0) * (cache_rows - 1) AS extra_rows"),
        nan_to_null("nvl(total_weight, 0) * (cache_rows - 1)").alias("extra_weight"),
    )


def find_suspect_coordinates(
    cache: DataFrame, geocoder_results: DataFrame, tolerance_km: float = 25.0
) -> DataFrame:
    """Find locations whose cached coordinates are valid but far from the geocoder result.

    ``finding`` is ``swapped`` if swapping latitude and longitude fixes it, otherwise ``distant``.
    """
    valid_results = geocoder_results.where(has_valid_coordinates()).selectExpr(
        "full_location", "lat AS answer_lat", "lon AS answer_lon"
    )
    is_swapped = distance_km("lon", "lat", "answer_lat", "answer_lon") <= tolerance_km
    return (
        deduplicate_location_points(cache)
        .join(valid_results, location_lookup_key() == col("full_location"))
        .drop("full_location")
        .withColumn(
            "distance_km", distance_km("lat", "lon", "answer_lat", "answer_lon")
        )
        .where(col("distance_km") > tolerance_km)
        .withColumn("finding", when(is_swapped, "swapped").otherwise("distant"))
    )


def repair_cache(cache: DataFrame, geocoder_results: DataFrame) -> DataFrame:
    """Return one row per cached location, with the action taken in ``repair``.

    Valid cached coordinates are ``kept``. Otherwise they are ``replaced`` by a valid geocoder
    result, or marked ``removed`` if there is none.
    """
    locations = (
        cache.groupBy(*LOCATION_COLUMNS)
        .agg(
            count("*").alias("old_rows"),
            F.min(when(has_valid_coordinates(), struct(*COORDINATE_COLUMNS))).alias(
                "own"
            ),
        )
        .withColumn("full_location", location_lookup_key())
    )
    valid_results = geocoder_results.where(has_valid_coordinates()).selectExpr(
        "full_location", "struct(lat, lon) AS answered"
    )
    return locations.join(valid_results, "full_location", "left").selectExpr(
        *LOCATION_COLUMNS,
        "full_location",
        "nvl(own, answered).lat AS lat",
        "nvl(own, answered).lon AS lon",
        "old_rows",
        "nvl2(own, 'kept', nvl2(answered, 'replaced', 'removed')) AS repair",
    )


def fuzzy_match_locations(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Match cache misses to cached locations that differ only by case, padding or a single typo.

    Names are joined on single-wildcard patterns such as ``bo?ton``. Names that share a pattern
    have an edit distance of at most 1, so only the best cached location per pattern is needed
    and no pairwise comparison is required.
    """
    locations = holdings.where("city IS NOT NULL").select(*LOCATION_COLUMNS).distinct()
    cache_misses = null_safe_join(
        locations,
        cache.select(*LOCATION_COLUMNS).distinct(),
        LOCATION_COLUMNS,
        "left_anti",
    )
    cache_patterns = _generate_wildcard_patterns(
        deduplicate_location_points(cache.where("city IS NOT NULL"))
    )
    # All candidates for a location have nulls in the same columns, so null ordering is irrelevant.
    candidates = first_by(
        cache_patterns.withColumnsRenamed(
            dict(zip(LOCATION_COLUMNS, _MATCHED_LOCATION_COLUMNS))
        ),
        ["pattern", "place"],
        _MATCHED_LOCATION_COLUMNS,
    )
    # Prevent a broadcast join: size estimates ignore that each name explodes into many patterns.
    joined = _generate_wildcard_patterns(cache_misses).join(
        candidates.hint("merge"), ["pattern", "place"]
    )
    matches = joined.selectExpr(
        *LOCATION_COLUMNS,
        *_MATCHED_LOCATION_COLUMNS,
        "IF(place = 0, 0, 1) AS edits",
        *COORDINATE_COLUMNS,
    )
    return first_by(matches, LOCATION_COLUMNS, ["edits", *_MATCHED_LOCATION_COLUMNS])


def _generate_wildcard_patterns(locations: DataFrame) -> DataFrame:
    """Explode each location into an exact pattern and a wildcard pattern per character or gap.

    ``pattern`` is a hash of the normalized state, country and city without the wildcard character.
    ``place`` is the wildcard position, or 0 for the exact pattern.
    """
    city, state, country = map(fold, LOCATION_COLUMNS)
    build_hash_sql = "unhex(md5(region || {}))".format
    full_name_patterns = "transform(sequence(0, length(name) + 1), place -> struct(place, whole AS pattern))"
    deletion_patterns = f"""transform(array_repeat(0, length(name)), (zero, kept) -> struct(
        kept + 1 AS place, {build_hash_sql("left(name, kept) || substr(name, kept + 2)")} AS pattern))"""
    return (
        locations.withColumns({"name": city, "region": to_json(array(state, country))})
        .withColumn("whole", expr(build_hash_sql("name")))
        .selectExpr(
            *locations.columns, f"inline({full_name_patterns} || {deletion_patterns})"
        )
    )
