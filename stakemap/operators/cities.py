"""Rankings and map aggregates for headquarters cities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, explode, expr, lit, zeroifnull

from stakemap.functions.ordering import descending_with_tiebreakers
from stakemap.functions.places import (
    has_coordinates,
    has_valid_coordinates,
    location_label,
    tile_x,
    tile_y,
)
from stakemap.functions.values import safe_divide
from stakemap.operators.explore import filter_holdings
from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import first_by, top_n
from stakemap.operators.totals import (
    ALLOCATION_METRICS,
    HOLDING_COUNT_METRIC,
    MARKETCAP_METRIC,
    WEIGHT_METRIC,
    compute_subtotals,
    build_rollup_exprs,
    with_all_choice,
    without_nan,
)
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS

TOP_CITIES = 20
TILE_ZOOMS = range(4, 11)


def marketcap_sort_order() -> list[Column]:
    """Return the sort order used to rank and geocode cities."""
    return descending_with_tiebreakers("total_marketcap", *LOCATION_COLUMNS)


def with_marketcap(holdings: DataFrame) -> DataFrame:
    """Filter to holdings with a non-null market cap, which count towards the city ranking."""
    return holdings.where("marketcap IS NOT NULL")


def geocoded(df: DataFrame) -> DataFrame:
    """Filter to rows that have coordinates."""
    return df.where(has_coordinates())


def city_marketcaps(holdings: DataFrame) -> DataFrame:
    """Sum market cap per location, excluding holdings without one."""
    return without_nan(
        compute_subtotals(with_marketcap(holdings), LOCATION_COLUMNS, MARKETCAP_METRIC)
    )


def top_cities(holdings: DataFrame, n: int | None = TOP_CITIES) -> DataFrame:
    """Rank and label the top ``n`` locations by market cap, or all of them if ``n`` is ``None``."""
    return top_n(city_marketcaps(holdings), marketcap_sort_order(), n).select(
        "rank_no",
        *LOCATION_COLUMNS,
        "total_marketcap",
        location_label().alias("full_location"),
    )


def deduplicate_location_points(cache: DataFrame) -> DataFrame:
    """Deduplicate the cache by location, keeping the southernmost valid coordinates."""
    valid_points = cache.where(has_valid_coordinates()).select(
        *LOCATION_COLUMNS, *COORDINATE_COLUMNS
    )
    return first_by(valid_points, LOCATION_COLUMNS, COORDINATE_COLUMNS)


def point_totals(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Return holding subtotals for every location with valid coordinates, defaulting to zero."""
    totals = compute_subtotals(holdings, LOCATION_COLUMNS, ALLOCATION_METRICS)
    joined = null_safe_join(
        deduplicate_location_points(cache), totals, LOCATION_COLUMNS, "left"
    )
    return joined.withColumns({name: zeroifnull(name) for name in ALLOCATION_METRICS})


def top_cities_with_points(
    city_totals: DataFrame, cache: DataFrame, n: int = TOP_CITIES
) -> DataFrame:
    """Return the top ``n`` cities by total market cap, with coordinates where available."""
    ranked = top_n(city_totals, marketcap_sort_order(), n)
    # Filter the cache to the ranked cities first to avoid aggregating all of it.
    points = deduplicate_location_points(
        null_safe_join(cache, ranked, LOCATION_COLUMNS, "left_semi")
    )
    return null_safe_join(ranked, points, LOCATION_COLUMNS, "left").select(
        "rank_no",
        *LOCATION_COLUMNS,
        "total_marketcap",
        "num_companies",
        *COORDINATE_COLUMNS,
    )


def city_rollup(holdings: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Aggregate by location and coordinates. Pass ``cache`` unless the holdings are enriched."""
    return without_nan(
        geocoded(
            compute_subtotals(
                holdings,
                [*LOCATION_COLUMNS, *COORDINATE_COLUMNS],
                ALLOCATION_METRICS,
                cache,
            )
        )
    )


def _top_map_cities(rollup: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    sort_order = descending_with_tiebreakers(
        "total_marketcap", *LOCATION_COLUMNS, *COORDINATE_COLUMNS
    )
    return top_n(rollup, sort_order, n, by).select(
        *by, "rank_no", *LOCATION_COLUMNS, *COORDINATE_COLUMNS, *ALLOCATION_METRICS
    )


def city_map(
    holdings: DataFrame,
    cache: DataFrame | None = None,
    sector: str | None = None,
    n: int = TOP_CITIES,
) -> DataFrame:
    """Return the top ``n`` geocoded cities by market cap, optionally filtered to one sector.

    Unlike ``top_cities``, this keeps cities with no market cap and excludes cities with no
    coordinates, regardless of size.
    """
    return _top_map_cities(
        city_rollup(filter_holdings(holdings, sector=sector), cache), n
    )


def city_maps_by_sector(
    holdings: DataFrame, cache: DataFrame | None = None, n: int = TOP_CITIES
) -> DataFrame:
    """Build the city map for every ``sector_choice`` in one pass; null means all sectors."""
    group_cols = [*LOCATION_COLUMNS, *COORDINATE_COLUMNS]
    sector_subtotals = geocoded(
        compute_subtotals(holdings, ["sector", *group_cols], ALLOCATION_METRICS, cache)
    )
    grouped = with_all_choice(sector_subtotals, "sector").groupBy(
        "sector_choice", *group_cols
    )
    return _top_map_cities(
        without_nan(grouped.agg(*build_rollup_exprs(ALLOCATION_METRICS))),
        n,
        ["sector_choice"],
    )


def city_details(cities: DataFrame) -> DataFrame:
    """Select the columns for the detail table below the map."""
    return cities.select(*LOCATION_COLUMNS, *ALLOCATION_METRICS)


def map_center(cities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of each map's coordinates. A map with no cities yields no row."""
    centers = cities.groupBy(*by).agg(
        count("*").alias("num_cities"),
        avg("lat").alias("center_lat"),
        avg("lon").alias("center_lon"),
    )
    return without_nan(centers.where("num_cities > 0"))


def tile_totals(
    holdings: DataFrame, cache: DataFrame, zoom_levels: Sequence[int] = TILE_ZOOMS
) -> DataFrame:
    """Compute totals per web map tile. Lower zoom levels are rolled up from the highest."""
    max_zoom = max(zoom_levels)
    tiles = (
        null_safe_join(
            compute_subtotals(holdings, LOCATION_COLUMNS, ALLOCATION_METRICS),
            deduplicate_location_points(cache),
            LOCATION_COLUMNS,
        )
        .groupBy(tile_x(max_zoom).alias("x"), tile_y(max_zoom).alias("y"))
        .agg(count("*").alias("num_locations"), *build_rollup_exprs(ALLOCATION_METRICS))
        .withColumn("zoom", explode(lit(list(zoom_levels))))
        .groupBy(
            "zoom",
            expr(f"shiftright(x, {max_zoom} - zoom)").alias("tile_x"),
            expr(f"shiftright(y, {max_zoom} - zoom)").alias("tile_y"),
        )
    )
    metric_cols = ["num_locations", "num_companies", "total_marketcap", "total_weight"]
    return without_nan(tiles.agg(*build_rollup_exprs(metric_cols)))


def map_coverage(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Compare total and geocoded holdings, locations and weight per country."""
    mapped_locations = (
        geocoded(cache).selectExpr(*LOCATION_COLUMNS, "true AS mapped").distinct()
    )
    country_totals = (
        null_safe_join(
            compute_subtotals(
                holdings, LOCATION_COLUMNS, HOLDING_COUNT_METRIC | WEIGHT_METRIC
            ),
            mapped_locations,
            LOCATION_COLUMNS,
            "left",
        )
        .groupBy("country")
        .agg(
            expr("sum(num_holdings) AS num_holdings"),
            expr("count(1) AS num_locations"),
            expr("sum(total_weight) AS total_weight"),
            expr("sum(IF(mapped, num_holdings, 0)) AS mapped_holdings"),
            expr("count(mapped) AS mapped_locations"),
            expr("sum(IF(mapped, total_weight, 0)) AS mapped_weight"),
        )
    )
    return without_nan(country_totals).withColumn(
        "mapped_share", safe_divide("mapped_weight", "total_weight")
    )
