"""Label and geometry expressions on ``city``, ``state``, ``country``, ``lat`` and ``lon``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stakemap.functions.values import strip

EARTH_RADIUS_KM = 6371.0
# Web Mercator is clipped at this latitude to keep the map square.
MERCATOR_MAX_LATITUDE = 85.0511


def location_label() -> Column:
    """Format ``City, State, Country``, keeping separators for null parts to match stored labels."""
    return expr("concat_ws(', ', nvl(city, ''), nvl(state, ''), nvl(country, ''))")


def location_lookup_key() -> Column:
    """Return the trimmed location label used as the geocoder query and cache key."""
    return strip(location_label())


def has_coordinates() -> Column:
    """Check whether both coordinates are non-null, without validating their range."""
    return expr("lat IS NOT NULL AND lon IS NOT NULL")


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are in range. A missing coordinate yields false, not null."""
    return has_coordinates() & expr(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = f"pow(sin(radians({lat_a} - {lat_b}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_a} - {lon_b}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return 2 * EARTH_RADIUS_KM * expr(f"asin(sqrt(least(abs({haversine}), 1)))")


def point_geometry() -> Column:
    """Build a GeoJSON point in EPSG:4326. GeoJSON puts longitude first."""
    return expr("named_struct('type', 'Point', 'coordinates', array(lon, lat))")


def tile_x(zoom: int) -> Column:
    """Return the x index of the Web Mercator tile containing the point."""
    return _tile_index("(lon + 180) / 360", zoom)


def tile_y(zoom: int) -> Column:
    """Return the y index of the Web Mercator tile containing the point, counted from the north."""
    latitude = f"radians(greatest(-{MERCATOR_MAX_LATITUDE}D, least({MERCATOR_MAX_LATITUDE}D, lat)))"
    return _tile_index(f"(1 - asinh(tan({latitude})) / pi()) / 2", zoom)


def _tile_index(fraction: str, zoom: int) -> Column:
    num_tiles = 2**zoom
    return expr(f"int(least(floor({fraction} * {num_tiles}), {num_tiles - 1}))")
