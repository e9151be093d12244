"""Proximity analysis of headquarters: neighbourhood totals and metropolitan areas.

Points are projected onto a sphere in 3D, which avoids special cases at the poles and the
antimeridian, and indexed in a hierarchical grid of cubic cells. Dense cells are never joined point
by point. For each query point, a dense cell contributes one subtotal if it is fully within the
radius, is pruned if it is fully outside, and is subdivided otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, count, expr, lit, radians, sin

from stakemap.functions.ordering import descending_with_tiebreakers
from stakemap.functions.places import EARTH_RADIUS_KM
from stakemap.functions.values import total
from stakemap.operators.cities import point_totals
from stakemap.operators.components import with_component
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.operators.ranking import top_n
from stakemap.operators.totals import build_rollup_exprs, without_nan
from stakemap.schemas import LOCATION_COLUMNS
from stakemap.sources.scratch import IterationMaterializer, materialize

NEIGHBOURHOOD_KM = 25.0

_AXES = ("x", "y", "z")
# Coordinates are scaled so that the radius is 2. A level 0 cell has side 1, so its points are all
# within the radius of each other. Cells at each level are a quarter as wide as their parents.
_SCALED_RADIUS = 2
_CELL_SPLIT_FACTOR = 4
# A cell with more points than this is dense. At the deepest level, cells are micrometres wide.
_DENSE_CELL_THRESHOLD = 16
_MAX_GRID_LEVEL = 16


def nearby_totals(
    holdings: DataFrame, cache: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """For each geocoded location, sum the metrics of all locations within the radius."""
    metrics = ["num_locations", "num_companies", "total_marketcap", "total_weight"]
    locations = _project_locations(holdings, cache, radius_km)
    points = (
        locations.withColumn("num_locations", lit(1))
        .groupBy(*_AXES)
        .agg(*build_rollup_exprs(metrics))
    )
    nearby = (
        _aggregate_within_radius(points, metrics)
        .groupBy(*_AXES)
        .agg(*build_rollup_exprs(metrics))
    )
    totals = null_safe_join(locations.select(*LOCATION_COLUMNS, *_AXES), nearby, _AXES)
    return without_nan(totals.drop(*_AXES))


def metro_areas(
    holdings: DataFrame, cache: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Assign each location to a metro area: a connected component of locations linked within the radius.

    Each area is named after its location with the highest total market cap.
    """
    locations = _project_locations(holdings, cache, radius_km)
    edges = _aggregate_within_radius(
        locations.select(*_AXES).distinct(), links_only=True
    )
    members = materialize(
        with_component(
            locations.withColumn("cell", expr(_grid_cell_sql(0))), "cell", edges
        )
    )
    order = descending_with_tiebreakers(
        "nanvl(total_marketcap, NULL)", *LOCATION_COLUMNS
    )
    metro_names = top_n(members, order, 1, ["component"]).selectExpr(
        "component", *[f"{name} AS metro_{name}" for name in LOCATION_COLUMNS]
    )
    totals = members.groupBy("component").agg(
        count("*").alias("num_locations"),
        total("total_marketcap").alias("metro_marketcap"),
        total("total_weight").alias("metro_weight"),
    )
    areas = metro_names.join(totals, "component")
    return null_safe_join(
        members.select(*LOCATION_COLUMNS, "component"), areas, ["component"]
    ).drop("component")


def _project_locations(
    holdings: DataFrame, cache: DataFrame, radius_km: float
) -> DataFrame:
    """Return locations with their totals and scaled Cartesian coordinates."""
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    scale = _SCALED_RADIUS / chord
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    scaled_coords = {axis: value * scale for axis, value in zip(_AXES, unit_vector)}
    return materialize(point_totals(holdings, cache).withColumns(scaled_coords))


def _grid_cell_sql(level: int, prefix: str = "") -> str:
    indexes = [
        f"floor({prefix}{axis} * {_CELL_SPLIT_FACTOR**level}D) AS {axis}"
        for axis in _AXES
    ]
    return f"struct({', '.join(indexes)})"


def _aggregate_within_radius(
    points: DataFrame, metrics: Sequence[str] = (), links_only: bool = False
) -> DataFrame:
    """Return subtotals per point that together count every point within its radius exactly once.

    With ``links_only``, return the edges between those points' level 0 cells ``a`` and ``b`` instead;
    a cell pair's search stops once linked. Only the results of completed levels are kept on disk.
    """
    min_dist_sq = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
    )
    intersects, covers = (
        expr(dist_sq) <= _SCALED_RADIUS**2 for dist_sq in (min_dist_sq, max_dist_sq)
    )

    keys = ("a", "b") if links_only else _AXES
    results = []
    probes = _get_neighbour_cells(points)
    members = points
    dense_materializer, probe_materializer, member_materializer = (
        IterationMaterializer(points.sparkSession) for _ in range(3)
    )
    for level in range(_MAX_GRID_LEVEL + 1):
        members = members.withColumn("cell", expr(_grid_cell_sql(level)))
        can_subdivide = lit(level < _MAX_GRID_LEVEL)
        dense_cells = dense_materializer.advance(
            _find_dense_cells(members, metrics).where(can_subdivide)
        )
        sparse_points = null_safe_join(
            members, dense_cells.select("cell"), ["cell"], "left_anti"
        ).selectExpr(
            "cell",
            *metrics,
            *[f"{a} AS {bound}_{a}" for a in _AXES for bound in ("low", "high")],
        )
        bounding_boxes = union_by_name([dense_cells, sparse_points]).withColumn(
            "parent", expr(_grid_cell_sql(level - 1, "low_"))
        )
        candidates = null_safe_join(probes, bounding_boxes, ["parent"]).selectExpr(
            "*", f"{_grid_cell_sql(0)} AS a", f"{_grid_cell_sql(0, 'low_')} AS b"
        )
        covered = candidates.where(covers).select(*keys, *metrics)
        if dense_cells.isEmpty():
            break
        level_result = (
            covered.distinct()
            if links_only
            else covered.groupBy(*keys).agg(*build_rollup_exprs(metrics))
        )
        results.append(materialize(level_result))
        partial_overlaps = candidates.where(intersects & ~covers)
        if links_only:
            partial_overlaps = null_safe_join(
                partial_overlaps, results[-1], keys, "left_anti"
            )
        probes = probe_materializer.advance(
            partial_overlaps.selectExpr(*_AXES, "cell AS parent")
        )
        cells_to_subdivide = probes.selectExpr("parent AS cell").distinct()
        members = member_materializer.advance(
            null_safe_join(members, cells_to_subdivide, ["cell"], "left_semi")
        )
    return union_by_name([*results, covered])


def _get_neighbour_cells(points: DataFrame) -> DataFrame:
    """Pair each point with the eight level -1 cells that its radius can intersect, as ``parent``."""
    indexes = [
        f"floor(({axis} - {_SCALED_RADIUS}) / {_CELL_SPLIT_FACTOR}) + getbit(corner, {bit}) AS {axis}"
        for bit, axis in enumerate(_AXES)
    ]
    corners = points.selectExpr(*_AXES, "explode(sequence(0, 7)) AS corner")
    return corners.selectExpr(*_AXES, f"struct({', '.join(indexes)}) AS parent")


def _find_dense_cells(members: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return cells too dense for pairwise comparison, with their bounding boxes and subtotals."""
    cells = members.groupBy("cell").agg(
        count("*").alias("points"),
        *build_rollup_exprs(metrics),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    return cells.where(col("points") > _DENSE_CELL_THRESHOLD).drop("points")
