"""Tests for connected components and proximity search, checked against brute-force results."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stakemap.operators import proximity
from stakemap.operators.components import connected_components
from tests.support import assert_same_rows, make_holdings, collect_rows, make_table


def _find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a not in component_by_node or b not in component_by_node[a]:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, 1000 + n) for n in range(1, 300)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges = [*chain_edges, *star_edges, *random_edges, (5, 5), (1, 0)]
    nodes_by_component = {}
    for row in collect_rows(
        connected_components(make_table(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(row["component"], set()).add(row["node"])
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == _find_connected_components(edges)
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def _haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


@pytest.fixture(scope="module")
def points():
    rng = random.Random(7)

    def sample_points_near(lat, lon, spread, count):
        offsets = [
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        ]
        return [
            (lat + lat_offset, (lon + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    dense_points = (
        sample_points_near(40, -70, 0.2, 400)
        + sample_points_near(40.1, -70.2, 0.002, 100)
        + [(40.0, -70.0)] * 50
    )
    polar_points = [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    return [
        *dense_points,
        *sample_points_near(-17, 180, 0.8, 60),
        *polar_points,
        (90.0, 0.0),
        (90.0, 77.0),
        (0.0, 0.0),
    ]


@pytest.fixture(scope="module")
def sited(spark, points):
    holding_rows = [
        {"city": f"{n:04}", "symbol": "S", "marketcap": n, "weight": 1}
        for n in range(len(points))
    ]
    cache_rows = [
        (f"{n:04}", None, None, None, *point) for n, point in enumerate(points)
    ]
    return make_holdings(spark, holding_rows), make_table(
        spark, "location_cache", cache_rows
    )


@pytest.fixture(scope="module")
def neighbours(points):
    return [
        [m for m, b in enumerate(points) if _haversine_km(a, b) <= 25] for a in points
    ]


def test_nearby_totals_handle_dense_clusters_pole_and_antimeridian(sited, neighbours):
    expected = [
        (
            f"{n:04}",
            None,
            None,
            len(neighbour_ids),
            len(neighbour_ids),
            float(sum(neighbour_ids)),
            float(len(neighbour_ids)),
        )
        for n, neighbour_ids in enumerate(neighbours)
    ]
    assert_same_rows(proximity.nearby_totals(*sited), expected)


def test_multilevel_search_result_reads_only_last_level_probes(sited):
    files = [
        Path(urlparse(file).path)
        for file in proximity.nearby_totals(*sited).inputFiles()
    ]
    assert (
        len({file.parent for file in files if "parent" in pq.read_schema(file).names})
        == 1
    )


def test_metro_areas_are_connected_components_of_neighbour_graph(sited, neighbours):
    areas = _find_connected_components(
        (n, m) for n, neighbour_ids in enumerate(neighbours) for m in neighbour_ids
    )
    expected = [
        (f"{n:04}", f"{max(area):04}", len(area)) for area in areas for n in area
    ]
    assert_same_rows(
        proximity.metro_areas(*sited).select("city", "metro_city", "num_locations"),
        expected,
    )
