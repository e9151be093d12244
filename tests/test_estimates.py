"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stakemap.operators import estimates
from stakemap.schemas import LOCATION_COLUMNS
from stakemap.sources.tables import load
from tests.support import collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def typed(request, spark):
    return load(spark, request.getfixturevalue(request.param), "holdings")


def _get_location_key(row: dict) -> tuple:
    return tuple(row[name] for name in LOCATION_COLUMNS)


def test_distinct_counts(typed):
    groups = defaultdict(list)
    for row in collect_rows(typed):
        groups["sector_country", row["sector"], row["country"]].append(row)
        groups["sector", row["sector"], None].append(row)
        groups["country", None, row["country"]].append(row)
        groups["all", None, None].append(row)
    for estimate in collect_rows(estimates.estimate_company_counts(typed)):
        rows = groups.pop((estimate["grain"], estimate["sector"], estimate["country"]))
        companies = {row["symbol"] for row in rows if row["symbol"]}
        cities = {_get_location_key(row) for row in rows if row["city"]}
        assert estimate["num_holdings"] == len(rows)
        for name, exact_count in (
            ("est_companies", len(companies)),
            ("est_cities", len(cities)),
        ):
            assert abs(estimate[name] - exact_count) <= 0.03 * exact_count
    assert not groups


def test_quantiles(typed):
    groups = defaultdict(list)
    for row in collect_rows(typed):
        for measure in estimates.QUANTILE_MEASURES:
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["sector"], measure].append(row[measure])
    quantile_rows = collect_rows(estimates.estimate_sector_quantiles(typed))
    assert len(quantile_rows) == len(groups) * len(estimates.PERCENTILES)
    for row in quantile_rows:
        values = sorted(groups[row["sector"], row["measure_name"]])
        min_rank = bisect_left(values, row["est_value"]) + 1
        max_rank = bisect_right(values, row["est_value"])
        rank_tolerance = 0.005 * len(values) + 1
        assert row["num_values"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= row["pct"] / 100 * len(values)
            <= max_rank + rank_tolerance
        )


def test_heavy_hitter_cities(typed):
    marketcap_by_location = Counter()
    for row in collect_rows(typed):
        if 0 < (row["marketcap"] or 0) < math.inf:
            marketcap_by_location[_get_location_key(row)] += row["marketcap"]
    total_marketcap = marketcap_by_location.total()
    heavy_hitters = {
        _get_location_key(row): row
        for row in collect_rows(estimates.find_heavy_hitter_cities(typed))
    }
    assert {
        location
        for location, cap in marketcap_by_location.items()
        if cap >= 0.005 * total_marketcap
    } <= heavy_hitters.keys()
    for location, row in heavy_hitters.items():
        assert marketcap_by_location[location] >= 0.004 * total_marketcap
        assert (
            abs(row["est_marketcap"] - marketcap_by_location[location])
            <= 0.001 * total_marketcap
        )
        assert row["all_marketcap"] == pytest.approx(total_marketcap)
