"""Tests for enrichment, summaries, the drill-down and the map against hand-computed results."""

import pytest

from stakemap.operators import cities, explore, summaries
from stakemap.operators.enrich import add_derived_measures, enrich
from stakemap.schemas import MissingColumnsError
from tests.support import (
    assert_same_rows,
    column,
    make_holdings,
    make_raw_holdings,
    make_table,
)

BOSTON = {"city": "Boston", "state": "MA", "country": "USA"}
DUBLIN = {"city": "Dublin", "country": "Ireland"}


@pytest.fixture
def cache(spark):
    rows = [
        ("Boston", "MA", "USA", "Boston, MA, USA", 42.36, -71.05),
        ("Dublin", None, "Ireland", "Dublin, , Ireland", 53.0, -6.0),
        ("Dublin", None, "Ireland", "Dublin, , Ireland", 53.0, -6.0),
    ]
    return make_table(spark, "location_cache", rows)


def test_enrich_casts_types_derives_measures_and_adds_coordinates(spark, cache):
    raw_df = make_raw_holdings(
        spark, [{**BOSTON, "marketcap": "1000000000", "weight": "0.02"}, DUBLIN, {}]
    )
    assert_same_rows(
        enrich(raw_df, cache).select(
            "row_id", "marketcapbillions", "weightpercent", "lat"
        ),
        [
            (1, 1.0, 2.0, 42.36),
            (2, None, None, 53.0),
            (2, None, None, 53.0),
            (3, None, None, None),
        ],
    )


def test_enrich_preserves_unknown_columns_and_suffixes_name_collisions(spark, cache):
    raw_df = make_raw_holdings(spark, [BOSTON]).selectExpr(
        "*", "'own' AS Lat", "7 AS `a.b`"
    )
    row = enrich(raw_df, cache).first()
    assert (row["Lat_x"], row["lat_y"], row["lon"], row["a.b"]) == (
        "own",
        42.36,
        -71.05,
        7,
    )


def test_enrich_error_lists_missing_columns(spark, cache):
    with pytest.raises(MissingColumnsError, match="state, ebitda"):
        enrich(make_raw_holdings(spark, []).drop("ebitda", "state"), cache)


def test_summaries_require_only_referenced_columns(spark):
    enriched = make_table(
        spark,
        "Symbol string, Sector string, Country string, Weight double, Revenuegrowth double, "
        "MarketcapBillions double",
        [
            ("AAA", "Tech", "USA", 0.02, 0.1, 1.0),
            ("BBB", "Tech", "USA", 0.03, 0.2, 2.0),
            ("CCC", "Health", "UK", 0.05, 0.0, 3.0),
        ],
    )
    assert_same_rows(
        summaries.sector_summary(enriched),
        [("Health", 0.05, 0.0, 3.0, 1), ("Tech", 0.05, 0.15, 1.5, 2)],
    )
    assert_same_rows(
        summaries.country_summary(enriched), [("UK", 0.05, 1), ("USA", 0.05, 2)]
    )


def test_all_null_group_has_zero_sum_and_null_mean(spark):
    holdings = make_holdings(spark, [{"symbol": "A"}, {"symbol": "A"}, {}])
    assert_same_rows(summaries.sector_summary(holdings), [(None, 0.0, None, None, 2)])
    assert_same_rows(summaries.headline_metrics(holdings), [(1, 0, 0, 0.0, "0.00")])


def test_empty_holdings_return_headline_metrics_and_all_sectors_option(spark, cache):
    empty_df = make_holdings(spark, [])
    assert_same_rows(
        summaries.headline_metrics(empty_df, cache), [(0, 0, 0, 0.0, "0.00")]
    )
    assert_same_rows(explore.options_with_all(empty_df, "sector"), [(1, "All Sectors")])
    assert cities.map_center(cities.city_map(empty_df, cache)).isEmpty()


def test_sector_with_null_metric_ranks_last_in_both_directions(spark):
    rows = [("A", None), (None, 1), ("C", 1), ("D", 2)]
    summary = make_table(spark, "sector string, avg_marketcap_bil double", rows)
    ranked = summaries.rank_sectors(
        summary, ["avg_marketcap_bil"], summaries.SORT_DIRECTIONS
    )
    assert column(ranked.orderBy("direction", "rank_no"), "sector") == [
        *("C", None, "D", "A"),
        *("D", "C", None, "A"),
    ]
    with pytest.raises(ValueError, match="ebitda"):
        summaries.rank_sectors(summary, ["ebitda"])


def test_stored_summary_is_reused_unless_column_is_missing(spark):
    rows = [{"symbol": "A", "marketcap": cap, "weight": 1} for cap in (1e9, 3e9)]
    enriched = make_holdings(spark, rows)
    stale = make_table(
        spark,
        "sector string, total_weight double, avg_marketcap_bil double, num_companies bigint",
        [("Old", 9, 9, 9)],
    )
    assert_same_rows(summaries.get_or_compute_sector_summary(stale, enriched), stale)
    assert_same_rows(
        summaries.get_or_compute_sector_summary(
            stale.drop("avg_marketcap_bil"), enriched
        ),
        [(None, 2.0, 2.0, 2)],
    )
    countries = stale.withColumnRenamed("sector", "country")
    assert_same_rows(
        summaries.get_or_compute_country_summary(countries, enriched), [("Old", 9.0)]
    )
    recomputed = summaries.get_or_compute_country_summary(
        countries.drop("total_weight"), enriched
    )
    assert_same_rows(recomputed, [(None, 2.0)])


@pytest.fixture
def listed(spark):
    rows = [
        {
            "symbol": "B",
            "sector": "Tech",
            "weight": 0.125,
            "marketcap": 2.675e9,
            **DUBLIN,
        },
        {
            "symbol": "B",
            "sector": "Tech",
            "longname": "Bee",
            "revenuegrowth": -0.1,
            **BOSTON,
        },
        {"symbol": "a", "sector": "Tech"},
        {"sector": "Fuels", **BOSTON},
    ]
    return add_derived_measures(make_holdings(spark, rows))


def test_filter_options_cascade(listed):
    assert_same_rows(explore.sector_options(listed), [(1, "Fuels"), (2, "Tech")])
    assert_same_rows(explore.sector_options(listed, "Ireland"), [(1, "Tech")])
    assert_same_rows(explore.symbol_options(listed, "Tech"), [(1, "B"), (2, "a")])
    assert_same_rows(explore.symbol_options(listed, "Fuels", "USA"), [])


def test_drilldown_returns_first_matching_row(listed):
    assert explore.company_drilldown(listed, "Tech", "B").first().asDict() == {
        "sector": "Tech",
        "symbol": "B",
        "row_id": 1,
        "title": "B (B)",
        "weight_text": "0.12",
        "marketcap_text": "2.67",
        "growth_text": None,
        "sector_line": "Sector: Tech | Industry: ",
        "headquarters_line": "Headquarters: Dublin, , Ireland",
        "summary": "No summary available.",
    }
    usa_drilldown = explore.company_drilldown(listed, "Tech", "B", "USA")
    assert_same_rows(
        usa_drilldown.select("title", "growth_text"), [("Bee (B)", "-10.00%")]
    )
    assert explore.company_drilldown(listed, "Tech", "b").isEmpty()


def test_profiles_fall_back_to_available_columns(listed):
    minimal_df = listed.select("row_id", "sector", "symbol", "weight", "marketcap")
    profiles = explore.company_profiles(minimal_df).where("symbol = 'B'")
    assert "growth_text" not in profiles.columns
    assert_same_rows(
        profiles.select("title", "marketcap_text", "headquarters_line"),
        [("B (B)", "2.68e+09", "Headquarters: , , ")],
    )


def test_top_cities_requires_marketcap_and_city_map_requires_coordinates(spark, cache):
    holdings = make_holdings(
        spark, [BOSTON, {"city": "B", "marketcap": 5}, {"city": "A", "marketcap": 5}]
    )
    assert_same_rows(
        cities.top_cities(holdings, 1), [(1, "A", None, None, 5.0, "A, , ")]
    )
    expected = [("Boston", "MA", "USA", 0.0, 0.0, 0)]
    assert_same_rows(cities.city_details(cities.city_map(holdings, cache)), expected)
    assert_same_rows(
        cities.city_details(cities.city_map(enrich(holdings, cache))), expected
    )
