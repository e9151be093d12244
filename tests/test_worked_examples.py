"""Tests for named queries on small synthetic tables (hand-computed results) and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import pi

import pyarrow.parquet as pq
import pytest

from stakemap.queries.catalog import catalog
from stakemap.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    make_geocoder_response,
    collect_rows,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)
HUB = ("Hub", "KV", "X")
PORT = ("Port", None, "X")
FARM = ("Farm", None, "Y")
NOWHERE = (None,) * 3
GONE = ("Gone", None, "Y")


def company(
    symbol, sector=None, location=NOWHERE, marketcap=None, weight=None, **extra_fields
):
    values = {
        "symbol": symbol,
        "sector": sector,
        "marketcap": marketcap,
        "weight": weight,
    }
    values |= dict(zip(("city", "state", "country"), location)) | extra_fields
    return {name: str(value) for name, value in values.items() if value is not None}


def update(update_id, day, op, row, delay=0):
    timestamps = {
        "changed_at": make_timestamp(day),
        "received_at": make_timestamp(day + delay),
    }
    return {"update_id": update_id, "op": op, **timestamps, **row}


HOLDINGS = [
    company(
        "A",
        "Tech",
        HUB,
        60,
        0.5,
        longname="Acme, Inc.",
        revenuegrowth=1,
        currentprice=10,
    )
    | {"ebitda": "6", "fulltimeemployees": "2"},
    company(
        "B",
        "Tech",
        HUB,
        20,
        0.25,
        longname="ACME inc",
        revenuegrowth=2,
        currentprice=" 1e1",
    )
    | {"ebitda": "-2", "fulltimeemployees": "6"},
    company(
        "C", "Tech", PORT, 20, 0.25, longname="N/A", revenuegrowth=20, currentprice="5%"
    ),
    company("D", None, FARM, 5, longname="Acme Inc"),
    company(None, "tech "),
]
RELOCATION_UPDATE = update(
    1, 32, "upsert", company("A", "Fuels", PORT, 70, 0.125, currentprice=15)
)
TABLES = {
    "holdings": [row | {"row_id": row_id} for row_id, row in enumerate(HOLDINGS, 1)],
    "holding_updates": [
        RELOCATION_UPDATE,
        RELOCATION_UPDATE,
        update(2, 60, "delete", company("B"), delay=2),
        update(3, 32, "merge", company("C")),
    ],
    "location_cache": [
        (*HUB, "Hub, KV, X", 0, 0),
        (*HUB, "Hub", 0, 0),
        (*PORT, "Port, , X", 100, 10),
        (*GONE, "Gone, , Y", None, None),
    ],
    "geocode_responses": [
        (1, "Hub, KV, X", make_timestamp(1), 200, make_geocoder_response(0, 1)),
        (2, "Port, , X", make_timestamp(1), 200, make_geocoder_response(10, 100)),
        (3, "Farm, , Y", make_timestamp(1), 200, make_geocoder_response(5, 6)),
        (4, ", ,", make_timestamp(1), 200, make_geocoder_response(7, 8)),
        (5, ", ,", make_timestamp(1), 500, None),
    ],
    "portfolio_positions": [
        (1, 7, JANUARY, "A", None, "3", make_timestamp(40)),
        (1, 7, JANUARY, "A", None, "3", make_timestamp(40)),
        (2, 7, JANUARY, "Z", None, "1", make_timestamp(40)),
        (3, 7, MARCH, "A", None, "1", make_timestamp(99)),
        (4, 7, MARCH, "B", None, "1", make_timestamp(99)),
        (5, 7, MARCH, None, None, "9", make_timestamp(99)),
    ],
}

# Query name -> (columns to compare, expected rows).
EXPECTED = {
    "allocation_cube": (
        "grain sector country total_marketcap num_companies distinct_companies weight_share",
        [
            ("sector_country", "Tech", "X", 100.0, 3, 3, 1.0),
            ("sector_country", None, "Y", 5.0, 1, 1, 0.0),
            ("sector_country", "tech ", None, 0.0, 0, 0, 0.0),
            ("sector", "Tech", None, 100.0, 3, 3, 1.0),
            ("sector", None, None, 5.0, 1, 1, 0.0),
            ("sector", "tech ", None, 0.0, 0, 0, 0.0),
            ("country", None, "X", 100.0, 3, 3, 1.0),
            ("country", None, "Y", 5.0, 1, 1, 0.0),
            ("country", None, None, 0.0, 0, 0, 0.0),
            ("all", None, None, 105.0, 4, 4, 1.0),
        ],
    ),
    "geography_rollup": (
        "grain country state city total_marketcap parent_share rank_no",
        [
            ("country", "X", None, None, 100.0, 100 / 105, 1),
            ("country", "Y", None, None, 5.0, 5 / 105, 2),
            ("country", None, None, None, 0.0, 0.0, 3),
            ("state", "X", "KV", None, 80.0, 0.8, 1),
            ("state", "X", None, None, 20.0, 0.2, 2),
            ("state", "Y", None, None, 5.0, 1.0, 1),
            ("state", None, None, None, 0.0, None, 1),
            ("city", "X", "KV", "Hub", 80.0, 1.0, 1),
            ("city", "X", None, "Port", 20.0, 1.0, 1),
            ("city", "Y", None, "Farm", 5.0, 1.0, 1),
            ("city", None, None, None, 0.0, None, 1),
        ],
    ),
    "top_holdings_per_sector": (
        "sector rank_no symbol sector_share running_share",
        [
            ("Tech", 1, "A", 0.5, 0.5),
            ("Tech", 2, "B", 0.25, 0.75),
            ("Tech", 3, "C", 0.25, 1.0),
        ],
    ),
    "country_concentration": (
        "country num_companies hhi top10_share gini",
        [("X", 3, 0.375, 1.0, (-2 * 0.25 + 2 * 0.5) / 3)],
    ),
    "marketcap_size_bands": (
        "symbol rank_no share_before size_band",
        [
            ("A", 1, 0.0, "large"),
            ("B", 2, 60 / 105, "large"),
            ("C", 3, 80 / 105, "mid"),
            ("D", 4, 100 / 105, "small"),
        ],
    ),
    "industry_fundamentals": (
        "sector num_companies weighted_growth cap_to_ebitda ebitda_per_employee median_marketcap",
        [
            ("Tech", 3, 0.5 + 0.5 + 5, 10.0, 4 / 8, 20.0),
            (None, 1, None, None, None, 5.0),
            ("tech ", 0, None, None, None, None),
        ],
    ),
    "peer_percentiles": (
        "symbol marketcap_rank marketcap_percentile growth_percentile",
        [("A", 1, 1.0, 1 / 3), ("B", 2, 2 / 3, 2 / 3), ("C", 2, 2 / 3, 1.0)],
    ),
    "growth_outliers": (
        "symbol sector_median sector_mad score",
        [("C", 2.0, 1.0, 18 / 1.4826)],
    ),
    "issuer_groups": (
        "symbol issuer_symbol num_symbols issuer_weight",
        [
            ("A", "A", 2, 0.75),
            ("B", "A", 2, 0.75),
            ("C", "C", 1, 0.25),
            ("D", "D", 1, 0.0),
        ],
    ),
    "company_history": (
        "symbol version_no sector city valid_from valid_to",
        [
            ("A", 1, "Tech", "Hub", None, make_timestamp(32)),
            ("A", 2, "Fuels", "Port", make_timestamp(32), None),
            ("B", 1, "Tech", "Hub", None, make_timestamp(60)),
            ("C", 1, "Tech", "Port", None, None),
            ("D", 1, None, "Farm", None, None),
        ],
    ),
    "daily_sector_allocation": (
        "as_of sector total_weight total_marketcap num_companies",
        [
            (date(2024, 2, 1), "Fuels", 0.125, 70.0, 1),
            (date(2024, 2, 1), "Tech", 0.5, 40.0, 2),
            (date(2024, 2, 1), None, 0.0, 5.0, 1),
            (FEBRUARY, "Fuels", 0.125, 70.0, 1),
            (FEBRUARY, "Tech", 0.25, 20.0, 1),
            (FEBRUARY, None, 0.0, 5.0, 1),
        ],
    ),
    "positions_point_in_time": (
        "position_id origin update_id sector currentprice",
        [
            (1, "holdings", None, "Tech", 10.0),
            (2, "unknown", None, None, None),
            (3, "update", 1, "Fuels", 15.0),
            (4, "deleted", 2, None, None),
        ],
    ),
    "stream_top_cities": (
        "rank_no city total_marketcap num_companies lat",
        [(1, "Port", 90.0, 2, None), (2, "Farm", 5.0, 1, None)],
    ),
    "portfolio_turnover": (
        "as_of previous_as_of num_added num_dropped num_kept turnover",
        [(MARCH, JANUARY, 1, 1, 1, (0.25 + 0.25 + 0.5) / 2)],
    ),
    "portfolio_active_share": (
        "as_of num_companies active_share sector_active_share",
        [(JANUARY, 2, 0.5, 0.25), (MARCH, 2, 0.25, 0.0)],
    ),
    "portfolio_top_cities": (
        "rank_no as_of city lat total_weight num_companies",
        [(1, MARCH, "Hub", 0.0, 2.0, 2)],
    ),
    # The updates end in February, so there is no price data for April's returns.
    "portfolio_sector_returns": (
        "as_of sector share priced_share contribution sector_return",
        [
            (JANUARY, "Tech", 0.75, 0.75, 0.375, 0.5),
            (JANUARY, None, 0.25, 0.0, 0.0, None),
            (MARCH, "Fuels", 0.5, 0.0, 0.0, None),
            (MARCH, None, 0.5, 0.0, 0.0, None),
        ],
    ),
    "map_tile_totals": (
        "zoom tile_x tile_y num_locations num_companies total_marketcap total_weight",
        [
            (zoom, 2 ** (zoom - 1), 2 ** (zoom - 1), 1, 2, 80.0, 0.75)
            for zoom in range(4, 11)
        ],
    ),
    "geocode_coverage": (
        "country num_holdings num_locations mapped_holdings mapped_locations mapped_share",
        [("X", 3, 2, 3, 2, 1.0), ("Y", 1, 1, 0, 0, None), (None, 1, 1, 0, 0, None)],
    ),
    "geocode_backfill": (
        "city lat is_new",
        [("Hub", 0.0, False)] * 2
        + [("Port", 100.0, False), ("Gone", None, False), ("Farm", 5.0, True)],
    ),
    "repair_location_cache": (
        "full_location lat lon old_rows repair",
        [
            ("Hub, KV, X", 0.0, 0.0, 2, "kept"),
            ("Port, , X", 10.0, 100.0, 1, "replaced"),
            ("Gone, , Y", None, None, 1, "removed"),
        ],
    ),
    "location_cache_audit": (
        "city cache_rows bad_coordinates bad_labels num_holdings extra_rows extra_weight",
        [
            ("Hub", 2, 0, 1, 2, 2, 0.75),
            ("Port", 1, 1, 0, 1, 0, 0.0),
            ("Gone", 1, 1, 0, 0, 0, 0.0),
        ],
    ),
    "holdings_column_profile": (
        "column_name num_null num_markers num_unreadable num_values num_distinct min_value",
        [
            ("symbol", 1, 0, 0, 4, 4, None),
            ("longname", 1, 1, 0, 3, 3, None),
            ("sector", 1, 0, 0, 4, 2, None),
            ("industry", 5, 0, 0, 0, 0, None),
            ("city", 1, 0, 0, 4, 3, None),
            ("state", 3, 0, 0, 2, 1, None),
            ("country", 1, 0, 0, 4, 2, None),
            ("currentprice", 2, 0, 1, 2, 1, 10.0),
            ("marketcap", 1, 0, 0, 4, 3, 5.0),
            ("ebitda", 3, 0, 0, 2, 2, -2.0),
            ("revenuegrowth", 2, 0, 0, 3, 3, 1.0),
            ("fulltimeemployees", 3, 0, 0, 2, 2, 2.0),
            ("weight", 2, 0, 0, 3, 2, 0.25),
            ("longbusinesssummary", 5, 0, 0, 0, 0, None),
            ("exchange_code", 5, 0, 0, 0, 0, None),
        ],
    ),
    "suspect_coordinates": (
        "city distance_km finding",
        [("Hub", 6371 * pi / 180, "distant")],
    ),
    "spelling_variants": (
        "column_name value usual_value num_holdings total_weight",
        [("sector", "tech ", "Tech", 1, 0.0)],
    ),
    "update_feed_health": (
        "received_on num_updates num_copies num_invalid num_late",
        [(date(2024, 2, 1), 2, 1, 1, 0), (date(2024, 3, 2), 1, 0, 0, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run queries concurrently on the example and empty tables, yielding futures by query name."""
    data_dirs = [tmp_path_factory.mktemp("example"), tmp_path_factory.mktemp("empty")]
    for name, example_rows in TABLES.items():
        for data_dir, rows in zip(data_dirs, (example_rows, [])):
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], rows),
                data_dir / f"{name}.parquet",
            )

    def run_query(name):
        return [
            collect_rows(catalog()[name].run(spark, str(data_dir)))
            for data_dir in data_dirs
        ]

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    (columns, expected), (rows, empty_input_result) = (
        EXPECTED[name],
        results[name].result(),
    )
    assert_same_rows(
        [{key: row[key] for key in columns.split()} for row in rows], expected
    )
    assert len(empty_input_result) == (15 if name == "holdings_column_profile" else 0)
