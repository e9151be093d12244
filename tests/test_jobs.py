"""Tests for the extract, transform and dashboard jobs, including interruptions and reruns."""

from functools import partial
from pathlib import Path

import pytest

from stakemap.operators.enrich import enrich
from stakemap.operators.summaries import country_summary
from stakemap.plans.dashboard import DashboardControls, Dashboard, run_dashboard
from stakemap.plans.extract import (
    compare_with_snapshot,
    run_extract,
    snapshot_csv,
    snapshot_store,
)
from stakemap.plans.location_cache import load_cache, load_cache_or_empty, save_cache
from stakemap.plans.transform import (
    csv_folder,
    load_serving_tables,
    reenrich,
    run_transform,
)
from stakemap.schemas import MissingColumnsError
from stakemap.sources.store import MissingTableError, Version
from tests.support import (
    assert_same_rows,
    make_timestamp,
    column,
    make_geocoder_response,
    make_table,
)

HOLDINGS_CSV = """\
Symbol,Sector,City,State,Country,Currentprice,Marketcap,Ebitda,Revenuegrowth,\
Fulltimeemployees,Weight
AAA,Tech,Boston,MA,USA,10,3000000000,5,0.25,100,0.5
BBB,Health,Dublin,,Ireland,10,2e9,5,N/A,100,0.25
CCC,,Nowhere,,USA,10,1e9,5,0.5,100,0.125
"""
BOSTON = ("Boston", "MA", "USA", "Boston, MA, USA", 42.0, -71.0)
DUBLIN = ("Dublin", None, "Ireland", "Dublin, , Ireland", 53.0, -6.0)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "holdings.csv").write_text(HOLDINGS_CSV)
    return str(tmp_path / "holdings.csv")


@pytest.fixture
def responses(spark):
    rows = [
        (n, row[3], make_timestamp(1), 200, make_geocoder_response(*row[4:]))
        for n, row in enumerate([BOSTON, DUBLIN])
    ]
    return make_table(spark, "geocode_responses", rows)


@pytest.fixture
def extracted(spark, source, folder):
    snapshot_csv(spark, source, folder)
    _seed_cache(spark, folder, BOSTON)
    return folder


def _seed_cache(spark, folder, *rows):
    save_cache(make_table(spark, "location_cache", rows), folder)


def _interrupt_before_commit(monkeypatch, store_path, job):
    original_commit = Version.commit

    def failing_commit(version):
        if version.path.startswith(store_path):
            raise InterruptedError
        return original_commit(version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "commit", failing_commit)
        job()


def test_snapshot_accepts_any_schema(spark, tmp_path, folder):
    (tmp_path / "any.csv").write_text("Ticker,Marketcap\nAAA,10\nBBB,20\n")
    snapshot = snapshot_csv(spark, str(tmp_path / "any.csv"), folder)
    assert_same_rows(snapshot, [(1, "AAA", "10"), (2, "BBB", "20")])
    with pytest.raises(
        MissingColumnsError, match="raw snapshot lacks the columns: symbol, sector"
    ):
        run_transform(spark, folder)


def test_interrupted_extract_does_not_lose_or_duplicate_rows(
    spark, source, folder, responses, monkeypatch
):
    extract = partial(run_extract, spark, source, folder, responses)
    extract(cities=1)
    _interrupt_before_commit(monkeypatch, f"{folder}/locations", extract)
    assert_same_rows(load_cache(spark, folder), [BOSTON])

    version = extract()
    assert_same_rows(load_cache(spark, folder), [BOSTON, DUBLIN])
    assert_same_rows(
        version.read("lookups").select("rank_no", "city", "total_marketcap", "status"),
        [
            (1, "Boston", 3e9, "cached"),
            (2, "Dublin", 2e9, "ok"),
            (3, "Nowhere", 1e9, "no_result"),
        ],
    )
    assert_same_rows(version.read("report"), [(1, 1, 1, 0, 0, 2)])


def test_missing_cache_loads_empty_but_corrupt_cache_raises(spark, folder):
    assert load_cache_or_empty(spark, folder).isEmpty()
    _seed_cache(spark, folder, BOSTON)
    # Simulate corruption of the stored cache.
    for file in Path(folder).rglob("*.parquet"):
        file.write_text("not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        load_cache_or_empty(spark, folder).collect()


def test_transform_reports_missing_input_table(spark, source, folder):
    with pytest.raises(MissingTableError, match="raw"):
        run_transform(spark, folder)
    snapshot_csv(spark, source, folder)
    with pytest.raises(MissingTableError, match="locations"):
        run_transform(spark, folder)


def test_transform_overwrites_sorted_csv_at_fixed_paths(spark, extracted):
    for rows in ([BOSTON, BOSTON], [BOSTON]):
        _seed_cache(spark, extracted, *rows)
        run_transform(spark, extracted)
    output_dir = Path(extracted, "csv")
    assert len(list(output_dir.rglob("*.csv"))) == 3
    csv_lines = {
        path.parent.name: path.read_text().splitlines()
        for path in output_dir.glob("*/*.csv")
    }
    assert csv_lines["sector_summary"] == [
        "Sector,total_weight,avg_revenue_growth,avg_marketcap_bil,num_companies",
        "Health,0.25,,2.0,1",
        "Tech,0.5,0.25,3.0,1",
        ",0.125,0.5,1.0,1",
    ]
    assert csv_lines["country_summary"] == [
        "Country,total_weight,num_companies",
        "Ireland,0.25,1",
        "USA,0.625,2",
    ]
    header = csv_lines["enriched"][0]
    assert header.endswith(
        "Weight,MarketcapBillions,WeightPercent,full_location,lat,lon"
    )


def test_transform_publishes_serving_tables_atomically(spark, extracted, monkeypatch):
    def get_company_counts():
        enriched, *summaries = load_serving_tables(spark, extracted)
        return {
            enriched.count(),
            *[sum(column(summary, "num_companies")) for summary in summaries],
        }

    run_transform(spark, extracted, deliver_csv=False)
    _seed_cache(spark, extracted, BOSTON, BOSTON)
    _interrupt_before_commit(
        monkeypatch, extracted, lambda: run_transform(spark, extracted, False)
    )
    assert get_company_counts() == {3}
    run_transform(spark, extracted, deliver_csv=False)
    assert get_company_counts() == {4}


def test_reenrich_matches_full_refresh_and_updates_only_changed_locations(
    spark, extracted
):
    run_transform(spark, extracted, deliver_csv=False)
    snapshot = snapshot_store(spark, extracted).read("holdings")
    for rows, changed_symbols in [
        ([BOSTON, DUBLIN, DUBLIN], ["BBB", "BBB"]),
        ([DUBLIN, DUBLIN], ["AAA"]),
    ]:
        _seed_cache(spark, extracted, *rows)
        assert column(reenrich(spark, extracted), "symbol") == changed_symbols
        tables = load_serving_tables(spark, extracted)
        expected = enrich(snapshot, load_cache(spark, extracted))
        assert_same_rows(tables.enriched, expected)
        assert_same_rows(tables.country_summary, country_summary(expected))
    assert reenrich(spark, extracted).isEmpty()


def test_dashboard_applies_user_selections(spark, extracted):
    tables = run_transform(spark, extracted, deliver_csv=False)
    selections = DashboardControls(
        "avg_marketcap_bil", "ascending", country="USA", map_sector="Health"
    )
    overview = run_dashboard(spark, extracted, selections)
    assert_same_rows(
        overview.where("panel NOT IN ('headline', 'countries')"),
        [
            ("sectors", 1, None, 1.0),
            ("sectors", 2, "Health", 2.0),
            ("sectors", 3, "Tech", 3.0),
            ("company", 1, "AAA", 0.5),
        ],
    )
    dashboard = Dashboard(tables, DashboardControls(sector="Tech"))
    assert dashboard.profile().first().marketcap_text == "3.00"
    options = dashboard.options().items()
    assert {
        name: column(entries.orderBy("sort_no"), "choice") for name, entries in options
    } == {
        "country": ["All Countries", "Ireland", "USA"],
        "sector": ["Health", "Tech"],
        "map_sector": ["All Sectors", "Health", "Tech"],
        "symbol": ["AAA"],
    }


def test_unavailable_selection_falls_back_to_first_option(spark, extracted):
    tables = run_transform(spark, extracted, deliver_csv=False)
    selections = DashboardControls(country="USA", sector="Health", map_sector="Oil")
    controls = Dashboard(tables, selections).controls()
    assert_same_rows(
        controls.where("is_selected OR panel = 'city_details'").drop("is_selected"),
        [
            ("country", 3, "USA", None, None, None),
            ("sector", 1, "Tech", None, None, None),
            ("symbol", 1, "AAA", None, None, None),
            ("map_sector", 1, "All Sectors", None, None, None),
            ("city_details", 1, "Boston, MA, USA", 3e9, 0.5, 1),
        ],
    )


def test_snapshot_diff_reports_added_changed_and_removed_holdings(
    spark, tmp_path, extracted
):
    header, aaa, bbb, _ = HOLDINGS_CSV.splitlines()
    lines = [
        header,
        aaa.replace("3000000000", "3e9"),
        bbb.replace("N/A,100,0.25", "1,100,"),
        bbb,
    ]
    (tmp_path / "new.csv").write_text("\n".join([*lines, "DDD", ",Tech"]))
    assert_same_rows(
        compare_with_snapshot(spark, str(tmp_path / "new.csv"), extracted),
        [
            ("BBB", "changed", "revenuegrowth,weight", 0.25, None, 2e9, 2e9),
            ("CCC", "removed", None, 0.125, None, 1e9, None),
            ("DDD", "added", None, None, None, None, None),
        ],
    )


def test_csv_export_limits_records_per_file_for_skewed_city(spark, tmp_path, folder):
    header, boston_line, *_ = HOLDINGS_CSV.splitlines(keepends=True)
    (tmp_path / "crowded.csv").write_text(header + boston_line * 45_000)
    snapshot_csv(spark, str(tmp_path / "crowded.csv"), folder)
    _seed_cache(spark, folder, BOSTON)
    run_transform(spark, folder)

    def get_record_counts(name: str) -> list[int]:
        files = Path(csv_folder(folder), name).glob("*.csv")
        return [len(file.read_text().splitlines()) - 1 for file in files]

    assert (
        sum(get_record_counts("enriched")) == 45_000
        and max(get_record_counts("enriched")) <= 20_000
    )
    assert (
        get_record_counts("sector_summary")
        == get_record_counts("country_summary")
        == [1]
    )
