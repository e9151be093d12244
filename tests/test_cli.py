"""In-process tests for the command-line interface."""

import pytest

from stakemap.cli import main

HOLDINGS_CSV = (
    "Symbol,Sector,City,State,Country,Currentprice,Marketcap,Ebitda,Revenuegrowth,"
    "Fulltimeemployees,Weight\nAAA,Tech,Boston,MA,USA,10,3e9,5,0.25,100,0.5"
)
CACHE_CSV = (
    'City,State,Country,full_location,lat,lon\nBoston,MA,USA,"Boston, MA, USA",42.5,-71'
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""
    monkeypatch.setattr("stakemap.cli.build_session", lambda: spark)

    def run_command(*args, **options):
        main([*args, *[f"--{name}={value}" for name, value in options.items()]])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_end_to_end_from_holdings_file_to_dashboard(run, tmp_path, folder, awkward_dir):
    (tmp_path / "holdings.csv").write_text(HOLDINGS_CSV)
    (tmp_path / "cache.csv").write_text(CACHE_CSV)
    responses_path = f"{awkward_dir}/geocode_responses.parquet"
    run("import-cache", source=tmp_path / "cache.csv", out=folder)
    cities_output = run(
        "run-all", source=tmp_path / "holdings.csv", replies=responses_path, out=folder
    )
    assert "|1|Boston|MA|USA|42.5|-71.0|3.0E9|0.5|1|" in cities_output
    dashboard_output = run("dashboard", out=folder, sector="Tech")
    assert (
        "|center|1|lat|42.5|" in dashboard_output
        and "|growth_text|25.00%|" in dashboard_output
    )
    assert (
        "|Boston|MA|USA|3.0E9|0.5|1|" in dashboard_output
        and "|1|AAA|true|" in dashboard_output
    )
    assert "|0|" in run("reenrich", out=folder)
    assert run("publish-csv", out=folder).strip() == f"{folder}/csv"
    (tmp_path / "next.csv").write_text(HOLDINGS_CSV.replace("Tech", "Fuels"))
    assert "|AAA|changed|sector|" in run(
        "compare", source=tmp_path / "next.csv", out=folder
    )
    assert "|no_id|1|" in run("place-details", data=awkward_dir, out=folder)
    assert run("export-map", out=folder).strip().endswith("geojson/v00000001")


def test_cache_can_be_exported_edited_and_reimported(run, tmp_path, folder):
    (tmp_path / "cache.csv").write_text(CACHE_CSV + "\n,,,,,")
    run("import-cache", source=tmp_path / "cache.csv", out=folder)
    for _ in range(2):
        run("export-cache", out=folder, target=tmp_path / "export")
    (export_path,) = (tmp_path / "export").glob("*.csv")
    assert export_path.read_text() == CACHE_CSV + ".0\n,,,,,\n"
    export_path.write_text(export_path.read_text().replace("42.5", "43"))
    output = run("import-cache", source=tmp_path / "export", out=folder)
    assert "|Boston,MA,USA|43.0|-71.0|" in output and "|NULL" * 6 in output


def test_missing_input_exits_with_error_message(run, folder):
    with pytest.raises(SystemExit, match="No run has completed in .*raw"):
        run("transform", out=folder)
    with pytest.raises(SystemExit, match="either --replies or --geocoder"):
        run("extract", source="holdings.csv", out=folder)


def test_named_queries_are_listed_run_and_saved(spark, run, folder, awkward_dir):
    assert "top_citiesThe20headquarters" in run("list")
    run("query", "top_cities", data=awkward_dir, save=folder)
    assert spark.read.parquet(folder).count() == 20
