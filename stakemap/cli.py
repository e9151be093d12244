"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stakemap.operators import live_reports
from stakemap.operators.cities import TOP_CITIES, city_details, city_rollup
from stakemap.operators.geocoding import LOOKUP_BUDGET, get_latest_results
from stakemap.operators.quality import explode_validation_errors
from stakemap.operators.summaries import SORT_DIRECTIONS, SECTOR_METRICS
from stakemap.plans import allocations, curated, deliveries, learning, location_cache
from stakemap.plans.current_holdings import CurrentHoldings, merge_by_month
from stakemap.plans.dashboard import DashboardControls, Dashboard, run_dashboard
from stakemap.plans.end_to_end import run_all
from stakemap.plans.extract import compare_with_snapshot, run_extract
from stakemap.plans.remote_lookups import fetch_place_details
from stakemap.plans.transform import (
    csv_folder,
    load_serving_tables,
    publish_csv,
    reenrich,
    run_transform,
)
from stakemap.queries.catalog import catalog
from stakemap.schemas import ATTRIBUTE_COLUMNS, SUMMARY_COLUMN, MissingColumnsError
from stakemap.session import build_session
from stakemap.sources.csv_files import MalformedCsvError
from stakemap.sources.geojson import export_points
from stakemap.sources.services import HttpService, RecordedService
from stakemap.sources.store import MissingTableError
from stakemap.sources.tables import load, load_all, load_as_stored, load_raw
from stakemap.streaming import deliveries as arriving_files
from stakemap.streaming import geocoder, updates
from stakemap.streaming.runner import read_inbox

CliArgs = argparse.Namespace

_API_KEY_ENV_VAR = "STAKEMAP_API_KEY"

_OPTIONS = {
    "source": {
        "required": True,
        "help": "a CSV file, or a folder of CSV files with one header",
    },
    "data": {
        "required": True,
        "help": "the folder of the input tables, each <name>.parquet",
    },
    "replies": {"help": "a Parquet table of stored geocoder replies"},
    "geocoder": {
        "help": f"the URL of a live geocoder, whose key is in ${_API_KEY_ENV_VAR}"
    },
    "places": {
        "help": "the URL of a live place service; by default stored replies answer"
    },
    "target": {"required": True, "help": "the folder for the CSV files"},
    "out": {"required": True, "help": "the output folder that the jobs share"},
    "inbox": {"required": True, "help": "the folder in which new Parquet files land"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "files-per-batch": {"type": int, "help": "how many new files one batch may take"},
    "cities": {
        "type": int,
        "default": TOP_CITIES,
        "help": "how many cities to geocode",
    },
    "budget": {
        "type": int,
        "default": LOOKUP_BUDGET,
        "help": "lookups that one run may spend",
    },
    "single-line": {
        "action": "store_true",
        "help": "no field spans lines, so files can be split",
    },
    "infer-types": {
        "action": "store_true",
        "help": "give unknown columns the types that fit them",
    },
    "no-csv": {"action": "store_true", "help": "publish Parquet only"},
    "metric": {"choices": SECTOR_METRICS, "default": DashboardControls.metric},
    "direction": {"choices": SORT_DIRECTIONS, "default": DashboardControls.direction},
    "country": {"help": "the drill-down's country; all by default"},
    "sector": {"help": "the drill-down's sector; the first by default"},
    "symbol": {"help": "the drill-down's symbol; the first by default"},
    "map-sector": {"help": "the map's sector; all by default"},
    "as-of": {"type": date.fromisoformat, "help": "redo only this statement date"},
    "save": {"help": "write the result to this new Parquet folder"},
}

# Source table for each streaming job.
_STREAM_SOURCE_TABLES = {
    "files": "holding_files",
    "enrich": "holding_updates",
    "holdings": "holding_updates",
    "prices": "holding_updates",
    "cache": "geocode_responses",
    "usage": "geocode_responses",
}

_MODELS = {
    "sentiment": (learning.learn_sentiment, "holdings", "summary_labels"),
    "sectors": (learning.learn_sectors, "holdings"),
    "marketcaps": (learning.learn_marketcaps, "holdings"),
    "peer-groups": (learning.learn_peer_groups, "holdings"),
}


def _load_holdings(spark: SparkSession, args: CliArgs) -> DataFrame:
    return load(spark, args.data, "holdings")


def _load_geocode_responses(spark: SparkSession, args: CliArgs) -> DataFrame:
    return get_latest_results(load(spark, args.data, "geocode_responses"))


def _load_location_cache(spark: SparkSession, args: CliArgs) -> DataFrame:
    return location_cache.load_cache(spark, args.out)


def _current(spark: SparkSession, args: CliArgs) -> CurrentHoldings:
    return CurrentHoldings.start_from(
        _load_holdings(spark, args), args.out, (*ATTRIBUTE_COLUMNS, SUMMARY_COLUMN)
    )


def _build_geocoder(spark: SparkSession, args: CliArgs) -> DataFrame | HttpService:
    if bool(args.replies) == bool(args.geocoder):
        raise SystemExit("stakemap: give either --replies or --geocoder")
    if args.replies:
        return spark.read.parquet(args.replies)
    return _build_http_service(args.geocoder, location="full_location")


def _build_http_service(url: str, **parameters: str) -> HttpService:
    headers = (
        {"X-API-Key": os.environ[_API_KEY_ENV_VAR]}
        if _API_KEY_ENV_VAR in os.environ
        else {}
    )
    return HttpService(url, parameters, headers=headers)


def _build_extract_options(spark: SparkSession, args: CliArgs) -> dict:
    return {
        "geocoder": _build_geocoder(spark, args),
        "cities": args.cities,
        "budget": args.budget,
        "multi_line": not args.single_line,
        "infer_types": args.infer_types,
    }


def _extract(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Snapshot a holdings CSV and geocode its top cities."""
    version = run_extract(
        spark, args.source, args.out, **_build_extract_options(spark, args)
    )
    return [version.read("lookups").orderBy("rank_no"), version.read("report")]


def _compare(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """List the companies that differ between a new holdings CSV and the snapshot."""
    changes = compare_with_snapshot(
        spark, args.source, args.out, multi_line=not args.single_line
    )
    return [changes.groupBy("change_type").count(), changes.orderBy("symbol")]


def _transform(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Publish the enriched table and the sector and country summaries."""
    tables = run_transform(spark, args.out, deliver_csv=not args.no_csv)
    return [
        tables.sector_summary.orderBy("sector"),
        tables.country_summary.orderBy("country"),
    ]


def _publish_csv(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Export the serving tables to their fixed CSV paths, e.g. after re-enrichment."""
    publish_csv(load_serving_tables(spark, args.out), args.out)
    print(csv_folder(args.out))
    return []


def _show_dashboard(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Show the data for every dashboard panel, the city details and the filter options."""
    controls = DashboardControls(
        **{field.name: getattr(args, field.name) for field in fields(DashboardControls)}
    )
    tables = load_serving_tables(spark, args.out)
    dashboard = Dashboard(tables, Dashboard(tables, controls).selection())
    profile = dashboard.profile().drop("row_id")
    return [
        run_dashboard(spark, args.out, dashboard.choices).orderBy("panel", "sort_no"),
        profile.unpivot([], profile.columns, "field", "value"),
        city_details(dashboard.cities().orderBy("rank_no")),
        *[
            options_df.orderBy("sort_no").withColumnRenamed("choice", name)
            for name, options_df in dashboard.options().items()
        ],
    ]


def _run_all(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Run extract and transform, then list the cities on the map."""
    return [
        run_all(spark, args.source, args.out, **_build_extract_options(spark, args))
    ]


def _import_cache(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Import a CSV file as the location cache."""
    return [location_cache.import_cache(spark, args.source, args.out).read("locations")]


def _export_cache(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Export the location cache as CSV for manual editing and re-import."""
    location_cache.export_cache(spark, args.out, args.target)
    return []


def _fetch_place_details(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Fetch and publish place details for every geocoded headquarters."""
    if args.places:
        service = _build_http_service(args.places, place_id="place_id")
    else:
        responses = load(spark, args.data, "place_responses")
        service = RecordedService(
            responses, ["place_id"], ["requested_at", "response_id"]
        )
    details = fetch_place_details(
        load(spark, args.data, "place_ids"), service, args.out
    )
    return [details.groupBy("outcome").count()]


def _backfill_cache(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Geocode every uncached headquarters and list the unresolved locations."""
    version = location_cache.backfill_cache(
        _load_holdings(spark, args), _load_geocode_responses(spark, args), args.out
    )
    return [version.read("unresolved")]


def _repair_cache(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Compact the location cache to one valid row per location."""
    repairs = location_cache.repair_cache(
        _load_geocode_responses(spark, args), args.out
    ).read("repairs")
    return [repairs.groupBy("repair").count()]


def _reenrich(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Update the serving tables after the location cache has changed."""
    return [reenrich(spark, args.out).selectExpr("count(1) AS changed_rows")]


def _export_map(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Export every geocoded city as GeoJSON."""
    rollup = city_rollup(load_serving_tables(spark, args.out).enriched)
    print(export_points(rollup, f"{args.out}/geojson"))
    return []


def _ingest_files(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Ingest newly delivered holdings files."""
    store = deliveries.ingest_files(load(spark, args.data, "holding_files"), args.out)
    return [store.read("files").groupBy("status").count()]


def _transform_files(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Enrich and summarise each delivered holdings file, and list the rejected files."""
    files = load(spark, args.data, "holding_files")
    cache = _load_location_cache(spark, args)
    return [deliveries.transform_files(files, cache, args.out).read("refused")]


def _validate(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Validate the holdings and quarantine invalid rows."""
    version = curated.validate_holdings(
        load_as_stored(spark, args.data, "holdings"), args.out
    )
    return [
        explode_validation_errors(version.read("quarantine"))
        .groupBy("column_name", "problem")
        .count()
    ]


def _dedupe(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Deduplicate by symbol, keeping the first row and storing duplicates separately."""
    deduped_df = curated.dedupe_holdings(_load_holdings(spark, args), args.out).read(
        "kept"
    )
    return [deduped_df.groupBy("is_conflicting").count()]


def _publish_profiles(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Publish the profile of every company."""
    return [
        curated.publish_profiles(_load_holdings(spark, args), args.out)
        .groupBy("sector")
        .count()
    ]


def _publish_history(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Publish each company's classification and headquarters history."""
    tables = load_all(spark, args.data, "holdings", "holding_updates")
    return [curated.publish_history(*tables, args.out)]


def _merge_monthly_updates(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Merge updates in monthly batches and snapshot the country summary after each."""
    raw_updates = load_raw(spark, args.data, "holding_updates")
    summaries = merge_by_month(_load_holdings(spark, args), raw_updates, args.out)
    return [summaries.orderBy("batch_month", "country")]


def _merge_updates(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Merge the holding updates into the current holdings table."""
    table = _current(spark, args)
    table.merge(load_raw(spark, args.data, "holding_updates"))
    return [table.read().selectExpr("count(1) AS current_holdings")]


def _publish_allocations(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Publish every portfolio's sector and country allocation."""
    tables = load_all(spark, args.data, "portfolio_positions", "holdings")
    allocations.publish_allocations(*tables, args.out, args.as_of)
    return [allocations.load_allocations(spark, args.out).groupBy("as_of").count()]


def _train_model(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Train a model and publish it with its predictions."""
    train_fn, *table_names = _MODELS[args.name]
    version = train_fn(*load_all(spark, args.data, *table_names), args.out)
    return [version.read("report" if version.has("report") else "centers")]


def _run_stream(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Run a streaming job over the files in an inbox directory."""
    stream = read_inbox(
        spark, args.inbox, _STREAM_SOURCE_TABLES[args.name], args.files_per_batch
    )
    output_dir = args.out
    trigger_interval = args.every
    match args.name:
        case "files":
            query = arriving_files.transform_files(stream, output_dir, trigger_interval)
        case "enrich":
            query = updates.enrich_updates(
                stream, _load_location_cache(spark, args), output_dir, trigger_interval
            )
        case "holdings":
            reports = [
                live_reports.sector_summary(),
                live_reports.top_cities(_load_location_cache(spark, args)),
            ]
            query = updates.merge_updates(
                stream, _current(spark, args), reports, trigger_interval
            )
        case "prices":
            query = updates.daily_prices(stream, output_dir, trigger_interval)
        case "cache":
            query = geocoder.grow_cache(
                stream, _load_holdings(spark, args), output_dir, trigger_interval
            )
        case "usage":
            query = geocoder.track_usage(
                stream, output_dir, args.budget, trigger_interval
            )
    query.awaitTermination()
    return []


def _run_query(spark: SparkSession, args: CliArgs) -> list[DataFrame]:
    """Run a named query."""
    result = catalog()[args.name].run(spark, args.data)
    if not args.save:
        return [result]
    result.write.parquet(args.save)
    return []


class _Command(NamedTuple):
    """A subcommand's handler, its options, and the choices for its positional argument."""

    run: Callable[[SparkSession, CliArgs], list[DataFrame]]
    options: str
    names: Collection[str] = ()


_EXTRACT_OPTIONS = "source out replies geocoder cities budget single-line infer-types"

_COMMANDS = {
    "extract": _Command(_extract, _EXTRACT_OPTIONS),
    "compare": _Command(_compare, "source out single-line"),
    "transform": _Command(_transform, "out no-csv"),
    "publish-csv": _Command(_publish_csv, "out"),
    "dashboard": _Command(
        _show_dashboard, "out metric direction country sector symbol map-sector"
    ),
    "run-all": _Command(_run_all, _EXTRACT_OPTIONS),
    "import-cache": _Command(_import_cache, "source out"),
    "export-cache": _Command(_export_cache, "out target"),
    "place-details": _Command(_fetch_place_details, "data out places"),
    "backfill-cache": _Command(_backfill_cache, "data out"),
    "repair-cache": _Command(_repair_cache, "data out"),
    "reenrich": _Command(_reenrich, "out"),
    "export-map": _Command(_export_map, "out"),
    "ingest-files": _Command(_ingest_files, "data out"),
    "transform-files": _Command(_transform_files, "data out"),
    "validate": _Command(_validate, "data out"),
    "dedupe": _Command(_dedupe, "data out"),
    "profiles": _Command(_publish_profiles, "data out"),
    "history": _Command(_publish_history, "data out"),
    "merge": _Command(_merge_updates, "data out"),
    "merge-months": _Command(_merge_monthly_updates, "data out"),
    "allocations": _Command(_publish_allocations, "data out as-of"),
    "learn": _Command(_train_model, "data out", _MODELS),
    "stream": _Command(
        _run_stream,
        "inbox data out budget every files-per-batch",
        _STREAM_SOURCE_TABLES,
    ),
    "query": _Command(_run_query, "data save", catalog()),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stakemap")
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--width", type=int, default=80, help="characters per cell; 0 for all"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options, choices) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and display its results."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:30} {query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stakemap").setLevel(logging.INFO)
    handler = _COMMANDS[args.command].run
    try:
        results = handler(build_session(), args)
    except (MissingTableError, MissingColumnsError, MalformedCsvError) as exc:
        raise SystemExit(f"stakemap: {exc}") from exc
    for df in results:
        df.show(args.rows, truncate=args.width)
