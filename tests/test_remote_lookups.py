"""Tests for remote service calls using network stubs. All hosts and API keys are fake."""

import io
import json
from datetime import date
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

import pandas as pd
import pytest
from pyspark import TaskContext

from stakemap.operators.weather import city_weather
from stakemap.plans.extract import run_extract
from stakemap.plans.location_cache import load_cache, save_cache
from stakemap.plans.remote_lookups import (
    Quota,
    fetch_place_details,
    fetch_weather,
    geocode_live,
)
from stakemap.queries.geocoding import RESOLVE_COORDINATES_SQL, geocode_live_service
from stakemap.sources.services import (
    STATUS_LOST,
    STATUS_UNREACHABLE,
    HttpService,
    send_request,
)
from tests.support import (
    assert_same_rows,
    column,
    make_geocoder_response,
    make_holdings,
    run_sql,
    make_table,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def network(tmp_path):
    """Provide a factory for stub services that log calls to a file, and a reader for that log."""
    log_path = tmp_path / "calls.jsonl"
    log_path.touch()

    class FakeNetwork:
        @staticmethod
        def service(parameters, body, failing=(), **options):
            def send(request, timeout):
                request_params = dict(
                    parse_qsl(urlsplit(request.full_url).query or request.data.decode())
                )
                call = {
                    "method": request.get_method(),
                    "key": request.get_header("Key"),
                    **request_params,
                }
                with open(log_path, "a") as file:
                    file.write(json.dumps(call) + "\n")
                return (
                    (503, None)
                    if set(failing) & set(request_params.values())
                    else (200, body)
                )

            return HttpService(
                "https://service.invalid",
                parameters,
                calls_per_second=1e4,
                send=send,
                **options,
            )

        @staticmethod
        def calls():
            return list(map(json.loads, log_path.read_text().splitlines()))

    return FakeNetwork


@pytest.mark.parametrize("method", ["GET", "POST"])
def test_request_includes_parameters_constants_and_headers(spark, network, method):
    options = {
        "constants": {"a": "b"},
        "headers": {"Key": "made-up"},
        "post": method == "POST",
    }
    service = network.service({"text": "summary"}, "{}", **options)
    responses = service(
        make_table(spark, "id bigint, summary string", [(7, "é & more")])
    )
    assert_same_rows(responses.drop("requested_at"), [(7, "é & more", 200, "{}")])
    assert network.calls() == [
        {"method": method, "key": "made-up", "a": "b", "text": "é & more"}
    ]


@pytest.mark.parametrize(
    "failure, status",
    [
        (HTTPError("", 429, "", {}, io.BytesIO()), 429),
        (TimeoutError(), STATUS_UNREACHABLE),
    ],
)
def test_failed_request_returns_status_code(monkeypatch, failure, status):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert send_request(Request("https://service.invalid"), 1) == (status, None)


def test_geocoding_prioritizes_largest_cities_within_quota(spark, folder, network):
    cities = make_holdings(
        spark, [{"city": city, "marketcap": -n} for n, city in enumerate("ABCDE")]
    )
    service = network.service(
        {"location": "full_location"}, make_geocoder_response(1, 2), failing=["A, ,"]
    )

    def run_geocoding(day):
        num_prior_calls = len(network.calls())
        geocode_live(cities, service, folder, Quota(2, day))
        return sorted(call["location"][0] for call in network.calls()[num_prior_calls:])

    # A's failed request uses no quota, so another city is requested and A is retried on Tuesday.
    assert ["".join(run_geocoding(day)) for day in (MONDAY, MONDAY, TUESDAY)] == [
        "ABC",
        "",
        "ADE",
    ]
    assert sorted(column(load_cache(spark, folder), "city")) == ["B", "C", "D", "E"]


def test_extract_requests_only_uncached_top_cities(spark, tmp_path, folder, network):
    source = tmp_path / "holdings.csv"
    source.write_text("City,State,Country,Marketcap\nA,,,4\nB,,,3\nC,,,2\nD,,,1")
    save_cache(make_table(spark, "location_cache", [{"full_location": "A, ,"}]), folder)
    service = network.service(
        {"location": "full_location"}, make_geocoder_response(1, 2)
    )
    version = run_extract(spark, str(source), folder, service, cities=3, budget=1)
    statuses = version.read("lookups").select("city", "status")
    assert_same_rows(statuses, [("A", "cached"), ("B", "ok"), ("C", "deferred")])
    assert [call["location"] for call in network.calls()] == ["B, ,"]


def test_dry_run_replays_stored_responses_for_top_cache_misses(spark, sample_dir):
    cache_misses = run_sql(f"{RESOLVE_COORDINATES_SQL} ORDER BY rank_no", sample_dir)
    responses = [
        (row["full_location"], row["status"], row["lat"], row["lon"])
        for row in cache_misses
    ]
    # Locations that share a label need only one call.
    unique_responses = list(dict.fromkeys(responses))
    charged_indices = [
        i for i, (_, status, *_) in enumerate(unique_responses) if status != "error"
    ]
    expected = unique_responses[: charged_indices[49] + 1]
    assert len(expected) > 50
    assert_same_rows(
        geocode_live_service(spark, sample_dir).drop("response_id"), expected
    )


def test_retried_task_reports_requests_as_lost(network, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(attemptNumber=lambda: 1)
    )
    service = network.service({"location": "full_location"}, "{}")
    (responses,) = service.call_in_task(
        iter([pd.DataFrame({"full_location": ["A", "B"]})])
    )
    assert responses.http_status.tolist() == [STATUS_LOST, STATUS_LOST]
    assert not network.calls()


def test_lost_requests_consume_quota_and_are_reported(spark, tmp_path, folder):
    def simulate_lost_requests(requests):
        response_exprs = [
            "now() AS requested_at",
            f"{STATUS_LOST} AS http_status",
            "string(NULL) AS body",
        ]
        return requests.selectExpr("*", *response_exprs)

    (source := tmp_path / "holdings.csv").write_text(
        "City,State,Country,Marketcap\nA,,,4\nB,,,3"
    )
    report = (
        run_extract(spark, str(source), folder, simulate_lost_requests, budget=1)
        .read("report")
        .first()
    )
    assert (report.num_lost, report.num_failed, report.num_deferred) == (1, 0, 1)


def test_interrupted_run_keeps_quota_reserved(spark, folder):
    def simulate_interruption(requests):
        raise InterruptedError

    quota = Quota(3, MONDAY)
    with pytest.raises(InterruptedError):
        geocode_live(
            make_holdings(spark, [{"city": "A", "marketcap": 1}]),
            simulate_interruption,
            folder,
            quota,
        )
    assert quota.left(spark, folder) == 2


def test_services_share_one_quota(spark, folder, network):
    points = [{"city": "A", "lat": 1, "lon": 2}, {"city": "B", "lat": 3, "lon": 4}]
    cache = make_table(spark, "location_cache", points)
    save_cache(cache, folder)
    quota = Quota(3, MONDAY)
    weather_service = network.service(
        {"lat": "lat", "lon": "lon"}, '{"current": {"temperature": 61}}'
    )
    readings = fetch_weather(spark, weather_service, folder, quota)
    assert column(
        city_weather(make_holdings(spark, []), cache, readings), "temperature"
    ) == [61.0, 61.0]

    places_service = network.service(
        {"id": "place_id"}, '{"result": {"name": "Ay", "utc_offset": 60}}'
    )
    place_ids = make_table(spark, "place_ids", [(1, "A, ,"), (2, "B, ,")])
    details = fetch_place_details(place_ids, places_service, folder, quota)
    assert_same_rows(
        details.select("city", "outcome", "place_name", "utc_offset"),
        [("A", "ok", "Ay", 60.0), ("B", "deferred", None, None)],
    )
    assert len(network.calls()) == 3
